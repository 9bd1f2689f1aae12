"""The whole corpus pipeline on a few made-up documents with nulls, copies and columns named like those it uses."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from linenkit.llm.tables import read

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(6)
    words = [a + b + c for a in "bdfgklm" for b in ("an", "ero", "isti", "olu") for c in ("ma", "tek", "so")]
    say = lambda n: " ".join(rng.choices(words, k=n)) + "."
    question, shared = say(40), say(30)
    texts = {i: say(80) for i in range(60)}
    texts |= {i: texts[i] + " grumblefoot nastywort" for i in range(0, 60, 4)}
    texts |= {101: texts[1], 102: f"{say(50)}\n{question}\n{say(20)}", 103: f"{say(60)}\n{shared}", 104: f"{say(60)}\n{shared}", 105: None, 106: ""}
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in texts.items()], SCHEMA)
    clash = docs.withColumns({c: F.lit(1) for c in ("removed", "first_id", "toxicity", "id", "fingerprint", "removed_before")})
    clash.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id BIGINT, toxic INT").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id BIGINT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")

    kept = read(spark, scratch, "documents")
    gone = {"toxicity": set(range(0, 60, 4)), "near duplicates": {101, 106}, "repeated passages": set(), "benchmark decontamination": {102}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, scratch).checkpoint()
        ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
        assert kept.columns == clash.columns and ids(before) - ids(kept) == gone[name], name
        assert kept.where("removed <> 1 OR first_id <> 1").count() == 0
    assert shared in kept.where("doc_id = 103").first().text and shared not in kept.where("doc_id = 104").first().text
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(texts) - set().union(*gone.values())
