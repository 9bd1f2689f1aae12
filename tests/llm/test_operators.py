"""Each operator on a few odd rows, against a plain computation of the same thing, and on an empty table."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linenkit.llm import (decontamination, language_model, packing, pages, quality, repeated_lines, simhash, token_counts, token_files,
                          toxicity)
from linenkit.llm.components import components
from linenkit.llm.encoding import encoder

TOKENIZER = "byte_bpe_50k.json"
#: Columns beside id and text that operators use as names of their own.
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, digest INT, score STRING, removed INT, id INT, n_tokens INT"
LONG = " ".join(f"word{i}" for i in range(3000))
# Made-up texts: null, empty, white space only, repeated rows, a special token's string, a very long one.
ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "A plain sentence, nothing more."), (4, "A plain sentence, nothing more."),
        (5, "odd <|endoftext|> string  with   spaces\n\n"), (None, "No id here."), (6, LONG), (7, "日本語 😀 text")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "s", 1, "x", 2, 3, 4) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(text, end=()):
    return [*encoder(TOKENIZER).tokenizer.encode(text or "", add_special_tokens=False).ids, *end]


def test_encoder_equals_library():
    rng = random.Random(1)
    parts = ["a", "Foo", "é", "'s", "'", "\n", " ", "  ", "\t", ".", "###", "12", "<|endoftext|>", "ß", "中", "😀", "\r\n", "²", "_", "\x1c", "\x85"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(20_000)]
    encode = encoder(TOKENIZER)
    library = [np.array(e.ids, encode.dtype).tobytes() for e in encode.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encode.encode(texts) == library


def test_token_counts(docs, nothing, scratch):
    cache = os.path.join(scratch, "cache")
    expected = sorted(((i or 0, len((t or "").encode()), len(library_ids(t))) for i, t in ROWS))
    for _ in range(2):  # the second time from the cache
        got = token_counts.count_tokens(docs, TOKENIZER, cache).collect()
        assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == expected
        assert docs.sparkSession.read.parquet(cache).count() == len({t or "" for _, t in ROWS})
    assert token_counts.count_tokens(nothing, TOKENIZER, cache).count() == 0


def test_packing(docs, nothing):
    rows = packing.pack(docs.where("doc_id IS NULL OR doc_id <> 4"), TOKENIZER, 1, capacity=64).collect()
    for key, text in ROWS:
        if key != 4:
            pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == key)
            assert b"".join(ids for _, ids in pieces) == np.array(library_ids(text, [1]), "<u4").tobytes()
    for sequence in {r.sequence_id for r in rows}:
        spans = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 64
    assert packing.pack(nothing, TOKENIZER, 1).count() == 0


def test_packed_costs_are_balanced():
    lengths = [100, 90, 60, 50, 40, 30, 20, 10]
    pieces = packing.assign(lengths, 200, 0.01)
    totals = {s: sum(n for _, _, n, t in pieces if t == s) for _, _, _, s in pieces}
    assert totals == {0: 200, 1: 200} and len(pieces) <= len(lengths) + 1


def test_token_files(spark, docs, nothing, scratch):
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(docs, path, TOKENIZER, 2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ROWS), key=lambda x: x or 0)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert sorted(bytes(r.ids) for r in rows) == sorted(np.array(library_ids(t, [2]), "<u4").tobytes() for _, t in ROWS)
    token_files.write_token_files(nothing, path + "-none", TOKENIZER, 2)
    assert token_files.read_token_files(spark, path + "-none").count() == 0


@pytest.mark.parametrize("steps", [[0], [0, 0, 0], [5] * 1000, [0, 1_000_000, 3], list(range(2000))])
def test_boundaries(steps):
    values = np.cumsum([0, *steps])
    bounds = token_files.Boundaries.of(values)
    assert bounds.all().tolist() == values.tolist() == [bounds.select(i) for i in range(len(values))]


def test_near_links_find_all_close_fingerprints(spark):
    rng = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        start = rng.getrandbits(64)
        for bits in (0, 1, 2, 3, 4, 4, 5):
            values.add(start ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = components(simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint BIGINT"), 4)).collect()
    label = {v: v for v in signed}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for a in signed:
        for b in signed:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4:
                low, high = sorted((root(a), root(b)))
                label[high] = low
    assert {r.node: r.root for r in found} == {v: root(v) for v in signed if sum(root(v) == root(w) for w in signed) > 1}


def test_near_duplicates(docs, nothing):
    rows = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(i, f"{0:016x}", 1) for i in (1, 2, 3)} <= rows and len(rows) == len(ROWS) - 1
    assert simhash.first_of_each(docs).count() == len(ROWS) - 2
    assert simhash.near_duplicates(nothing).count() == 0


def test_repeats_leave_their_first_place(spark, docs, nothing):
    passage = "This passage of more than eight words is found in several texts. It has two sentences, and both of them are long enough."
    texts = {1: f"Begin here. {passage} End.", 2: f"Other words lead in {passage}\nOwn end of this text, which stays.", 3: passage, 4: None}
    rows = {r.doc_id: r for r in repeated_lines.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")).collect()}
    assert rows[1].text == texts[1] and rows[3].text == "" and rows[4].text is None and rows[4].removed == []
    assert rows[2].text.startswith("Other words lead in") and "both of them" not in rows[2].text and "which stays" in rows[2].text
    for key, row in rows.items():
        kept = texts[key] or ""
        for start, end in reversed(row.removed):
            kept = kept[:start] + kept[end:]
        assert kept == (row.text or "")
    cleaned = repeated_lines.remove_repeats(docs)
    assert cleaned.count() == len(ROWS) and set(docs.columns) == set(cleaned.columns)
    assert repeated_lines.remove_repeats(nothing).count() == 0


def test_repeats_leave_every_place_of_a_later_text(spark):
    passage = "This sentence of more than eight words is found in two texts."
    texts = [(1, passage), (2, f"{passage} Own words.\n{passage} Own end.")]
    rows = {r.doc_id: r.text for r in repeated_lines.remove_repeats(spark.createDataFrame(texts, "doc_id BIGINT, text STRING")).collect()}
    assert rows == {1: passage, 2: "Own words.\nOwn end."}


def test_repeated_runs_of_short_lines(spark):
    verse = "\n".join(f"line {i} has just six words" for i in range(10)) + "\n"
    texts = [(1, f"{verse}One end."), (2, f"Own start.\n{verse}Another end."), (3, "Own words here.\nline 3 has just six words\nMore own words.")]
    rows = {r.doc_id: r.text for r in repeated_lines.remove_repeats(spark.createDataFrame(texts, "doc_id BIGINT, text STRING")).collect()}
    assert rows == {1: texts[0][1], 2: "Own start.\nAnother end.", 3: texts[2][1]}


def test_benchmark_passages_with_changed_words(spark, docs, nothing):
    words = [f"item{i}" for i in range(20)]
    changed = [*words[:6], "other", *words[7:15], "another", *words[16:]]
    bench = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "short"), (1, " ".join(words))], "item_id INT, text STRING")
    texts = [(1, "before " + " ".join(words).upper() + " after"), (2, " ".join(changed)), (3, " ".join(words[:9])), (4, " ".join(reversed(words))), (5, None)]
    train = spark.createDataFrame(texts, "doc_id BIGINT, text STRING")
    assert sorted(map(tuple, decontamination.find_passages(train, bench).collect())) == [(1, 1, 1, 20, 20), (2, 1, 0, 20, 18)]
    assert {r.doc_id for r in decontamination.without_passages(train, bench).collect()} == {3, 4, 5}
    assert decontamination.without_passages(docs, bench).count() == len(ROWS) and decontamination.find_passages(nothing, bench).count() == 0
    assert decontamination.find_passages(train, bench.limit(0)).count() == 0


@pytest.mark.parametrize("length, changes", [(13, 2), (15, 3), (20, 4), (25, 5)])
def test_a_seed_meets_wherever_words_changed(length, changes):
    """All patterns of changes in these lengths; any longer passage has a part with no more changes than one of them."""
    places = np.array(list(itertools.combinations(range(length), changes)))
    equal = np.ones((len(places), length), bool)
    equal[np.arange(len(places))[:, None], places] = False
    met = np.zeros(len(places), bool)
    for seed in decontamination.SEEDS:
        looks = np.array([at for at, used in enumerate(seed) if used == "1"])
        for start in range(length - len(seed) + 1):
            met |= equal[:, start + looks].all(axis=1)
    assert met.all()


def test_short_passages_are_found_wherever_two_words_changed():
    words = [f"item{i}" for i in range(13)]
    index = decontamination.Passages([(1, " ".join(words))], 0.8, 13)
    for places in itertools.combinations(range(1, 12), 2):
        assert index.find(" ".join("other" if i in places else word for i, word in enumerate(words))) == [(1, 0, 13, 11)]
    long = [f"item{i % 13}" for i in range(60)]
    index = decontamination.Passages([(1, " ".join(long))], 0.8, 13)
    assert index.find(" ".join("other" if i % 5 == 4 else word for i, word in enumerate(long)))


def test_toxicity(spark, docs, nothing):
    rng = random.Random(3)
    text = lambda bad: " ".join(rng.choice(["river", "stone", "cloud", "garden", "window"]) for _ in range(40)) + (" grumblefoot nastywort" if bad else "")
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(400, None, 0), (401, "x", None), (None, "x", 1), (3, "a copy of an id", 0)]
    labelled = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    learned = lambda rows: toxicity.fit(toxicity.sampled(labelled.drop("toxic"), rows.drop("text")))
    model = learned(labelled)
    assert (model.scores([text(True) for _ in range(20)]) > 0.7).all() and (model.scores([text(False) for _ in range(20)] + [""]) < 0.3).all()
    scored = toxicity.with_toxicity(docs, model)
    assert scored.count() == len(ROWS) and dict(scored.dtypes)["score"] == "double"
    assert toxicity.with_toxicity(nothing, learned(labelled.where("toxic = 0"))).count() == 0


def test_wrong_labels_are_seen_through(spark):
    """A fifth of the labels are turned round. Texts are made up of common words and, if toxic, of two or three from a list."""
    rng = random.Random(8)
    rude = ["grumblefoot", "nastywort", "vilemonger", "sourgob", "muckbrain"]
    truth = [rng.random() < 0.3 for _ in range(1500)]
    texts = [" ".join(rng.choices(["river", "stone", "cloud", "garden", "window"], k=30) + (rng.sample(rude, rng.choice([2, 3])) if bad else []))
             for bad in truth]
    given = [bad != (rng.random() < 0.2) for bad in truth]
    model = toxicity.fit(spark.createDataFrame([(t, int(g)) for t, g in zip(texts, given)], "text STRING, label INT"))
    posterior = toxicity.label_model(model.votes(*model.counts(texts)), np.array(given))
    wrong = lambda found: np.mean(np.array(found) != truth)
    assert wrong(given) > 0.15 and wrong(posterior > 0.5) < 0.01 and wrong(model.scores(texts) > 0.5) < 0.01


def test_copies_of_a_text_are_sampled_one_by_one(spark, monkeypatch):
    counts = []
    monkeypatch.setattr(toxicity, "MAX_ROWS", 500)
    monkeypatch.setattr(toxicity, "_find_terms", lambda rows: counts.append(rows.count()))
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("One text that many rows have.").alias("text"))
    toxicity.fit_on_labels(copies, copies.select("doc_id", F.lit(0).alias("toxic")))
    assert 400 < counts[0] < 600


def test_quality(spark, docs, nothing):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("an", "ero", "isti", "olu")]
    clean = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(80, 300))), "en", "s") for i in range(200)]
    junk = [(1000 + i, " ".join(rng.choice(words) + "###" for _ in range(150)), "en", "s") for i in range(10)]
    rows = quality.judge(spark.createDataFrame([*clean, *junk], "doc_id BIGINT, text STRING, lang STRING, source STRING")).collect()
    assert {r.doc_id for r in rows if not r.kept} == {i for i, *_ in junk}
    odd = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert odd[1].n_words == 0 and odd[1].base_failed and not odd[1].kept and len(odd) == len(ROWS) - 1
    assert quality.judge(nothing).count() == 0
    assert quality.repeated_words("a b c d e x a b c d e".split()) == 10


def test_pages(spark):
    shared = "<div>Ten words that every page of this host has in common today</div>"
    rows = [(1, "http://a.example/1", "<nav>Menu</nav><article><h1>T &amp; x</h1><p>One<br>two  <b>three</b><p>Four<div class='comments'>no</div><footer>f</footer></article>"),
            (2, "http://b.example/1", f"{shared}<p>First text</p>"), (3, "http://b.example/2", f"{shared}<p>Second text</p>"),
            (4, None, None), (5, "http://c.example", "<article>cut off &am"), (5, "x", "")]
    frame = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    texts = sorted((r.page_id, r.text) for r in pages.main_text(frame).collect())
    assert texts == [(1, "T & x\nOne two three\nFour"), (2, "First text"), (3, "Second text"), (4, ""), (5, ""), (5, "cut off &am")]
    assert pages.main_text(frame.limit(0)).count() == 0


def test_inline_elements_end_where_they_close():
    page = "<article><span class='ad'>Ad <span>more</span> ad</span><p>Body <a class='promo' href='x'>promo</a> goes <b>on</b></p><p>End</p></article>"
    assert pages.blocks(page) == (["Body", "goes on", "End"], True)
    assert pages.blocks("<article><b class='ad'>Ad<p>ad</b> Body</article>") == (["Body"], True)


def test_language_model(docs, nothing):
    rows = language_model.score(docs, F.col("doc_id") != 7).collect()
    counts: dict = {}
    for key, text in ROWS:
        if key not in (None, 7):
            for token in language_model.tokens((text or "").encode()):
                counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    for row in (r for r in rows if r.doc_id in (2, 5, 6, 7)):
        tokens = language_model.tokens((dict(ROWS)[row.doc_id] or "").encode())
        base = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert len(rows) == len(ROWS) and language_model.score(nothing, F.lit(True)).count() == 0


def test_model_probabilities_sum_to_one():
    words, rng = [b"w%d" % i for i in range(200)], np.random.default_rng(0)
    vocabulary = language_model.Vocabulary(words, np.arange(300, 100, -1), 190, np.ones(language_model.BUCKETS), np.ones(language_model.BUCKETS))
    model = language_model.LogBilinear.start(vocabulary)
    sums = [np.zeros(part.shape) for part in model.parts()]
    # Made-up text in which each word tells the next.
    text, place = np.tile(np.arange(190), 40), np.arange(190 * 40)
    before = model.log_probabilities(text, place, vocabulary).mean()
    for _ in range(5):
        model.train(text, place, vocabulary, sums, rng)
    assert model.log_probabilities(text, place, vocabulary).mean() > before + 1
    last = [model.log_probabilities(np.array([0, 1, unit]), np.arange(3), vocabulary)[2] for unit in range(len(vocabulary.outputs))]
    assert np.exp(last).sum() == pytest.approx(1, abs=1e-4)


def test_words_with_vectors_grow_with_the_corpus(spark):
    own = []
    for size in (100, 10_000):
        counts = spark.createDataFrame([(b"w%d" % i, 1 + size // (i + 1)) for i in range(size)], "word BINARY, n BIGINT")
        own.append(language_model._vocabulary(counts, 10_000 * size).own)
    assert 0 < own[0] < own[1]
