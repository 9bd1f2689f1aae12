"""Spelling variants against a search through all edits of each word. The misspelt words are made up."""

import random
from collections import Counter

from linenkit.llm.spelling import count_words, group_variants, spelling_variants


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {w for a, b in cuts for w in [a + b[1:], *(a + c + b for c in letters), *(a + c + b[1:] for c in letters if b)]} - {word}


def plain(counts, times=10):
    letters, out, form = set("".join(counts)), {}, {}
    for word, n in counts.items():
        near = sorted(edits(word, letters) & counts.keys(), key=lambda w: (-counts[w], w))
        form[word] = near[0] if near and counts[near[0]] >= times * n else None
        out[word] = [n, len(near), counts.get(form[word])]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (word, form[word], root, *out[word])
    return set(out.values())


def test_variants_equal_a_search_through_all_edits(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abeéÿst") for _ in range(rng.randint(7, 9))): rng.choice([2, 3, 40, 900, 20_000]) for _ in range(300)}
    for word in list(words):
        for variant in rng.sample(sorted(edits(word, "abÿ")), 4):
            words.setdefault(variant, rng.choice([2, 5, 60]))
    words["a" * 70_000] = 3
    words["a" * 69_999] = 30
    table = spark.createDataFrame(list(words.items()), "word STRING, n BIGINT").repartition(6)
    short = {w: n for w, n in words.items() if len(w) < 100}
    found = {tuple(r) for r in group_variants(table).collect()}
    assert {r for r in found if len(r[0]) < 100} == plain(short)
    assert {(len(w), len(root), near) for w, _, root, _, near, _ in found if len(w) > 100} == {(70_000, 69_999, 1), (69_999, 69_999, 1)}


def test_counted_words(spark):
    texts = ["Bedding, BEDDING; beddings!", None, "", "ÉTAGÈRES étagÈres bedding", "short words only", "ÉTAGÈRES 1beddings2"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text STRING, word INT")
    whole = Counter({"bedding": 3, "beddings": 2, "ÉtagÈres": 2})
    assert {r.word: r.n for r in count_words(docs).collect()} == whole
    assert spelling_variants(docs).where("root = 'bedding'").count() == 1
    assert spelling_variants(docs.limit(0)).count() == 0
