"""Similar documents and vectors against brute force over all pairs."""

import random
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from leadline.llm import set_join
from leadline.llm.blocks import sent_if_few
from leadline.llm.set_join import similar_sets
from leadline.llm.shingles import shingle_set
from leadline.llm.vector_join import similar_vectors


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def brute_sets(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(words, len(found))
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if found else set()


@pytest.mark.parametrize("words, similarity", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_groups_equal_brute_force(spark, words, similarity):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(12):  # made-up texts, each with copies that differ in a few words
        base = rng.choices(vocabulary, k=rng.choice((4, 9, 30, 120)))
        for changes in (0, 0, 1, 2, 4):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy).upper() if changes == 2 else "\n".join(copy))
    texts += [None, "", " \t ", "one", "One", "one two", "é É", " "]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, component long")
    sets = {i: brute_sets(t, words) for i, t, *_ in rows}
    links = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9]
    want = components(sets, links)
    got = similar_sets(docs, words=words, similarity=similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}


@pytest.mark.parametrize("words, similarity", [(3, 0.9), (5, 0.8)])
def test_short_texts_that_differ_in_the_last_word_are_linked(spark, words, similarity):
    rng = random.Random(4)
    texts = []
    for _ in range(400):  # made-up texts
        longer = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(9, 30))]
        texts += [" ".join(longer), " ".join(longer[:-1])]
    sets = [brute_sets(t, words) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9]
    assert len(links) > 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = similar_sets(docs, words=words, similarity=similarity).collect()
    assert {r.doc_id: r.component_id for r in got} == components(range(len(texts)), links)


def test_a_large_group_of_near_copies_sends_few_links(spark, monkeypatch):
    """Several hundred near copies link once each inside a task, and are compared through centres."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(500):  # made-up texts
        copy = list(base)
        for _ in range(rng.choice((1, 2)) if rng.random() < 0.95 else 8):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = [shingle_set(t, 5) for t in texts]
    held = [np.stack([s, np.full(len(s), k, np.uint64)], 1) for k, s in enumerate(set_join.signatures(x, 0.8) for x in sets)]
    _, _, a, _ = set_join._settle_signatures(np.concatenate(held))
    assert len(a) < len(texts)

    monkeypatch.setattr(set_join, "BLOCK_FEATURES", 1 << 12)  # some twenty sets to a block
    compared, run = spark.sparkContext.accumulator(0), set_join._compare

    def counting(similarity):
        inner = run(similarity)

        def count(table):
            compared.add(len(table))
            return inner(table)
        return count

    monkeypatch.setattr(set_join, "_compare", counting)
    brute = [brute_sets(t, 5) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if len(brute[a] & brute[b]) >= 0.8 * len(brute[a] | brute[b])]
    got = similar_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == components(range(len(texts)), links)
    assert compared.value < 8 * len(texts)  # all blocks of the group with each other are over 25 times its sets


def test_a_value_of_many_sets_sends_few_pairs():
    pairs = np.array([(5, k) for k in range(1, 101)] + [(9, 1), (9, 2), (7, 3), *[(8, 4)] * 50], dtype=np.uint64)
    value, key, keys, common = set_join._settle_features(pairs)
    assert sorted(zip(value.tolist(), key.tolist())) == [(5, 1), (5, 100), (7, 3), (8, 4), (8, 4), (9, 1), (9, 2)]
    assert keys.tolist() == list(range(2, 100)) and set(common.tolist()) == {1}
    value, key, a, b = set_join._settle_signatures(pairs)
    assert list(zip(value.tolist(), key.tolist())) == [(5, 1), (7, 1), (8, 1), (9, 1)]  # 3 and 4 are linked to 1
    assert a.tolist() == list(range(2, 101)) and set(b.tolist()) == {1}


def test_repeated_and_keyless_documents(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d"), (3, None)],
                                 "doc_id long, text string")
    got = sorted(similar_sets(docs, words=2).collect(), key=str)
    assert [tuple(r)[:3] for r in got] == [(1, 3, 1), (1, 3, 1), (2, 3, 1), (3, 0, 3), (None, 3, None)]
    assert similar_sets(docs.where("false")).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        base = rng.normal(size=16) if i % 5 == 0 else base
        rows.append((i, i // 5 % 3, (base + rng.normal(size=16) * rng.choice([0, 0.02, 0.1])).tolist()))
    odd = [(300, None, rows[0][2]), (301, 0, None), (302, 0, []), (303, 0, [0.0] * 16), (304, 0, [float("nan")] + [1.0] * 15),
           (305, 0, [None] + [1.0] * 15), (306, 0, [1.0, 2.0]), (307, 0, [1e-200] * 16), (308, 0, [3e200] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    unit = {i: (k, np.array(v) / max(map(abs, v))) for i, k, v in [*rows, odd[6], *odd[7:]]}
    unit = {i: (k, v / np.linalg.norm(v)) for i, (k, v) in unit.items()}
    links = [(a, b) for a in unit for b in unit if b < a and unit[a][0] == unit[b][0]
             and len(unit[a][1]) == len(unit[b][1]) and unit[a][1] @ unit[b][1] >= 0.98]
    want = components(range(309), links)
    got = {r.vec_id: r for r in similar_vectors(vectors).collect()}
    assert len(got) == 309
    for i, r in got.items():
        assert (r.n_links, r.component_id, r.kept) == (sum(i in pair for pair in links), want[i], want[i] == i)
    assert similar_vectors(vectors.where("false")).count() == 0


def test_few_rows_with_long_lists_do_not_pass_through_the_driver(spark):
    def sent(rows):
        return "broadcast" in sent_if_few(rows)._jdf.queryExecution().analyzed().toString()

    rows = spark.range(500)
    assert sent(rows)
    assert not sent(rows.withColumn("names", F.array_repeat(F.lit("x" * 100), 1000)))
