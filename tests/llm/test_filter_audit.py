"""What filters remove, in all orders, against applying them one after another; and the text trie."""

import random
import re
from itertools import permutations

import pytest

from leadline.llm import filter_audit, text_trie
from leadline.llm.text_trie import TextTrie, prefix_ranges

SCHEMA = "doc_id long, text string, source string, part string, n int, failed string"


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {letter for letter, fails in found.items() if fails}


def applied(docs, labels):
    """The audit, by applying every order of the filters to every document."""
    lowest = {}
    for i, text, *_ in docs:
        if i is not None:
            lowest[text or ""] = min(i, lowest.get(text or "", i))
    judged = {}
    for i, text, source, *_ in docs:
        fails = failed(text or "") | ({"E"} if i is not None and lowest[text or ""] < i else set())
        judged.setdefault(source or "", []).append((fails, labels.get(i, (0, 0))))
    out = {}
    for part, rows in judged.items():
        alone = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[0]]
                left = [r for r in left if letter not in r[0]]
                alone[letter] += len(gone)
                fails = sum(letter in r[0] for r in rows)
                out[part, order, step] = [len(left), len(gone), fails - len(gone), sum(r[0] == {letter} for r in rows),
                                          sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone), letter]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = alone[row[-1]]
    return {k: tuple(v) for k, v in out.items()}


def made_up_documents():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "A", "a # b", "é" * 30, "Ünï\x1cx\xa0y"]
    for _ in range(12):
        words = rng.choices(["one", "Two", "tHREE", "four#", "é", "five", *[f"w{k}" for k in range(300)]], k=rng.choice((5, 199, 200, 420)))
        texts += [" ".join(words), "\n".join(words), " ".join(words) + " end"]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", "", None]), "clash", 1, "x") for i in range(300)]
    return rows + [rows[5], (None, "a # b", "a", None, None, None), (None, "a # b", "a", None, None, None)]


@pytest.mark.parametrize("held", [1 << 26, 40])
def test_every_order_equals_applying_the_filters(spark, monkeypatch, held):
    monkeypatch.setattr(filter_audit, "HELD", held)
    docs = made_up_documents()
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 300, 3)}
    got = filter_audit.filter_audit(spark.createDataFrame(docs, SCHEMA),
                                    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"))
    assert {(r[0], r[1], r[2]): tuple(r)[3:] for r in got.collect()} == applied(docs, labels)


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_audit(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_words_of_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(filter_audit, "PIECE", 7)
    for _, text, *_ in made_up_documents():
        text = text or ""
        assert filter_audit.failed_filters(text.encode()) == sum(1 << "ABCD".index(x) for x in failed(text))


def test_a_trie_gives_all_texts_back():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(9))).encode() for _ in range(500)]
    trie = TextTrie()
    for i, text in enumerate(texts):
        trie.insert(text, (500 - i,))
    found = {text: (end.smallest, sum(end.rows.values())) for text, end in trie.texts()}
    assert found == {t: (min(500 - i for i, x in enumerate(texts) if x == t), texts.count(t)) for t in texts}


def test_texts_with_one_beginning_are_dealt_over_tasks(spark, monkeypatch):
    """A third of the texts share a beginning longer than a bound, another third are copies of one text."""
    monkeypatch.setattr(text_trie, "PREFIX", 20)
    texts = [f"{'x' * 40}{i}" for i in range(600)] + ["same" * 20] * 600 + [f"{i * 7919 % 600} text" for i in range(600)]
    ranges = prefix_ranges(spark.createDataFrame([(t,) for t in texts], "text string"), 12)
    parts = [ranges.part(t.encode()) for t in set(texts)]
    assert set(parts) <= set(range(12))
    assert max(map(parts.count, set(parts))) < 300
