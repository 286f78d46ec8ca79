"""Language profiles against counting by hand, and on languages made up from different syllables."""

import random
from collections import Counter

import pytest

from leadline.llm import language_profiles as lp


def counted(text):
    found = Counter()
    for word in "".join(c.lower()[0] if c.isalpha() else " " for c in text).split():
        word = f"\x01{word}\x01"
        found.update(word[i:i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1) if word[i:i + n] != "\x01")
    return found


@pytest.mark.parametrize("piece", [1 << 20, 1, 2, 3, 5])
def test_ngrams_equal_counting_by_hand(monkeypatch, piece):
    monkeypatch.setattr(lp, "PIECE", piece)
    for text in ["", "a", "ab cd", "  ab--cd e", "Éa b1cd \n x", "abc  d   efg", " ", "中文 字", "İx", "a" * 70]:
        numbers, counts = lp.ngram_counts(text)
        written = ["".join(chr(int(n) >> 21 * k & 0x1FFFFF) for k in (2, 1, 0)).lstrip("\0") for n in numbers]
        assert dict(zip(written, counts.tolist())) == counted(text)


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    syllables = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ein", "üb", "er"], "xc": ["ção", "nh", "os", "é"]}

    def text(lang, words):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(words))

    rows = [(i, text(lang, rng.randint(5, 60)), lang, "x") for i, lang in enumerate(rng.choices(list(syllables), k=300))]
    # made-up rows without a language, without letters, and repeated ones
    odd = [(900, None, "xa", "x"), (901, "", "xb", "x"), (902, "12 !?", None, "x"), (903, "ka to", None, "x"), (None, "ka mi", "xa", "x")]
    docs = spark.createDataFrame(rows + odd + odd, "doc_id long, text string, lang string, score string")
    profiles = lp.learn_languages(docs.where("doc_id % 3 != 0"))
    assert profiles.languages == ["xa", "xb", "xc"]
    got = [tuple(r) for r in lp.guess_languages(docs, profiles).collect()]
    assert len(got) == docs.count() and all(0 <= score <= 1 for *_, score in got)
    guessed = {doc: lang for doc, lang, _ in got}
    assert sum(guessed[i] == lang for i, _, lang, _ in rows) >= 297
    assert [guessed[k] for k in (900, 901, 902, 903, None)] == ["und", "und", "und", "xa", "xa"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in lp.guess_languages(docs, lp.learn_languages(docs)).collect()] == [(1, "und", 0.0)]
    assert lp.guess_languages(docs.limit(0), lp.learn_languages(docs.limit(0))).count() == 0
