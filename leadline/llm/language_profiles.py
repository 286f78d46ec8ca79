"""The language of a text, by comparing its most frequent letter n-grams with those of known languages.

A profile lists n-grams of one to three characters, the most frequent first. A text's profile is
compared with each language's: every n-gram counts by how far it is out of place, and one that the
language's profile lacks counts most. The language with the smallest sum wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.llm.texts import id_and_text

PROFILE = 400  # n-grams of a profile
PIECE = 1 << 20  # characters that are counted at a time
UNKNOWN = "und"
_BITS = np.uint64(21)  # of a character in an n-gram's number
_GAP = 1  # stands for everything between words


@cache
def _letters() -> np.ndarray:
    """For every character its lower case if it is a letter, else the gap."""
    every = map(chr, range(sys.maxunicode + 1))
    return np.array([ord(c.lower()[0]) if c.isalpha() else _GAP for c in every], dtype=np.uint32)


def _summed(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))[:len(numbers)]
    return numbers[first], np.add.reduceat(counts[order], first) if len(first) else counts


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text as numbers, and how often each occurs.

    A word is a run of letters; it is read in lower case with a gap before and after it. N-grams
    do not reach over a gap. Long texts are counted piece by piece.
    """
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    rest = np.array([_GAP], dtype=np.uint64)  # what the next piece continues
    text = text or ""
    for k in range(0, len(text) + 1, PIECE):
        last = k + PIECE > len(text)
        piece = _letters()[np.frombuffer(text[k:k + PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)]
        c = np.concatenate([rest, piece.astype(np.uint64), np.full(int(last), _GAP, np.uint64)])
        c = c[np.concatenate([[True], (c[1:] != _GAP) | (c[:-1] != _GAP)])]
        two = c[:-1] << _BITS | c[1:]
        three = (two[:-1] << _BITS | c[2:])[c[1:-1] != _GAP]
        # the last two characters are counted as a pair and as single letters now, and begin the next piece
        fresh = 0 if k == 0 else len(rest) - 1
        one = c[fresh + (k > 0):]
        numbers, counts = np.unique(np.concatenate([one[one != _GAP], two[fresh:], three]), return_counts=True)
        found.append((numbers, counts))
        rest = c[-2:]
        if len(found) > 16:
            found = [_summed(*map(np.concatenate, zip(*found)))]
    return _summed(*map(np.concatenate, zip(*found)))


def profile(numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; of equally frequent ones, the smaller number comes first."""
    return numbers[np.lexsort((numbers, -counts))[:PROFILE]]


@dataclass
class LanguageProfiles:
    """The languages, all n-grams of their profiles, and each n-gram's place in each of them."""

    languages: list[str]
    numbers: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, profiles: dict[str, list[int]]) -> LanguageProfiles:
        languages = sorted(profiles)
        numbers = np.array(sorted({n for p in profiles.values() for n in p}), dtype=np.uint64)
        places = np.full((len(languages), len(numbers) + 1), -1, dtype=np.int64)
        for k, language in enumerate(languages):
            at = np.searchsorted(numbers, np.array(profiles[language], dtype=np.uint64))
            places[k, at] = np.arange(len(at))
        return cls(languages, numbers, places)

    def guess(self, text: str | None) -> tuple[str, float]:
        """The language with the least distance, and how close it is: 1 for an equal profile, 0 for no n-gram in common.

        Of languages at the same distance, the first by name wins.
        """
        own = profile(*ngram_counts(text))
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.numbers, own)
        known = at < len(self.numbers)
        known[known] = self.numbers[at[known]] == own[known]
        places = self.places[:, np.where(known, at, len(self.numbers))]
        apart = np.where(places < 0, PROFILE, np.abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(apart))
        return self.languages[best], 1 - float(apart[best]) / (PROFILE * len(own))


def learn_languages(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Profiles of all languages that ``lang_col`` names, counted over every row with a language.

    What is sent to the driver are ``PROFILE`` n-grams per language. NULL and empty texts add
    nothing, repeated rows count each time, and a language without letters is not learned.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
                by_language.setdefault(language, []).append(text.as_py())
            for language, texts in by_language.items():
                numbers, counts = ngram_counts("\n".join(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(numbers), pa.string()), pa.array(numbers.view(np.int64)),
                     pa.array(counts)], ["lang", "ngram", "n"])

    texts, _ = id_and_text(docs, lang_col, text_col)
    counted = (texts.withColumnRenamed("doc_id", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
               .select(F.col("lang").cast("string"), "text").mapInArrow(count, "lang string, ngram long, n long")
               .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    profiles: dict[str, list[int]] = {}
    for row in sorted(counted.withColumn("place", place).where(F.col("place") <= PROFILE).collect(),
                      key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return LanguageProfiles.of(profiles)


def guess_languages(docs: DataFrame, profiles: LanguageProfiles, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` per row, the score from 0 to 1.

    A text that is NULL or has no letter gives ``und`` and 0, as does every text where no language
    was learned. Repeated rows and rows without an id come back like all others.
    """
    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.guess(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    texts, id_type = id_and_text(docs, id_col, text_col)
    return (texts.mapInArrow(guess, f"doc_id {id_type}, lang_pred string, score double")
            .withColumnRenamed("doc_id", id_col))
