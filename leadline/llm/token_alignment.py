"""Which tokens of two tokenizers stand for the same bytes of a text, and how firmly ids belong together.

The places that the libraries report, characters for one and bytes for the other, are coarse: tokens
that share a character of several bytes all report the whole of it. There the decoded bytes of the
tokens tell where each ends.

Neither tokenizer joins a space or a line end to what stands before it. So a text is cut wherever
one of these follows something else, each different segment is aligned once, and long texts need
little memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.texts import id_and_text
from leadline.llm.tokens import letters_of_bytes, tokenizer_file
from leadline.session import reliable_checkpoint

PIECE_FILE = "piece_bpe_32k.model"
# from a space or line end after something else to the next such one; other white space is left within
SEGMENT = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
FIRST = " a"  # begins every text that is encoded, as the piece tokenizer changes a text's beginning
HELD_SEGMENTS = 1 << 18  # segments that a worker remembers, and as many of those before
AT_ONCE = 1 << 10  # segments that are encoded together
LONG = 1 << 18  # characters of a text whose segments are not held at once
PART = 1 << 16  # segments whose results are held at a time
SENT_PAIRS = 1 << 20  # id pairs whose counts are sent to every task: the most frequent ones
COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def byte_ends(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends, from the bytes of its reported span and the number of bytes it has.

    A span that is as long as its token tells the end. The others are counted on from the last such end.
    """
    total = np.cumsum(lengths)
    exact = np.where(ends - starts == lengths, np.arange(len(ends)), -1)
    last = np.maximum.accumulate(exact)
    return total + np.where(last < 0, 0, (ends - total)[last])


class Aligner:
    """Aligns texts that begin with a space; remembers the segments it has seen."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self.bytewise = Tokenizer.from_file(byte_file)
        self.bytewise.encode_special_tokens = True  # their names in a text are plain text
        letters = letters_of_bytes()
        self.byte_tokens = [b""] * self.bytewise.get_vocab_size()
        for token, k in self.bytewise.get_vocab().items():
            self.byte_tokens[k] = bytes(letters[c] for c in token if c in letters)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        names = [self.pieces.id_to_piece(k) for k in range(self.pieces.get_piece_size())]
        if any(re.search(r"[^▁]▁|.\n|\n.", name, re.DOTALL) for name in names):
            raise ValueError("pieces that reach over a space or line end cannot be aligned by segments")
        self.piece_tokens = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(k) else
                             name.replace("▁", " ").encode() for k, name in enumerate(names)]
        self.byte_lengths, self.piece_lengths = (np.array([len(t) for t in tokens])
                                                 for tokens in (self.byte_tokens, self.piece_tokens))
        longest = max(len(self.byte_tokens), len(names))
        self.written = [f"{k}{mark}" for mark in ",|;\n" for k in range(longest)]  # an id and what follows it
        self.longest = longest
        self.seen: dict[str, tuple[str, bytes, bytes] | None] = {}
        self.before: dict[str, tuple[str, bytes, bytes] | None] = {}  # what was seen until the last change

    def _align(self, segments: list[str]) -> None:
        """Remembers for each segment its groups as text, its numbers of tokens and groups, and its linked id pairs.

        The segments are encoded as one text. Where the tokens do not give back its bytes, it is
        halved until the segments that are to blame stand alone; those are remembered as None.
        """
        segments = [FIRST, *segments]
        text = "".join(segments)
        encoding = self.bytewise.encode(text, add_special_tokens=False)
        data = text.encode("utf-8", "surrogatepass")
        pieces = self.pieces.encode(data[1:], return_type="offset_mapping")  # the library adds the first space
        a, b = encoding.ids, pieces["ids"]
        if b"".join([self.byte_tokens[k] for k in a]) != data or b"".join([self.piece_tokens[k] for k in b]) != data:
            if len(segments) == 2:
                self.seen[segments[1]] = None
            else:
                self._align(segments[1:len(segments) // 2 + 1])
                self._align(segments[len(segments) // 2 + 1:])
            return
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        place = np.concatenate([[0], np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))])
        a, b = np.array(a), np.array(b)
        spans = place[np.fromiter(chain.from_iterable(encoding.offsets), np.int64, 2 * len(a))]  # characters to bytes
        a_ends = byte_ends(spans[::2], spans[1::2], self.byte_lengths[a])
        spans = 1 + np.fromiter(chain.from_iterable(pieces["offsets"]), np.int64, 2 * len(b))
        spans[0] = 0
        b_ends = byte_ends(spans[::2], spans[1::2], self.piece_lengths[b])

        group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        segment_ends = place[np.cumsum([len(s) for s in segments])]
        # between two neighbouring ends lies what exactly one token of each tokenizer covers
        ends = np.union1d(a_ends, b_ends)
        pairs = (a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]).tobytes()
        # the tokens of a group, first of one and then of the other tokenizer, with the mark after each
        group = np.concatenate([np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(group * 2 + side, kind="stable")
        group, side, ids = group[order], side[order], np.concatenate([a, b])[order]
        mark = np.where(np.append(group[1:] != group[:-1], True), 2, np.append(side[1:] != side[:-1], False))
        last = np.isin(group_ends, segment_ends, assume_unique=True)[group] & (mark == 2)
        mark[last] = 3
        groups = "".join([self.written[k] for k in (mark * self.longest + ids).tolist()]).split("\n")
        cuts = [np.searchsorted(x, segment_ends, side="right") for x in (a_ends, b_ends, group_ends)]
        counts = np.diff(np.stack(cuts, 1), axis=0, prepend=0).tobytes()
        links = [0, *(8 * np.searchsorted(ends, segment_ends, side="right")).tolist()]
        for k, segment in enumerate(segments):
            self.seen[segment] = groups[k], counts[24 * k:24 * k + 24], pairs[links[k]:links[k + 1]]

    def learn(self, segments: Iterable[str]) -> None:
        """Aligns the segments that are new. When many are held, those that do not come up again are forgotten."""
        if len(self.seen) > HELD_SEGMENTS:
            self.before, self.seen = self.seen, {}
        new = {s for s in segments if s not in self.seen}
        known = new & self.before.keys()
        self.seen.update((s, self.before[s]) for s in known)
        new = list(new - known)
        joined = [s for s in new if not s[-1].isspace()]  # a space after white space is no cut
        for k in range(0, len(joined), AT_ONCE):
            self._align(joined[k:k + AT_ONCE])
        for segment in new:
            if segment[-1].isspace():
                self._align([segment])

    @staticmethod
    def segments(text: str | None) -> Iterable[str]:
        """The segments of a text with a space before it, as a list unless the text is long."""
        if not text:
            return []
        text = " " + text
        return SEGMENT.findall(text) if len(text) <= LONG else map(itemgetter(0), SEGMENT.finditer(text))

    def align(self, segments: Iterable[str]) -> tuple[list[int], str, np.ndarray, np.ndarray]:
        """Numbers of tokens (both), groups and links; the hash of the groups; linked pairs and how often each occurs.

        A text without segments, or that the tokens do not give back, has no tokens.
        """
        digest, sizes, pairs = hashlib.sha256(), np.zeros(3, np.int64), [np.empty((2, 0), np.int64)]
        segments = iter(segments)
        while part := list(islice(segments, PART)):
            self.learn(part)
            found = [self.seen[s] for s in part]
            if None in found:
                return [0, 0, 0, 0], "", np.empty(0, np.int64), np.empty(0, np.int64)
            groups, counts, links = zip(*found)
            digest.update(((";" if sizes[2] else "") + ";".join(groups)).encode())
            sizes = sizes + np.frombuffer(b"".join(counts), np.int64).reshape(-1, 3).sum(axis=0)
            pairs.append(np.stack(np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)))
        pair, times = np.concatenate(pairs, axis=1)
        if len(pairs) > 2:
            pair, at = np.unique(pair, return_inverse=True)
            times = np.bincount(at, weights=times).astype(np.int64)
        return [*sizes.tolist(), int(times.sum())], digest.hexdigest() if sizes[0] else "", pair, times


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One per worker process, so that later tasks find the segments of earlier ones."""
    return Aligner(byte_file, piece_file)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, pair and times of every linked pair of a batch of aligned texts."""
    pairs = [np.frombuffer(x.as_buffer(), np.int64) if x.is_valid else np.empty(0, np.int64) for x in batch["pairs"]]
    times = [np.frombuffer(x.as_buffer(), np.int32) if x.is_valid else np.empty(0, np.int32) for x in batch["times"]]
    row = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
    return row, np.concatenate([np.empty(0, np.int64), *pairs]), np.concatenate([np.empty(0, np.int64), *times])


def _find(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_values, values), max(0, len(sorted_values) - 1))
    return at, sorted_values[at] == values if len(sorted_values) else np.zeros(len(values), bool)


def aligned_tokens(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", byte_file: str | None = None,
                   piece_file: str | None = None, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """One row per document with the numbers of its tokens, groups and links, and what its links say.

    Each text is read with a space before it by a byte-level tokenizer (a) and a piece tokenizer
    (b). A group ends wherever a token of both ends; two tokens are linked if they share bytes. An
    id pair's count is the number of rows with such a link. ``n_best`` counts the links whose pair
    is the most frequent of its a id, ties included; ``count_sum`` adds up the counts of all links.

    The counts of the ``sent_pairs`` most frequent pairs go to every task. All others, each in few
    documents, are joined by a shuffle. Texts that are NULL or empty, or that the tokens do not give
    back byte by byte, have no tokens and an empty hash. Repeated rows come back and count each time.
    """
    byte_file, piece_file = tokenizer_file(byte_file), tokenizer_file(piece_file, PIECE_FILE)
    texts, id_type = id_and_text(docs, id_col, text_col)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        for batch in batches:
            found = []
            for k in range(0, len(batch), 256):
                cut = [both.segments(text) for text in batch["text"][k:k + 256].to_pylist()]
                both.learn(chain.from_iterable(c for c in cut if isinstance(c, list)))  # of many texts together
                found += map(both.align, cut)
            numbers = np.array([f[0] for f in found], dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, numbers), pa.array([f[1] for f in found], pa.string()),
                 pa.array([f[2].tobytes() for f in found], pa.binary()),
                 pa.array([f[3].astype(np.int32).tobytes() for f in found], pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, n = np.unique(_flat(batch)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    aligned = reliable_checkpoint(texts.mapInArrow(align, f"doc_id {id_type}, {COLUMNS}, pairs binary, times binary")
                                  .withColumn("row", F.monotonically_increasing_id()))
    counts = reliable_checkpoint(aligned.select("pairs", "times").mapInArrow(holders, "pair long, n long")
                                 .groupBy("pair").agg(F.sum("n").alias("n")))
    a_id = F.shiftright("pair", 32)
    best = counts.groupBy(a_id.alias("a")).agg(F.max("n").alias("most"))  # one row per id of the vocabulary
    best_of = np.zeros(1 + (best.agg(F.max("a")).first()[0] or 0), np.int64)
    for a, most in best.collect():
        best_of[a] = most
    frequent = counts.orderBy(F.desc("n"), "pair").limit(sent_pairs)
    sent = frequent.orderBy("pair").toPandas()
    sent_pair, sent_n = sent["pair"].to_numpy(np.int64), sent["n"].to_numpy(np.int64)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pair, times = _flat(batch)
            at, here = _find(sent_pair, pair)
            row, pair, times, n = row[here], pair[here], times[here], sent_n[at[here]] if len(sent_n) else at[here]
            best_here = n == best_of[pair >> 32]
            sums = [np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)]
            np.add.at(sums[0], row[best_here], times[best_here])
            np.add.at(sums[1], row, times * n)
            yield pa.RecordBatch.from_arrays([*batch.select(plain).columns, *map(pa.array, sums)],
                                             [*plain, "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, pair, times = _flat(batch)
            away = ~_find(sent_pair, pair)[1]
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(pa.array(row[away])), pa.array(pair[away]), pa.array(times[away])],
                ["row", "pair", "times"])

    plain = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "row"]
    result = aligned.mapInArrow(add_up, f"doc_id {id_type}, {COLUMNS}, row long, n_best long, count_sum long")
    if counts.count() > sent_pairs:
        rest = (aligned.select("row", "pairs", "times").mapInArrow(others, "row long, pair long, times long")
                .join(counts.join(F.broadcast(best), a_id == F.col("a")), "pair")
                .groupBy("row").agg(F.sum(F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"),
                                    F.sum(F.col("times") * F.col("n")).alias("more_sum")))
        result = (result.join(rest, "row", "left")
                  .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
                  .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))))
    return result.select(F.col("doc_id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         "groups_sha256")
