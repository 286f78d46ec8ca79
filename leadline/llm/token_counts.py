"""Counting the tokens of a unigram tokenizer without producing them.

An Aho-Corasick automaton finds every vocabulary piece in a text in one pass, and a Viterbi
recurrence keeps, for each position, the best score and the number of pieces that gives it.
Pieces hold spaces only at their start, so words are independent and are counted once each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.texts import id_and_text

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10.0  # below the lowest score of a piece, for a character that no piece covers
KNOWN_WORDS = 400_000  # words whose counts a task remembers at a time


def read_vocabulary(path: str) -> tuple[list[tuple[str, float]], float, bool]:
    """Text pieces with their scores, the lowest score, and whether every byte has a piece."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return pieces, min(model.get_score(i) for i in ids), sum(map(model.is_byte, ids)) == 256


class PieceCounts(dict):
    """Piece counts by word, worked out when first asked for."""

    def __init__(self, pieces: list[tuple[str, float]], lowest: float, bytes_known: bool) -> None:
        import ahocorasick
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown, self.bytes_known = lowest - UNKNOWN_PENALTY, bytes_known

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = n = self.count(word)
        return n

    def count(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):  # of one end, the longest piece comes first
            ending[end].append(piece)
        best, pieces, unknown = [0.0], [0], [False]
        for end, found in enumerate(ending):
            top, number, strange = None, 0, False
            for length, score in found:
                score += best[end + 1 - length]
                if top is None or score > top:  # of equal scores, the longest last piece stays
                    top, number, strange = score, pieces[end + 1 - length] + 1, False
            if not found or found[-1][0] > 1:  # no piece is this character alone
                score = best[end] + self.unknown
                if top is None or score > top:
                    width = len(word[end].encode("utf-8", "replace")) if self.bytes_known else not unknown[end]
                    top, number, strange = score, pieces[end] + width, True
            best.append(top)
            pieces.append(number)
            unknown.append(strange)
        return pieces[-1]


_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def count_tokens(text: str | None, counts: PieceCounts) -> int:
    """Tokens of a text: a space is put before it, and spaces count as letters of the vocabulary."""
    return sum(map(counts.__getitem__, _WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


def _counter(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(*read_vocabulary(path))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t.as_py() or "") for t in batch["text"]], pa.int64()),
                 pa.array([count_tokens(t.as_py(), counts) for t in batch["text"]], pa.int64())],
                ["doc_id", "n_chars", "n_tokens"])
    return run


def token_counts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None) -> DataFrame:
    """``(doc_id, n_chars, n_tokens)`` per row, repeated rows included; NULL and empty texts have no tokens.

    ``vocabulary`` is a SentencePiece model file, by default one in the folder that
    ``TOKENIZER_DIR`` names. Its pieces and scores are read as a unigram model. Characters that
    no piece covers count one token per byte where the vocabulary has all bytes, else one per run.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    texts, id_type = id_and_text(docs, id_col, text_col)
    return (texts.mapInArrow(_counter(path), f"doc_id {id_type}, n_chars long, n_tokens long")
            .withColumnRenamed("doc_id", id_col))
