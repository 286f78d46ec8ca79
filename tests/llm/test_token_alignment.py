"""Aligned tokens against encoding every text whole and comparing all byte ranges."""

import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from leadline.llm import token_alignment
from leadline.llm.token_alignment import PIECE_FILE, Aligner, aligned_tokens
from leadline.llm.tokens import letters_of_bytes, tokenizer_file


@pytest.fixture(scope="module")
def encode():
    """A function from a text to ``(id, first byte, end)`` of the tokens of both tokenizers, or None."""
    bytewise = Tokenizer.from_file(tokenizer_file())
    bytewise.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(None, PIECE_FILE))
    letters = letters_of_bytes()

    def piece_bytes(k):
        name = pieces.id_to_piece(k)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(k) else name.replace("▁", " ").encode()

    def ranges(ids, decoded, text):
        if b"".join(decoded) != text.encode():
            return None
        at, out = 0, []
        for k, token in zip(ids, decoded):
            out.append((k, at, at + len(token)))
            at += len(token)
        return out

    def run(text):
        text = " " + text
        a = bytewise.encode(text, add_special_tokens=False).ids
        b = pieces.encode(text[1:])
        return (ranges(a, [bytes(letters[c] for c in bytewise.id_to_token(k)) for k in a], text),
                ranges(b, [piece_bytes(k) for k in b], text))

    return run


def compared(texts, encode):
    """The result for all texts, by comparing each token with each."""
    rows, holders = [], Counter()
    for text in texts:
        a, b = encode(text) if text else (None, None)
        if a is None or b is None:
            rows.append(None)
            continue
        links = Counter((x, y) for x, s, e in a for y, t, f in b if s < f and t < e)
        groups, start = [], 0
        for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(k) for k, s, _ in side if start <= s < cut) for side in (a, b)))
            start = cut
        holders.update(links.keys())
        rows.append((len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest()))
    most = {}
    for (a, _), n in holders.items():
        most[a] = max(n, most.get(a, 0))
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (*row[:3], sum(row[3].values()), sum(n for p, n in row[3].items() if holders[p] == most[p[0]]),
             sum(n * holders[p] for p, n in row[3].items()), row[4]) for row in rows]


def made_up_texts():
    rng = random.Random(2)
    # made-up texts of spaces, characters of several bytes, unknown ones and names of special tokens
    bits = ["a", "b", " ", " ", "\n", "\t", "é", "€", "😀", "▁", "<s>", "<|endoftext|>", "\x1c", "\xa0", "　", " the", "中文",
            "́", "<0x0A>", "1", "!", "\r", "don't", "𐍈"]
    texts = ["".join(rng.choices(bits[:9] if k % 2 else bits, k=rng.randint(0, 14))) for k in range(800)]
    return texts + [None, "", " ", "   ", "word", "word", "word ", "The same words and the same words. " * 40]


@pytest.mark.parametrize("sent_pairs", [1 << 20, 20])
def test_alignment_equals_comparing_all_tokens(spark, encode, sent_pairs):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i, "x", b"y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, row long, n_a string, pairs binary")
    got = aligned_tokens(docs, sent_pairs=sent_pairs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == compared(texts, encode)


def test_long_texts_are_aligned_part_by_part(monkeypatch):
    def run():
        aligner = Aligner(tokenizer_file(), tokenizer_file(None, PIECE_FILE))
        found = [aligner.align(aligner.segments(text)) for text in made_up_texts()]
        return [(numbers, digest, pairs.tolist(), times.tolist()) for numbers, digest, pairs, times in found]

    whole = run()
    for name, value in (("PART", 3), ("LONG", 6), ("HELD_SEGMENTS", 50)):
        monkeypatch.setattr(token_alignment, name, value)
    assert run() == whole


def test_no_documents(spark):
    assert aligned_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
