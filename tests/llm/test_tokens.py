"""Token ids, counts, packed sequences and matrices against the public tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest

from leadline.llm import packing
from leadline.llm.token_counts import PieceCounts, count_tokens, read_vocabulary
from leadline.llm.token_matrices import token_matrices
from leadline.llm.tokens import text_encoder, tokenizer_file

TEXTS = [None, "", " ", "It's a test, isn't it?", "  two  spaces\n\n\tand tabs ", "naïve Ünïcödé 日本語 😀😀", "<|endoftext|>x",
         "word " * 3000, "a" * 5000, "x\x00y", "Same", "Same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "y")],
                                 "doc_id long, text string, ids string").repartition(2)


def reference(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers_library():
    encode = text_encoder(tokenizer_file())
    for text in [*filter(None, TEXTS), " " * 1_500_000]:
        assert encode(text).tolist() == reference(text)


def test_counts_equal_a_unigram_tokenizer():
    import sentencepiece
    from tokenizers import Tokenizer, models
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())]
    exact = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    counts = PieceCounts(*read_vocabulary(path))
    for text in filter(None, TEXTS):
        assert count_tokens(text, counts) == len(exact.encode("▁" + text.replace(" ", "▁")).ids)
    assert count_tokens(None, counts) == count_tokens("", counts) == 0


def test_best_fit_takes_the_fullest_bin_that_has_room():
    bins, offsets = packing.best_fit(np.array([7, 6, 3, 4, 10, 1]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 2, 3] and offsets.tolist() == [0, 0, 7, 6, 0, 0]


def test_every_piece_is_packed_once(spark, docs, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 4)  # several groups, so that they are merged
    rows = packing.packed_pieces(docs, capacity=64, end_id=2).collect()
    ids = {i: [*reference(t), 2] for i, t in [*enumerate(TEXTS), (None, "no id")]}
    found, places = {}, {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        assert r.piece == 0 or r.length == 64
        found.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, own in ids.items():
        end = 0
        for k, (piece, start, length) in enumerate(sorted(found[doc])):
            assert (piece, start) == (k, end)
            end += length
        assert end == len(own)
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(len(x) for x in ids.values()) / 64 <= len(places) <= sum(len(x) for x in ids.values()) / 64 + 3
    assert packing.packed_pieces(docs.where("false")).count() == 0


def test_matrices_give_the_documents_back(docs):
    found = {}
    for m in token_matrices(docs, width=64, height=8).collect():
        ids = np.frombuffer(m.ids, "<u4")
        assert len(ids) == m.n_rows * 64 == m.cu_seqlens[-1]
        ends = dict(zip(m.cu_seqlens, m.cu_seqlens[1:]))
        for doc, start, at in zip(m.doc_ids, m.starts, m.position_resets):
            assert at // 64 == (ends[at] - 1) // 64  # no piece runs over a row's end
            found.setdefault(doc, {})[start] = ids[at:ends[at]].tolist()
    for doc, text in [*enumerate(TEXTS), (None, "no id")]:
        assert sum((found[doc][s] for s in sorted(found[doc])), []) == [*reference(text), 50256]
    assert token_matrices(docs.where("false")).count() == 0


def test_rows_take_the_least_room_that_is_enough():
    from leadline.llm.token_matrices import pack_rows
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    rows = pack_rows(lengths, 100)
    assert sorted(i for row in rows for i in row) == list(range(500))
    assert all(sum(lengths[i] for i in row) <= 100 for row in rows)
    assert len(rows) <= sum(lengths) / 100 * 1.05 + 1
