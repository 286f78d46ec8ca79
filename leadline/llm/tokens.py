"""Token ids of texts from a public tokenizer file.

Byte-level BPE files of the common layout are encoded by ``tiktoken``, which gives the ids of
the ``tokenizers`` library several times faster; every other file by ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np

DEFAULT_FILE = "byte_bpe_50k.json"
# The word splitting rule of byte-level BPE files that keep no rule of their own.
SPLIT_RULE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(path: str | None = None, name: str = DEFAULT_FILE) -> str:
    """The given file, or the one of this name in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def letters_of_bytes() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _fast_encoder(spec: dict):
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not spec.get("normalizer")
             and not model.get("ignore_merges") and not model.get("dropout")
             and not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in spec["added_tokens"]))
    if not plain:
        return None
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = letters_of_bytes()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged) or any(bytes([b]) not in ranks for b in range(256)):
        return None  # ids that do not follow the merge order
    import tiktoken
    return tiktoken.Encoding("file", pat_str=SPLIT_RULE, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (``uint32``), without tokens added around the text."""
    with open(path, encoding="utf-8") as f:
        fast = _fast_encoder(json.load(f))
    exact = None

    def slow(text: str) -> np.ndarray:
        nonlocal exact
        if exact is None:
            from tokenizers import Tokenizer
            exact = Tokenizer.from_file(path)
        return np.array(exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def encode(text: str) -> np.ndarray:
        try:
            return np.asarray(fast.encode_to_numpy(text, allowed_special="all"), dtype=np.uint32)
        except ValueError:  # its splitter gives up on runs of about a million spaces
            return slow(text)

    return encode if fast else slow
