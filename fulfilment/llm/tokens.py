"""Token ids of whole texts.

``tiktoken`` applies a byte-level BPE's merges several times faster than ``tokenizers`` and gives
the same ids, so it does the work wherever the definition allows; texts that hold a special
token's string, and definitions of other kinds, go through ``tokenizers``.
"""

from __future__ import annotations

import json
import os

TOKENIZER_FILE = "byte_bpe_50k.json"

#: How a byte-level BPE of this family splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition. ``path`` is its file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts to arrays of unsigned 32-bit ids, without special tokens added."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self._definition = definition
        self._tokenizer = None  # few texts need it, and it takes about 100 MB
        self._special = [t["content"] for t in spec.get("added_tokens", [])]
        self._merges = byte_level_merges(spec)

    def plain(self, text: str):
        """The ids as ``tokenizers`` gives them."""
        import numpy as np

        if self._tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_str(self._definition)
        return np.asarray(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, text: str):
        """The text's ids; an empty text has none."""
        import numpy as np

        if self._merges is None or any(s in text for s in self._special):
            return self.plain(text)
        return np.array(self._merges.encode_ordinary(text), "<u4")

    def count(self, text: str) -> int:
        """How many ids the text has."""
        if self._merges is None or any(s in text for s in self._special):
            return len(self.plain(text))
        return len(self._merges.encode_ordinary(text))


def byte_level_merges(spec: dict):
    """The definition's merges for ``tiktoken``, or None unless it is a byte-level BPE whose ids follow its merges."""
    before, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if (spec.get("normalizer") or before.get("type") != "ByteLevel" or not before.get("use_regex", True)
            or before.get("add_prefix_space", True) or model.get("type", "BPE") != "BPE"):
        return None
    vocab = model["vocab"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    merged = [vocab[a + b] for a, b in pairs]
    if merged != sorted(merged):
        return None
    import tiktoken

    # Printable bytes stand for themselves in the vocabulary; the others for the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
