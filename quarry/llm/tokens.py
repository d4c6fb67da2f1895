"""Token ids of whole texts, as bytes of little-endian unsigned 32-bit numbers."""

from __future__ import annotations

import json
import os
from array import array

#: How a byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON definition, read where the job starts and sent to the tasks.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder named by the
    environment variable ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _byte_of_character() -> dict[str, int]:
    """How a byte-level vocabulary writes bytes: printable ones as themselves, the others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes to rank, if this is a plain byte-level BPE whose ids follow its merges."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if (split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space")
            or spec.get("normalizer") or model["type"] != "BPE" or model.get("ignore_merges")):
        return None
    byte = _byte_of_character()
    special = {t["content"] for t in spec.get("added_tokens", [])}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    return {bytes(byte[c] for c in token): k for token, k in model["vocab"].items() if token not in special}


class TextEncoder:
    """The ids that a ``tokenizers`` definition gives a text, without added tokens.

    A plain byte-level BPE is run by ``tiktoken``, which gives the same ids five
    times as fast; other kinds of tokenizer, and texts that spell out a special
    token, by the ``tokenizers`` library.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.fast = None
        if ranks := _byte_ranks(spec):
            import tiktoken

            self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if self.fast is None or any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.fast.encode_ordinary(text)).tobytes()

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a text in which the special tokens' strings are ordinary text."""
        if self.fast is not None:
            return self.fast.encode_ordinary(text)
        self.tokenizer.encode_special_tokens = True
        try:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        finally:
            self.tokenizer.encode_special_tokens = False

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id of a byte-level vocabulary stands for; added tokens spell themselves."""
        byte = _byte_of_character()
        entries = self.tokenizer.get_vocab(with_added_tokens=True)
        table = [b""] * (max(entries.values()) + 1)
        for token, k in entries.items():
            table[k] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode("utf-8")
        return table


def read_pieces(path: str | None = None) -> bytes:
    """A sentencepiece model, by default ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceEncoder:
    """The ids that a sentencepiece model gives a text, and the bytes they stand for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)

    def token_bytes(self) -> list[bytes]:
        pieces = [(k, self.model.id_to_piece(k)) for k in range(self.model.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else p.replace("\u2581", " ").encode("utf-8") for k, p in pieces]
