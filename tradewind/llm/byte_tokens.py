"""Byte-level BPE encoding and decoding with a local file of ranks.

Long texts are cut at safe boundaries: where white space follows another
character no token of the split pattern can cross, and nothing before the cut
looks ahead.  So the parts encode on their own exactly as inside the text, and
no single match has to run over a whole long text.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from tradewind.llm.batches import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that \s stands for in the split pattern.
SPACE = r"\t-\r \x85\xa0  -     　"
SAFE_BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
PART_CHARS = 50_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``size`` characters; a text without any stays whole."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class ByteCodec:
    """Encodes texts to ids and decodes ids to bytes, without special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        ids = np.arange(max(ranks.values(), default=0) + 1)
        digits = len(str(len(ids)))
        self._digits = np.full((len(ids), digits + 1), ord(","), np.uint8)
        for k in range(digits):
            self._digits[:, digits - 1 - k] = ids // 10**k % 10 + ord("0")
        self._shown = np.ones(self._digits.shape, bool)
        for k in range(1, digits):
            self._shown[:, digits - 1 - k] = ids >= 10**k

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in parts(text):
            ids += self._encoding.encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self._encoding.decode_bytes(ids)

    def decimal(self, ids: list[int]) -> bytes:
        """The ids in decimal, joined by commas."""
        at = np.array(ids, np.int64)
        return self._digits[at][self._shown[at]].tobytes()[:-1]


_CODECS: dict[str, ByteCodec] = {}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", digests: bool = False) -> DataFrame:
    """Replace column ``text`` by ``ids`` (array of token ids) and ``decoded`` (the bytes they stand for).

    With ``digests`` the new columns are ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256`` instead, which keeps
    the ids themselves out of the result.  Null counts as the empty text, which
    has no ids.  ``ranks`` goes to the workers as a broadcast; its size is that
    of the vocabulary, whatever the input.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = uuid.uuid4().hex

    def compute(texts: list[str]) -> tuple[list, ...]:
        codec = _CODECS.get(key)
        if codec is None:
            _CODECS.clear()
            codec = _CODECS[key] = ByteCodec(shared.value)
        if not digests:
            pairs = []
            for t in texts:
                ids = codec.encode(t)
                # Arrays take a tenth of the memory of lists of numbers.
                pairs.append((np.array(ids, np.int32), codec.decode(ids)))
            return [ids for ids, _ in pairs], [decoded for _, decoded in pairs]
        counts, of_ids, of_bytes = [], [], []
        for text in texts:
            ids = codec.encode(text)
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(codec.decimal(ids)).hexdigest())
            of_bytes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
        return counts, of_ids, of_bytes

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded binary"
    return map_texts(docs, text, compute, fields)
