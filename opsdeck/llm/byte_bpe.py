"""Byte-level BPE as a tree of joins.

A piece of text is encoded by halves.  Two encoded halves join as they are when the tokens that meet at
the cut stand: encoded together they stay the same two tokens.  Otherwise a window around the cut is
encoded afresh and grows until its outer tokens stand beside their neighbours.  A row of tokens of which
every two neighbours stand is the encoding of its whole text, so the result equals one run over the piece.
Decoding concatenates the halves' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import map_batches

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""Pieces of a text that are encoded each for itself."""

LEAF_BYTES = 24
CACHED_PIECES = 200_000
NO_TOKEN = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens, one a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class BytePairs(dict):
    """Encoder and decoder for one table of ranks; as a dict it keeps the packed ids of pieces seen before."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(SPLIT)
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, text: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, until no two form a token."""
        ranks, n = self.ranks, len(text)
        if n <= 64:  # a plain list is faster than a heap here
            get, parts = ranks.get, [text[i:i + 1] for i in range(n)]
            pairs = [get(text[i:i + 2], NO_TOKEN) for i in range(n - 1)]
            while pairs and (least := min(pairs)) != NO_TOKEN:
                i = pairs.index(least)
                parts[i:i + 2] = [joined := parts[i] + parts[i + 1]]
                del pairs[i]
                if i:
                    pairs[i - 1] = get(parts[i - 1] + joined, NO_TOKEN)
                if i < len(pairs):
                    pairs[i] = get(joined + parts[i + 1], NO_TOKEN)
            return [ranks[part] for part in parts]
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        alive = [True] * n
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(text[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            if not alive[i] or (j := end[i]) >= n or end[j] != stop:
                continue
            alive[j], end[i] = False, stop
            if stop < n:
                before[stop] = i
                if (r := ranks.get(text[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (h := before[i]) >= 0 and (r := ranks.get(text[h:stop])) is not None:
                heapq.heappush(heap, (r, h, stop))
        return [ranks[text[i:end[i]]] for i in range(n) if alive[i]]

    def stands(self, a: int, b: int) -> bool:
        """Whether two tokens side by side are the encoding of their own bytes."""
        if (known := self.pairs.get((a, b))) is None:
            if len(self.pairs) > CACHED_PIECES:
                self.pairs.clear()
            known = self.pairs[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of two texts in a row from the encodings of each."""
        if not left or not right or self.stands(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            outer, inner = left[:-width], right[width:]
            middle = self.merge(b"".join(self.tokens[t] for t in left[-width:] + right[:width]))
            if (not outer or self.stands(outer[-1], middle[0])) and (not inner or self.stands(middle[-1], inner[0])):
                return outer + middle + inner
            width *= 2

    def encode_piece(self, text: bytes) -> list[int]:
        if len(text) <= LEAF_BYTES:
            return self.merge(text)
        half = len(text) // 2
        return self.join(self.encode_piece(text[:half]), self.encode_piece(text[half:]))

    def __missing__(self, piece: str) -> bytes:
        text = piece.encode()
        whole = self.ranks.get(text)
        ids = [whole] if whole is not None else self.encode_piece(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            if len(self) > CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.pieces.findall(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= 1 << 16:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encode_texts(docs: DataFrame, ranks_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """Token ids of every document, and digests that prove the round trip.

    `docs` needs doc_id and text; other columns are ignored.  Gives doc_id, n_tokens, ids_sha256 (of the ids
    as little-endian 32-bit integers), decoded_sha256 (of the bytes decoded from the ids) and, on request,
    token_ids.  A null or empty text has no tokens; repeated rows each get a row; an empty table gives none.
    The rank table, of a fixed size, goes to every executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file or default_ranks_file()))
    coders: list[BytePairs] = []  # filled in each task, and gone with it

    def encode(batch: pa.RecordBatch) -> dict:
        if not coders:
            coders.append(BytePairs(shared.value))
        coder = coders[0]
        out: dict = {"doc_id": batch.column("doc_id"), "n_tokens": [], "ids_sha256": [], "decoded_sha256": [], "token_ids": []}
        for text in batch.column("text"):
            packed = coder.encode(text.as_py() or "")
            ids = np.frombuffer(packed, "<u4")
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(hashlib.sha256(packed).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(coder.decode(ids)).hexdigest())
            if with_ids:
                out["token_ids"].append(ids.astype(np.int32))
        return out

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), encode, schema)
