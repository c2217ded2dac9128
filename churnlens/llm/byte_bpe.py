"""Byte-level BPE encoding and decoding with a given rank file.

A pre-token that is a vocabulary entry is resolved by a minimal perfect hash
over the vocabulary.  Any other is merged from its bytes: a linked list of
parts and a heap of the possible merges, lowest rank first.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from churnlens.llm.batches import schema_with, text_slices

#: How the rank files split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                      .replace(r"\S", r"\P{White_Space}"))


def read_ranks(path: str | Path) -> list[bytes]:
    """The tokens of a rank file in the order of their ids."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return [token for _, token in sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)]


class PerfectHash:
    """Maps each of n keys to its own one of n slots.

    Keys fall into buckets; the largest buckets come first and each looks for
    a displacement that sends its keys to free slots.  Buckets of one key name
    a free slot directly, as a negative displacement.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.slots: list[int] = [-1] * self.size
        self.displacements = [0] * (self.size // 3 + 1)
        buckets: list[list[tuple[int, int]]] = [[] for _ in self.displacements]
        for i, key in enumerate(keys):
            h = xxhash.xxh64_intdigest(key)
            buckets[h % len(buckets)].append((h, i))
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        free = None
        for b in order:
            if len(buckets[b]) > 1:
                d = 1
                while True:
                    found = [self._slot(h, d) for h, _ in buckets[b]]
                    if len(set(found)) == len(found) and all(self.slots[s] < 0 for s in found):
                        break
                    d += 1
                self.displacements[b] = d
                for s, (_, i) in zip(found, buckets[b]):
                    self.slots[s] = i
            elif buckets[b]:
                free = free or iter([s for s, i in enumerate(self.slots) if i < 0])
                s = next(free)
                self.slots[s], self.displacements[b] = buckets[b][0][1], ~s

    def _slot(self, h: int, d: int) -> int:
        return (((h >> 20) ^ (d * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9 >> 32 & 0xFFFFFFFF) % self.size

    def find(self, key: bytes) -> int:
        """The number of the only key that can equal ``key``."""
        h = xxhash.xxh64_intdigest(key)
        d = self.displacements[h % len(self.displacements)]
        return self.slots[~d if d < 0 else self._slot(h, d)]


class ByteBPE:
    """Encoder and decoder for a vocabulary that holds all 256 single bytes."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.index = tokens, PerfectHash(tokens)
        ids = {token: i for i, token in enumerate(tokens)}
        self.bytes = [ids[bytes([b])] for b in range(256)]
        self.merges: list[dict[int, int]] = [{} for _ in tokens]  # left part -> right part -> merged
        for i, token in enumerate(tokens):
            for k in range(1, len(token)):
                if (left := ids.get(token[:k])) is not None and (right := ids.get(token[k:])) is not None:
                    self.merges[left][right] = i

    def merge(self, piece: bytes) -> list[int]:
        """Merge bytes by rank, the leftmost of equal ranks first."""
        merges, n = self.merges, len(piece)
        parts = [self.bytes[b] for b in piece]
        # A heap entry is rank * n + place, a single number that sorts by both.
        heap = [merges[a][b] * n + i for i, (a, b) in enumerate(zip(parts, parts[1:])) if b in merges[a]]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i = divmod(heappop(heap), n)
            j, left = after[i], parts[i]
            if left < 0 or j >= n or merges[left].get(parts[j]) != rank:
                continue  # one of the two parts has been merged since
            parts[i], parts[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (found := merges[rank].get(parts[k])) is not None:
                    heappush(heap, found * n + i)
            k = before[i]
            if k >= 0 and (found := merges[parts[k]].get(rank)) is not None:
                heappush(heap, found * n + k)
        return [p for p in parts if p >= 0]

    def encode_piece(self, piece: bytes) -> list[int]:
        found = self.index.find(piece)
        return [found] if self.tokens[found] == piece else self.merge(piece)

    def encode(self, text: str) -> list[int]:
        return [i for piece in SPLIT.findall(text) for i in self.encode_piece(piece.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Seen(dict):
    """Packed ids of pre-tokens met before; it starts afresh when full."""

    def __init__(self, bpe: ByteBPE, limit: int = 300_000):
        super().__init__()
        self.bpe, self.limit = bpe, limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        self[piece] = packed = array("i", self.bpe.encode_piece(piece.encode())).tobytes()
        return packed


def encode_texts(docs: DataFrame, bpe: ByteBPE) -> DataFrame:
    """Every document's columns with ``ids``, the token ids of its whole text (null: none)."""
    docs = docs.drop("ids")
    held = docs.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = Seen(held.value).__getitem__
        for part in text_slices(batches, "text", 2 << 20):
            rows = [b"".join(map(packed, SPLIT.findall(t))) if t else b"" for t in part["text"].to_pylist()]
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))
            yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])

    return docs.mapInArrow(run, schema_with(docs, ids="array<int>"))


def id_rows(column: pa.ListArray) -> list[np.ndarray]:
    """The ids of each row; a null row has none."""
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return np.split(column.flatten().to_numpy(zero_copy_only=False), ends[:-1]) if len(ends) else []


def decode_ids(encoded: DataFrame, bpe: ByteBPE) -> DataFrame:
    """Every row's columns with ``decoded``, the bytes its ``ids`` stand for (null: empty)."""
    encoded = encoded.drop("decoded")
    held = encoded.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                decoded = pa.array([held.value.decode(ids.tolist()) for ids in id_rows(part["ids"])], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema_with(encoded, decoded="binary"))


def ids_digest(encoded: DataFrame) -> DataFrame:
    """Every row's columns with ``ids_sha256`` of the ids as little-endian 32-bit integers."""
    encoded = encoded.drop("ids_sha256")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            found = [hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in id_rows(part["ids"])]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())],
                                             [*part.schema.names, "ids_sha256"])

    return encoded.mapInArrow(run, schema_with(encoded, ids_sha256="string"))
