"""Byte-level BPE encoding and decoding with a tiktoken rank file.

Pre-tokens are looked up whole first, in a minimal perfect hash of the
vocabulary.  Those that are no token are merged: a heap yields the pair of
neighbours with the lowest rank, and linked positions keep the neighbours.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rank files' vocabularies split text before encoding.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded pre-tokens that a worker keeps.
MAX_KEPT = 400_000


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys fill n slots, one key compared a lookup.

    Keys fall into buckets.  From the fullest on, each bucket gets the first
    seed that sends all its keys to free slots; a bucket of one key just names
    a free slot, as ``-1 - slot``.
    """

    def __init__(self, values: dict[bytes, int]):
        self.size, self.buckets = len(values), len(values) // 2 + 1
        self.seeds = [0] * self.buckets
        self.slots: list[tuple[bytes, int] | None] = [None] * self.size
        groups: dict[int, list[bytes]] = {}
        for key in values:
            groups.setdefault(crc32(key) % self.buckets, []).append(key)
        for bucket, keys in sorted(groups.items(), key=lambda group: -len(group[1])):
            if len(keys) == 1:
                break
            seed = 1
            while len(slots := {self.slot(key, seed) for key in keys}) < len(keys) or any(map(self.slots.__getitem__, slots)):
                seed += 1
            self.seeds[bucket] = seed
            for key in keys:
                self.slots[self.slot(key, seed)] = key, values[key]
        free = (slot for slot, held in enumerate(self.slots) if held is None)
        for bucket, keys in groups.items():
            if len(keys) == 1:
                slot = next(free)
                self.seeds[bucket], self.slots[slot] = -1 - slot, (keys[0], values[keys[0]])

    @staticmethod
    def mixed(key: bytes) -> int:
        return (crc32(key, 0x9E3779B9) << 32 | crc32(key)) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF

    def slot(self, key: bytes, seed: int) -> int:
        return -1 - seed if seed < 0 else (self.mixed(key) * (2 * seed + 1) >> 20 & 0xFFFFFFFF) % self.size

    def get(self, key: bytes) -> int | None:
        found = self.slots[self.slot(key, self.seeds[crc32(key) % self.buckets])] if self.size else None
        return found[1] if found and found[0] == key else None


class Encoded(dict):
    """Ids of pre-tokens met before, as little-endian 32-bit integers; new ones come from ``encode``."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) > MAX_KEPT:
            self.clear()
        ids = self.encode(piece)
        if len(piece) < 64:
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder of one vocabulary; ``ranks`` is the content of a rank file."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.whole = PerfectHash(self.ranks)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.pieces = Encoded(self.encode_piece)

    def encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        rank = self.whole.get(data)
        return np.array(self.merge(data) if rank is None else [rank], "<u4").tobytes()

    def merge(self, data: bytes) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost among equals, until no pair is a token."""
        ranks, n = self.ranks, len(data)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts here
        heap = [(ranks[data[i:i + 2]], i, i + 2) for i in range(n - 1) if data[i:i + 2] in ranks]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = end[start]
            if not middle or middle == stop or middle >= n or end[middle] != stop:
                continue  # one of the pair has been merged meanwhile
            end[start], end[middle] = stop, 0
            if stop < n:
                before[stop] = start
                rank = ranks.get(data[start:end[stop]])
                if rank is not None:
                    heappush(heap, (rank, start, end[stop]))
            if start:
                rank = ranks.get(data[before[start]:stop])
                if rank is not None:
                    heappush(heap, (rank, before[start], stop))
        ids, start = [], 0
        while start < n:
            ids.append(ranks[data[start:end[start]]])
            start = end[start]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def encoder_of(ranks: bytes) -> ByteBpe:
    """The worker process's encoder, shared by its tasks."""
    return ByteBpe(ranks)


def _map_texts(documents: DataFrame, rank_path: str, schema: str, row: Callable[[ByteBpe, str], tuple]) -> DataFrame:
    """Run ``row`` on the encoder and every text; its values follow ``doc_id`` in ``schema``."""
    with open(rank_path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    doc_id = documents.schema["doc_id"].dataType.simpleString()

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks.value)
        names = [part.split()[0] for part in schema.split(",")]
        for batch in batches:
            rows = [row(encoder, text.as_py()) for text in batch["text"]]
            columns = list(zip(*rows, strict=True)) or [[] for _ in names]
            yield pa.record_batch([batch["doc_id"], *[pa.array(c) if rows else pa.array([], pa.null()) for c in columns]], ["doc_id", *names])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(mapped, f"doc_id {doc_id}, {schema}")


def encode_documents(documents: DataFrame, rank_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids``, the token ids as little-endian 32-bit integers.

    The ids are those of tiktoken with the same ranks and no special tokens.
    Null and empty texts have no ids; repeated rows stay.
    """
    def row(encoder: ByteBpe, text: str) -> tuple:
        ids = encoder.encode(text)
        return len(ids) // 4, ids

    return _map_texts(documents, rank_path, "n_tokens long, ids binary", row)


def round_trip_digests(documents: DataFrame, rank_path: str) -> DataFrame:
    """Encode every text and decode its ids; return ``n_tokens`` and the SHA-256 of ids and of decoded bytes."""
    def row(encoder: ByteBpe, text: str) -> tuple:
        ids = encoder.encode(text)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()

    return _map_texts(documents, rank_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", row)
