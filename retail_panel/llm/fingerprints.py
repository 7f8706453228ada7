"""Compact exchange of 64-bit fingerprints, to find the equal ones among billions.

A row for each fingerprint would cost far more than the fingerprint.  Tasks
pack them into blocks instead, one for each bucket of fingerprints; a bucket's
blocks meet in one task, where sorting brings equal fingerprints together.
The number of buckets follows the session's shuffle partitions, so a bucket's
size does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

BLOCK_SCHEMA = "bucket int, owners binary, counts binary, prints binary, places binary"
#: Fingerprints that a task packs at once.
AT_ONCE = 400_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def packed(items: Iterator[tuple], buckets: int, kind: type = np.uint64) -> Iterator[pa.RecordBatch]:
    """Pack (owner, fingerprints, places) into blocks; a place is any fixed-size item beside a fingerprint, or None.

    A fourth array may name the values that choose the buckets; equal
    fingerprints must have equal ones.

    With ``kind`` uint32, buckets hold half of each fingerprint.  Together with
    the bucket that is enough where a chance match does no harm.
    """
    held, size = [], 0
    for item in items:
        held.append(item)
        size += len(item[1])
        if size >= AT_ONCE:
            yield _pack(held, buckets, kind)
            held, size = [], 0
    if size:
        yield _pack(held, buckets, kind)


def _pack(items: list[tuple], buckets: int, kind: type) -> pa.RecordBatch:
    prints = np.concatenate([item[1] for item in items])
    places = None if items[0][2] is None else np.concatenate([item[2] for item in items])
    owner = np.repeat(np.arange(len(items)), [len(item[1]) for item in items])
    owners = np.array([item[0] for item in items], np.int64)
    homes = np.concatenate([item[3] for item in items]) if len(items[0]) > 3 else prints
    bucket = (homes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket.astype(np.uint16 if buckets < 65_536 else np.uint32), kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    columns: list[list] = [[], [], [], [], []]
    for b in range(buckets):
        rows = order[cuts[b]:cuts[b + 1]]
        if len(rows):
            starts = np.flatnonzero(np.diff(owner[rows], prepend=-1))
            counts = np.diff(starts, append=len(rows)).astype(np.uint32)
            for column, value in zip(columns, (b, owners[owner[rows[starts]]].tobytes(), counts.tobytes(), prints[rows].astype(kind).tobytes(), b"" if places is None else places[rows].tobytes()), strict=True):
                column.append(value)
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "owners", "counts", "prints", "places"])


def equal_ones(blocks: pd.DataFrame, place: np.dtype | None = None, kind: type = np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """The fingerprints of a bucket that occur twice or more: their group numbers (ascending), owners and places."""
    joined = lambda name, kind: np.frombuffer(b"".join(blocks[name]), kind)
    prints = joined("prints", kind)
    order = np.argsort(prints, kind="stable")
    ordered = prints[order]
    same = ordered[1:] == ordered[:-1]
    often = np.zeros(len(prints), bool)
    often[1:] |= same
    often[:-1] |= same
    order, ordered = order[often], ordered[often]
    owners = np.repeat(joined("owners", np.int64), joined("counts", np.uint32))[order]
    group = np.cumsum(np.diff(ordered, prepend=~ordered[:1]) != 0) if len(ordered) else np.zeros(0, np.int64)
    return group, owners, None if place is None else joined("places", place)[order]
