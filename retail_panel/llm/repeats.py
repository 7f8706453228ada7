"""Remove long byte strings that occur more than once in a corpus, exactly.

A string of ``length`` bytes is repeated when it also starts at another place,
in any document.  Comparing every such window with every other would move the
whole corpus many times over, so windows are first grouped by the smallest hash
of the shorter strings inside them.  Equal windows agree on it, and it stays
the same over a stretch of about a hundred windows.  Stretches whose hash is
found nowhere else hold no repeat; stretches that are copies as a whole are
repeated as a whole; only where copies begin, end or differ are single windows
compared.  However often a text or a stretch was copied, one of the copies
stands for all in these comparisons.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_panel.llm.fingerprints import BLOCK_SCHEMA, equal_ones, mixed, packed
from retail_panel.plans.output import materialize, python_parallelism

#: Windows of a long text that are hashed at once.
AT_ONCE = 1 << 16
BASE = 0x9E3779B97F4A7C15
#: Bytes of text whose hashes meet in one task, about.
BUCKET_BYTES = 32 << 20
#: Texts whose removals are held at once.
CUT_AT_ONCE = 500
#: What is known of a stretch: hash of all its bytes, first window, number of windows.
STRETCH = np.dtype([("whole", np.uint64), ("start", np.uint32), ("size", np.uint32)])


class Hasher:
    """Hashes of all strings of one length in a text, by a polynomial over its bytes."""

    def __init__(self, length: int):
        n = AT_ONCE + 2 * length
        self.length, self.inner = length, length // 2
        self.outer = length - length // 16
        self.byte = mixed(np.arange(1, 257, dtype=np.uint64))

        def powers(base: int) -> np.ndarray:
            factors = np.full(n + 1, base, np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)

        self.up, self.down = powers(BASE), powers(pow(BASE, -1, 1 << 64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.byte[data] * self.up[:len(data)], dtype=np.uint64)])

    def strings(self, sums: np.ndarray, length: int) -> np.ndarray:
        """The hash of the string of ``length`` bytes at every place."""
        return mixed((sums[length:] - sums[:-length]) * self.down[:len(sums) - length])

    def parts(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """The text in parts that can be hashed at once; each window lies in one part."""
        data = np.frombuffer(text, np.uint8)
        for start in range(0, len(data) - self.length + 1, AT_ONCE):
            yield start, data[start:start + AT_ONCE + self.length - 1]

    def least(self, sums: np.ndarray, inner: int) -> np.ndarray:
        """The smallest hash of a string of ``inner`` bytes in every window."""
        return sliding(np.minimum, self.strings(sums, inner), self.length - inner + 1, np.uint64(2**64 - 1))

    def stretches(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The smallest inner hash of each stretch of windows, and its :data:`STRETCH`."""
        keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, STRETCH)]
        for offset, data in self.parts(text):
            sums = self.sums(data)
            inner = self.strings(sums, self.inner)
            span = self.length - self.inner + 1
            least = self.least(sums, self.inner)
            first = np.flatnonzero(np.diff(least, prepend=~least[:1]))
            size = np.diff(first, append=len(least))
            stop = first + size - 1 + self.length
            place = np.zeros(len(first), STRETCH)
            place["whole"] = mixed((sums[stop] - sums[first]) * self.down[first] + size.astype(np.uint64))
            place["start"], place["size"] = first + offset, size
            # In a text that repeats itself at short distance, equal windows may lie in one stretch.
            edge = np.full(span - 1, 0, np.uint64)
            marks = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), span, np.uint64(0)) == inner)
            again = inner[marks[1:]][inner[marks[1:]] == inner[marks[:-1]]]
            twice = np.isin(least[first], again)
            keys += [mixed(least[first]), mixed(least[first][twice])]
            own = place[twice].copy()
            own["whole"] = ~own["whole"]  # seems to differ from itself, so its windows are compared
            places += [place, own]
        return np.concatenate(keys), np.concatenate(places)

    def windows(self, text: bytes, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and places of the windows in ``stretches`` (pairs of start and size), and what deals them to buckets.

        That is the smallest hash of the strings that nearly fill a window: a few
        neighbours share it, but not all windows around a passage that many texts have.
        """
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint64))]
        for offset, data in self.parts(text):
            here = stretches[(stretches[:, 0] >= offset) & (stretches[:, 0] < offset + AT_ONCE)]
            if len(here):
                at, sums = np.concatenate([np.arange(start, start + size) for start, size in here]), self.sums(data)
                found.append((self.strings(sums, self.length)[at - offset], at.astype(np.uint32), mixed(self.least(sums, self.outer)[at - offset])))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def sliding(pick: np.ufunc, values: np.ndarray, width: int, fill: np.uint64) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours, from running extremes of blocks."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, fill)]).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:n - width + 1], ahead[width - 1:n])


def ranges(places: np.ndarray) -> np.ndarray:
    """Sorted places as pairs of start and size of their runs."""
    places = np.unique(places).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return np.stack([places[first], np.diff(first, append=len(places))], axis=1)


def _by_owner(owners: np.ndarray, order_by: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.lexsort((order_by, owners))
    starts = np.flatnonzero(np.diff(owners[order], prepend=~owners[order][:1]))
    for rows in np.split(order, starts[1:]) if len(order) else ():
        yield int(owners[rows[0]]), rows


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` bytes covers out of every text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``kept``: the bytes left.  All copies of a
    repeated string go, the first one too.  Texts below ``length`` bytes, null
    and empty ones among them, stay whole.  Repeated rows are copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.encode(text, "UTF-8").alias("bytes"), F.xxhash64(text).alias("text_key"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(python_parallelism(documents.sparkSession), -(-size // BUCKET_BYTES))
    long_texts = texts.where(F.length("bytes") >= length)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(length)
        yield from packed(((key.as_py(), *hasher.stretches(text.as_py())) for batch in batches
                           for key, text in zip(batch["text_key"], batch["bytes"], strict=True)), buckets)

    def shared_stretches(blocks: pd.DataFrame) -> pd.DataFrame:
        """By text: stretches that are repeated as a whole, and those whose windows must be compared."""
        group, owners, places = equal_ones(blocks, STRETCH)
        order = np.lexsort((places["whole"], group))
        group, owners, places = group[order], owners[order], places[order]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        new = np.diff(places["whole"], prepend=~places["whole"][:1]) != 0
        new[starts] = True
        kinds = np.add.reduceat(new, starts, dtype=np.int64) if len(starts) else starts
        several = new & (np.repeat(kinds, np.diff(starts, append=len(group))) > 1)  # one of each kind is compared
        copied = np.zeros(len(group), bool)
        copied[1:] |= ~new[1:]
        copied[:-1] |= ~new[1:]
        rows = [(owner, *(np.unique(np.stack([places["start"][r], places["size"][r]], axis=1).astype(np.int64), axis=0).tobytes()
                          for r in (rows[copied[rows]], rows[several[rows]])))
                for owner, rows in _by_owner(owners, places["start"])]
        return pd.DataFrame(rows, columns=["text_key", "copied", "compared"])

    blocks = long_texts.select("text_key", "bytes").mapInArrow(stretches, BLOCK_SCHEMA)
    shared = (blocks.groupBy("bucket").applyInPandas(shared_stretches, "text_key long, copied binary, compared binary")
              .groupBy("text_key").agg(F.collect_list("copied").alias("copied"), F.collect_list("compared").alias("compared")))
    suspects = materialize(long_texts.select("text_key", "bytes").join(shared, "text_key").dropDuplicates(["text_key"]), "repeat_suspects")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(length)

        def items() -> Iterator[tuple]:
            for batch in batches:
                for key, text, compared in zip(batch["text_key"], batch["bytes"], batch["compared"], strict=True):
                    chosen = np.unique(np.frombuffer(b"".join(compared.as_py()), np.int64).reshape(-1, 2), axis=0)
                    yield key.as_py(), *hasher.windows(text.as_py(), chosen)
        yield from packed(items(), buckets)

    def repeated_windows(blocks: pd.DataFrame) -> pd.DataFrame:
        _, owners, places = equal_ones(blocks, np.dtype(np.uint32))
        rows = [(owner, ranges(places[rows]).tobytes()) for owner, rows in _by_owner(owners, places)]
        return pd.DataFrame(rows, columns=["text_key", "found"])

    found = (suspects.select("text_key", "bytes", "compared").mapInArrow(windows, BLOCK_SCHEMA)
             .groupBy("bucket").applyInPandas(repeated_windows, "text_key long, found binary")
             .groupBy("text_key").agg(F.collect_list("found").alias("found")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(start, CUT_AT_ONCE) for batch in batches for start in range(0, len(batch), CUT_AT_ONCE)):
            rows = []
            for text, copied, found in zip(batch["bytes"], batch["copied"], batch["found"], strict=True):
                data = np.frombuffer(text.as_py(), np.uint8)
                runs = np.frombuffer(b"".join([*copied.as_py(), *(found.as_py() or [])]), np.int64).reshape(-1, 2)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, runs[:, 0], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1] + length - 1, -1)
                covered = np.cumsum(change[:-1]) > 0
                kept = data[~covered].tobytes()
                rows.append((int(covered.sum()), int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1)),
                             hashlib.sha256(kept).hexdigest(), kept))
            columns = zip(*rows, strict=True) if rows else ([], [], [], [])
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.record_batch([batch["text_key"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                  ["text_key", "cut_bytes", "cut_spans", "cut_sha256", "kept"])

    results = (suspects.join(found, "text_key", "left").select("text_key", "bytes", "copied", "found")
               .mapInArrow(cut, "text_key long, cut_bytes long, cut_spans long, cut_sha256 string, kept binary").where("cut_bytes > 0"))
    whole = texts.select("doc_id", "text_key", "bytes", F.length("bytes").cast("long").alias("n_bytes"), F.sha2("bytes", 256).alias("sha256"))
    return whole.join(results, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("cut_bytes", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("cut_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("cut_sha256", "sha256").alias("kept_sha256"),
        F.coalesce("kept", "bytes").alias("kept"))
