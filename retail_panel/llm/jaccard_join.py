"""Exact Jaccard join of documents on word shingles, with PartEnum signatures.

Two sets with Jaccard similarity of 3/4 or more differ in at most a seventh of
their joint size.  Sets are put into bands of size so that similar ones lie in
the same band or in neighbouring ones.  Each band splits the domain of
shingles into more parts than two such sets can differ in, so they agree on at
least one part: the hash of a part's shingles is a signature, and only sets
that share one are compared.

Parts of boilerplate bring together documents with nothing else in common.  So
there are several times more parts than two similar sets can differ in, and
each set signs only its rarest ones: one more than that number.  If all sets
rank parts in the same order, the rarest part that two similar sets agree on is
signed by both.  Parts without a shingle rank last and are never signed; a set
with too few others also gets a signature for each shingle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.functions.sizing import bounded_broadcast
from retail_panel.llm.components import components
from retail_panel.llm.fingerprints import BLOCK_SCHEMA, equal_ones, mixed, packed
from retail_panel.plans.output import materialize, python_parallelism

#: Words in a shingle.
WORDS = 5
#: Parts for each shingle in which two similar sets can differ.
PARTS = 4
#: Frequent shingles are looked for in one of so many documents, and at most so many are ranked.
#: This only steers which signatures are made; the links found are the same with any list.
FREQUENT_IN, FREQUENT_TIMES, FREQUENT_MOST = 8, 2, 1_000_000
#: Columns of 64 parities each, by which a join can rule out pairs by itself.
BITS = [f"bits_{i}" for i in range(8)]
#: Whether sets a and b can be similar, going by size and by :data:`BITS`: each shingle that only one has flips one parity.
MAY_LINK = " AND ".join([
    "of_a <> of_b", "4 * n_a >= 3 * n_b", "4 * n_b >= 3 * n_a",
    f"7 * ({' + '.join(f'bit_count({name}_a ^ {name}_b)' for name in BITS)}) <= n_a + n_b"])
#: Groups that each set names; a pair that names a common one is let through in the first such group alone.
NAMED_GROUPS = 16
#: Odd factor of the polynomial that joins the word hashes of a shingle.
FACTOR = np.uint64(0xD1342543DE82EF95)


#: Bytes of a text whose words are hashed at once; a longer word is hashed as a whole.
PIECE = 1 << 18
WHITE = re.compile(rb"[\x20\x09-\x0D]")
BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words in order: polynomials over their bytes, from running sums."""
    found, start = [np.zeros(0, np.uint64)], 0
    while start < len(text):
        white = WHITE.search(text, start + PIECE)
        stop = white.end() if white else len(text)
        data = np.frombuffer(text, np.uint8, stop - start, start)
        up, down = powers(max(2 * PIECE, 1 << len(data).bit_length()))
        edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[:len(data)], out=sums[1:])
        found.append(mixed((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64)))
        start = stop
    return np.concatenate(found)


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; A-Z count as a-z, and short texts are one shingle."""
    hashes = word_hashes(text.encode("utf-8", "replace").lower())
    if not len(hashes):
        return hashes
    size = min(WORDS, len(hashes))
    joined = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        joined = joined * FACTOR + hashes[i:len(hashes) - size + 1 + i]
    joined = mixed(joined)
    joined.sort()
    new = np.ones(len(joined), bool)
    np.not_equal(joined[1:], joined[:-1], out=new[1:])
    return joined[new]


def band_limits(largest: int) -> list[int]:
    """First size of each band: sizes a <= b with 4 a >= 3 b are at most one band apart."""
    limits = [1, 2]
    while limits[-1] <= largest:
        limits.append(max(limits[-1] + 1, 4 * (limits[-1] - 1) // 3 + 1))
    return limits


LIMITS = np.array(band_limits(2**31))


def signatures(features: np.ndarray, frequent: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Signatures of a set; any two similar sets have one in common.

    ``frequent`` lists frequent shingles, sorted, and ``times`` how often each was seen.
    """
    if not len(features):
        return features
    band = int(np.searchsorted(LIMITS, len(features), "right")) - 1
    seen = np.zeros(len(features), np.uint64)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, features), len(frequent) - 1)
        seen = np.where(frequent[place] == features, times[place], seen)
    found = []
    for level in (band, band + 1):
        differ = 2 * (int(LIMITS[level + 1]) - 1) // 7
        parts = np.uint64(PARTS * differ + 1)
        part = (features >> np.uint64(32)) * parts >> np.uint64(32)  # ascending, as the shingles are
        starts = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
        prints = mixed(np.add.reduceat(features, starts) + mixed(part[starts] * np.uint64(4096) + np.uint64(4 * level)))
        if len(starts) > differ + 1:
            order = np.minimum.reduceat(seen, starts) << np.uint64(40) | prints >> np.uint64(24)
            prints = prints[np.argpartition(order, differ)[:differ + 1]]
        elif len(starts) <= differ:  # two such sets may agree on empty parts alone
            found.append(mixed(features + np.uint64(4 * level + 2)))
        found.append(prints)
    return np.concatenate(found)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, where much is held for every row."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))


def _texts(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row_key"))


def _frequent(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents have, sorted, and how many have each."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [shingles(text.as_py()) for text in batch["text"]]
            yield pa.record_batch([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["shingle"])

    some = texts.where(F.pmod("row_key", F.lit(FREQUENT_IN)) == 0).select("text")
    counts = some.mapInArrow(listed, "shingle long").groupBy("shingle").count().where(F.col("count") >= FREQUENT_TIMES)
    rows = counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT_MOST).toArrow()
    found, times = rows["shingle"].to_numpy().view(np.uint64), np.minimum(rows["count"].to_numpy(), 2**24 - 1).astype(np.uint64)
    order = np.argsort(found)
    return found[order], times[order]


def _set_table(texts: DataFrame) -> DataFrame:
    """Size, key and sketches of each document's shingle set; equal sets have equal keys."""
    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 2000):
            sizes, keys, sketches, bits = [], [], [], [np.zeros((0, len(BITS)), np.int64)]
            for text in batch["text"]:
                features = shingles(text.as_py())
                sizes.append(len(features))
                keys.append(set_key(features))
                sketches.append(sketch(features))
                bits.append(np.frombuffer(parities(features, 64 * len(BITS)), np.int64).reshape(1, -1))
            yield pa.record_batch([batch["doc_id"], batch["row_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary()),
                                   *map(pa.array, np.concatenate(bits).T.copy())], ["doc_id", "row_key", "n_shingles", "set_key", "sketch", *BITS])

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(sized, f"doc_id {doc_id}, row_key long, n_shingles long, set_key long, sketch binary, {' long, '.join(BITS)} long")


def set_key(features: np.ndarray) -> int:
    return int(mixed(np.add.reduce(mixed(features), keepdims=True) + np.uint64(len(features))).view(np.int64)[0])


def _groups(texts: DataFrame) -> DataFrame:
    """Groups of sets that share a signature, as ``members``: sorted set keys."""
    spark = texts.sparkSession
    frequent, buckets = spark.sparkContext.broadcast(_frequent(texts)), python_parallelism(spark)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def items() -> Iterator[tuple]:
            seen = set()
            for batch in batches:
                for text in batch["text"]:
                    features = shingles(text.as_py())
                    key = set_key(features)
                    if key not in seen:  # a large group of copies is sent once a task
                        seen.add(key)
                        yield key, signatures(features, *frequent.value), None
        yield from packed(items(), buckets, np.uint32)

    def grouped(blocks: pd.DataFrame) -> pd.DataFrame:
        group, owners, _ = equal_ones(blocks, kind=np.uint32)
        order = np.lexsort((owners, group))
        group, owners = group[order], owners[order]
        new = np.ones(len(group), bool)
        new[1:] = (group[1:] != group[:-1]) | (owners[1:] != owners[:-1])
        group, owners = group[new], owners[new]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        several = {part.tobytes() for part in np.split(owners, starts[1:]) if len(part) > 1}
        return pd.DataFrame({"members": pd.Series([np.frombuffer(part, np.int64) for part in sorted(several)], dtype=object)})

    return (texts.select("text").mapInArrow(signed, BLOCK_SCHEMA).groupBy("bucket")
            .applyInPandas(grouped, "members array<long>").distinct())


def _similar(left: pd.Series, right: pd.Series) -> pd.Series:
    def similar(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        common = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * common >= 75 * (len(x) + len(y) - common)

    return pd.Series([similar(a, b) for a, b in zip(left, right, strict=True)], dtype=bool)


def sketch(features: np.ndarray) -> bytes:
    """How many shingles begin with each byte, up to 255."""
    return np.minimum(np.bincount((features >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(np.uint8).tobytes()


def _may_be_similar(left: pd.Series, right: pd.Series, sizes: pd.Series) -> pd.Series:
    """False where the sketches alone differ in more than a seventh of the joint size."""
    counts = [np.frombuffer(b"".join(side), np.uint8).reshape(-1, 256).astype(np.int16) for side in (left, right)]
    return pd.Series(7 * np.abs(counts[0] - counts[1]).sum(axis=1, dtype=np.int64) <= sizes.to_numpy())


def parities(features: np.ndarray, bins: int = 0) -> bytes:
    """A bit for each bin (if not told, 2 to 4 bins a shingle): whether the bin's number of shingles is odd."""
    bins = bins or max(8, 2 << len(features).bit_length())
    return np.packbits(np.bincount((features & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1).tobytes()


def _close(left: pd.Series, right: pd.Series, sizes: pd.Series) -> pd.Series:
    """False where more bins differ in parity than similar sets can differ in shingles."""
    def differing(a: bytes, b: bytes) -> int:
        x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
        if len(x) < len(y):
            x, y = y, x
        while len(x) > len(y):  # half as many bins: each takes the shingles of two
            x = x[:len(x) // 2] ^ x[len(x) // 2:]
        return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))

    return pd.Series([7 * differing(a, b) <= n for a, b, n in zip(left, right, sizes, strict=True)], dtype=bool)


def _linked(pairs: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the (a, b) pairs of set keys whose sets are similar.

    Sketches of growing size rule out most other pairs, so whole sets are
    made and moved for few.
    """
    sized = members.select("set_key", "n", "sketch")
    likely = materialize(
        pairs.join(sized.toDF("a", "n_a", "sketch_a"), "a").join(sized.toDF("b", "n_b", "sketch_b"), "b")
        .where("4 * n_a >= 3 * n_b AND 4 * n_b >= 3 * n_a")
        .where(F.pandas_udf(_may_be_similar, "boolean")("sketch_a", "sketch_b", F.col("n_a") + F.col("n_b")))
        .select("a", "b"), "likely_pairs")
    needed = likely.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    rows = bounded_broadcast(materialize(members.join(needed, "set_key").select("row_key"), "texts_to_compare"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingles(text.as_py()) for text in batch["text"]]
            yield pa.record_batch([pa.array([set_key(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([parities(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                  ["set_key", "n", "parities", "features"])

    sets = materialize(texts.join(rows, "row_key", "left_semi").select("text").mapInArrow(listed, "set_key long, n long, parities binary, features binary"), "shingles")
    short = sets.select("set_key", "n", "parities").dropDuplicates(["set_key"])
    close = (likely.join(short.toDF("a", "n_a", "left"), "a").join(short.toDF("b", "n_b", "right"), "b")
             .where(F.pandas_udf(_close, "boolean")("left", "right", F.col("n_a") + F.col("n_b"))).select("a", "b"))
    full = sets.select("set_key", "features").dropDuplicates(["set_key"])
    return (close.join(full.toDF("a", "left"), "a").join(full.toDF("b", "right"), "b")
            .where(F.pandas_udf(_similar, "boolean")("left", "right")).select("a", "b"))


def _with_components(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key`` and ``n_shingles`` of every document, and the ``component`` of its set."""
    texts = _texts(documents)
    docs = materialize(_set_table(texts), "shingle_sets")
    groups = materialize(_groups(texts), "signature_groups")
    inside = groups.select(F.xxhash64("members").alias("group"), F.explode("members").alias("set_key"))
    members = materialize(docs.join(inside.select("set_key").distinct(), "set_key").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"),
        *[F.first(name).alias(name) for name in ("sketch", *BITS)]), "signature_members")
    known = members.select("set_key", "n", *BITS)

    apart = inside.join(known, "set_key").withColumn("of", F.col("set_key"))
    links = None
    for step, order in enumerate((F.col("set_key"), F.xxhash64("group", "set_key"))):
        following = Window.partitionBy("group").orderBy(order)
        columns = ["set_key", "of", "n", *BITS]
        beside = apart.select(*[F.col(name).alias(f"{name}_a") for name in columns],
                              *[F.lead(name).over(following).alias(f"{name}_b") for name in columns])
        pairs = beside.where(MAY_LINK).select(F.least("set_key_a", "set_key_b").alias("a"), F.greatest("set_key_a", "set_key_b").alias("b"))
        more = materialize(_linked(pairs.distinct(), members, texts), f"neighbour_links_{step}")
        links = more if links is None else links.unionByName(more)
        joined = materialize(components(links), f"neighbour_components_{step}")
        labels = inside.join(joined.withColumnRenamed("node", "set_key"), "set_key", "left").select(
            "group", "set_key", F.coalesce("component", "set_key").alias("of"))
        split = labels.groupBy("group").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low <> high")
        apart = materialize(labels.join(split.select("group"), "group", "left_semi").join(known, "set_key"), f"apart_{step}")

    named = apart.groupBy("set_key").agg(F.slice(F.array_sort(F.collect_set("group")), 1, NAMED_GROUPS).alias("named"))
    apart = materialize(apart.join(named, "set_key"), "apart_with_groups")
    side = lambda name: apart.select("group", *[F.col(c).alias(f"{c}_{name}") for c in ("set_key", "of", "n", "named", *BITS)])
    first_common = "coalesce(array_min(array_intersect(named_a, named_b)), group) = group"
    pairs = side("a").join(side("b").withColumnRenamed("group", "group_b"), F.expr(
        f"group = group_b AND set_key_a < set_key_b AND {MAY_LINK} AND {first_common}"))
    more = _linked(pairs.select(F.col("set_key_a").alias("a"), F.col("set_key_b").alias("b")).distinct(), members, texts)
    found = components(links.unionByName(more))
    return (docs.join(found, F.col("set_key") == F.col("node"), "left")
            .select("doc_id", "row_key", "n_shingles", F.coalesce("component", "set_key").alias("component")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their shingle sets have a Jaccard similarity of 0.75 or
    more; ``component_id`` is the smallest ``doc_id`` reachable by links.
    Equal sets are handled as one.  Texts without a word (null and empty ones
    too) have no shingles and link with nothing.  Repeated rows stay.

    In groups that share a signature, each member is first compared with the
    next one, in two orders, which joins most copies.  Only pairs still apart
    are then compared, and the join that finds them keeps no pair whose sizes
    or parities differ too much.  Sets that are almost similar share hundreds of
    groups; the join lets such a pair through once.
    """
    labelled = _with_components(documents).drop("row_key")
    names = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(names, (F.col("n_shingles") > 0) & (labelled["component"] == names["component"]), "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest ``doc_id``.

    Texts without a word are groups of their own.  Documents are told apart by
    id and text, so different texts under one id stay both.  Rows without a
    ``doc_id`` stay, as nothing tells them apart.
    """
    has_words = F.col("n_shingles") > 0
    kept = (_with_components(documents).where("doc_id IS NOT NULL")
            .groupBy(has_words.alias("has_words"), F.when(has_words, F.col("component")).otherwise(F.col("row_key")).alias("set"))
            .agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select(F.col("first.row_key").alias("kept_row_key")))
    named = documents.where(F.col("doc_id").isNotNull())
    named = named.withColumn("kept_row_key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    return (named.join(kept, "kept_row_key", "left_semi").dropDuplicates(["kept_row_key"]).drop("kept_row_key")
            .unionByName(documents.where(F.col("doc_id").isNull())))
