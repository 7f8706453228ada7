"""Restartable merge of restated sales lines.

The target holds one current row per (date, store_nbr, family): the row
with the highest id.  Sales lines are applied in id ranges; each range is one
batch whose winners are written to the batch's own folder, replacing any
earlier attempt, and then a progress marker is written.  A marker names the
range with the count and digest of its lines.  A later merge plans batches for
ids outside the marked ranges, and repeats a range whose lines have changed
since, so a source that grows, or gets late lines, is merged in full.  Because
the current row is the highest id, batches commute: the merged view does not
depend on how the ids are split or where a run stops.

The current table is read as the newest row per key across the latest
snapshot and the batch folders after it (merge on read); :func:`compact`
folds the committed batches into a new snapshot, which is recorded only
once it is completely written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retail_panel.sources.tables import TRAIN

KEY = ["date", "store_nbr", "family"]
COLUMNS = [f.name for f in TRAIN.fields]


def _size_and_digest() -> list[Column]:
    """Aggregates that tell whether a range still has the same lines."""
    return [F.count(F.lit(1)).alias("n_lines"), F.sum(F.xxhash64(*COLUMNS).cast("decimal(38,0)")).cast("string").alias("digest")]


def _winners(rows: DataFrame, totals: Observation | None = None) -> DataFrame:
    """Highest-id row per key among the rows with sales; copies of one id count once.

    Few lines share a key, so they are dealt as they are, each value once.  Lines of
    a store and family stay together, so that jobs on whole series need no further shuffle.
    ``totals`` takes the size and digest of all ``rows`` once the result is written.  It counts
    after the shuffle, where Spark adds up each task once even if it has to repeat some.
    """
    line = F.max(F.struct("id", "sales", "onpromotion")).alias("_line")
    dealt = rows.repartition("store_nbr", "family")
    if totals:
        dealt = dealt.observe(totals, *_size_and_digest())
    return dealt.filter(F.col("sales").isNotNull()).groupBy(*KEY).agg(line).select("*", "_line.*").select(*COLUMNS)


def _marks(spark: SparkSession, path: str, schema: str) -> list:
    """Rows of a folder of markers; none before the first one is written."""
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _progress(spark: SparkSession, target: str) -> list:
    return _marks(spark, f"{target}/_progress", "batch int, id_from long, id_to long, n_lines long, digest string")


def committed_batches(spark: SparkSession, target: str) -> set[int]:
    return {mark["batch"] for mark in _progress(spark, target)}


def _latest_by_range(marks: list) -> dict[tuple[int, int], int]:
    """The last batch of each id range; earlier ones held lines that have changed since."""
    return {(m["id_from"], m["id_to"]): m["batch"] for m in sorted(marks, key=lambda m: m["batch"])}


def _count_up_to(sorted_values: list[int], value: Column) -> Column:
    """How many of the sorted values are at most ``value``, by halving steps."""
    values = F.array(*map(F.lit, sorted_values)).cast("array<long>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(sorted_values).bit_length()))]).cast("array<int>")
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(F.get(values, found + step - 1) <= value, found + step).otherwise(found))


def _range_totals(source: DataFrame, ranges: list[tuple[int, int]]) -> list:
    """Count, digest and id bounds of the lines in each of the sorted ``ranges`` and in the gaps between.

    ``place`` is the number of ranges that start at or before the lines; ``inside`` tells
    whether they lie in the last of these or in the gap after it.  Without ranges there is
    nothing to compare a digest with, and only the ids are read.
    """
    ends = F.array(*[F.lit(r[1]) for r in ranges]).cast("array<long>")
    placed = source.withColumn("_place", _count_up_to([r[0] for r in ranges], F.col("id")))
    inside = F.coalesce(F.col("id") < F.get(ends, F.col("_place") - 1), F.lit(False))
    n_lines, digest = _size_and_digest()
    return (placed.groupBy(F.col("_place").alias("place"), inside.alias("inside"))
            .agg(n_lines, F.min("id").alias("lo"), F.max("id").alias("hi"), *([digest] if ranges else [])).collect())


def _open_ranges(source: DataFrame, marks: list, n_batches: int | None, rows_per_batch: int) -> list[tuple[int, int]]:
    """Id ranges still to merge: changed ones as they were, and the gaps in even parts."""
    latest = {(m["id_from"], m["id_to"]): m for m in sorted(marks, key=lambda m: m["batch"])}
    ranges = sorted(latest)
    totals = _range_totals(source.filter(F.col("id").isNotNull()), ranges)
    new = sum(t["n_lines"] for t in totals if not t["inside"])
    found = []
    for t in totals:
        if t["inside"]:
            mark = latest[ranges[t["place"] - 1]]
            if (t["n_lines"], t["digest"]) != (mark["n_lines"], mark["digest"]):
                found.append(ranges[t["place"] - 1])
            continue
        parts = -(-t["n_lines"] * n_batches // new) if n_batches else -(-t["n_lines"] // rows_per_batch)
        width = -(-(t["hi"] - t["lo"] + 1) // parts)
        found += [(start, min(start + width, t["hi"] + 1)) for start in range(t["lo"], t["hi"] + 1, width)]
    return sorted(found)


#: Default batch size when the number of batches is not given.
ROWS_PER_BATCH = 50_000_000


#: Batches allowed after the latest snapshot before a merge compacts.
COMPACT_AFTER = 16


def merge_in_batches(spark: SparkSession, source: DataFrame, target: str,
                     n_batches: int | None = None, stop_after: int | None = None,
                     rows_per_batch: int = ROWS_PER_BATCH, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Apply ``source`` to ``target`` in ascending id ranges.

    Lines not merged yet are split into about ``n_batches`` ranges of ids, or
    by default into as many as give about ``rows_per_batch`` lines each.
    Lines without an id are left out; lines with a null sales value are
    ignored.  ``stop_after`` stops once that many batches were applied in
    this run (to exercise restarts).  When more than ``compact_after``
    batches follow the latest snapshot, the batches are compacted.  Returns
    the current table.
    """
    marks = _progress(spark, target)
    ranges = _open_ranges(source, marks, n_batches, rows_per_batch)[:stop_after]
    first = max((mark["batch"] for mark in marks), default=-1) + 1
    for b, (start, end) in enumerate(ranges, first):
        totals = Observation()
        rows = source.filter((F.col("id") >= start) & (F.col("id") < end))
        _winners(rows, totals).write.mode("overwrite").parquet(f"{target}/batches/batch={b}")
        n_lines, digest = totals.get["n_lines"], totals.get["digest"]
        (spark.range(1).select(F.lit(b).alias("batch"), F.lit(start).cast("long").alias("id_from"),
                               F.lit(end).cast("long").alias("id_to"), F.lit(n_lines).cast("long").alias("n_lines"),
                               F.lit(digest).cast("string").alias("digest"))
         .write.mode("overwrite").parquet(f"{target}/_progress/b={b}"))
    marks = _progress(spark, target)
    through = _valid_snapshot(spark, target, marks)
    if sum(batch > through for batch in _latest_by_range(marks).values()) > compact_after:
        return compact(spark, target)
    return current_table(spark, target)


def _snapshots(spark: SparkSession, target: str) -> list[int]:
    return sorted({mark["through_batch"] for mark in _marks(spark, f"{target}/_snapshots", "through_batch int")})


def _valid_snapshot(spark: SparkSession, target: str, marks: list) -> int:
    """The last batch in the latest snapshot that holds no range merged again since; -1 without one."""
    live = set(_latest_by_range(marks).values())
    done = {m["batch"] for m in marks}
    return max((through for through in _snapshots(spark, target) if through in done and live.issuperset(
        _latest_by_range([m for m in marks if m["batch"] <= through]).values())), default=-1)


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """Newest row per key across the latest snapshot and later batches.

    Batches whose range was merged again do not count, so a line that changed
    or lost its sales leaves the table.
    """
    marks = _progress(spark, target)
    through = _valid_snapshot(spark, target, marks)
    paths = [f"{target}/batches/batch={b}" for b in sorted(_latest_by_range(marks).values()) if b > through]
    if through >= 0:
        paths.append(f"{target}/snapshots/through={through}")
    if not paths:
        return spark.createDataFrame([], TRAIN)
    return _winners(spark.read.schema(TRAIN).parquet(*paths))


def compact(spark: SparkSession, target: str) -> DataFrame:
    """Fold every committed batch into one snapshot and return the table.

    The snapshot is written first and recorded afterwards, so a stop in
    between leaves the previous state in force; compacting again redoes it.
    """
    marks = _progress(spark, target)
    through = max((mark["batch"] for mark in marks), default=-1)
    if through == _valid_snapshot(spark, target, marks):  # nothing merged since, or nothing at all
        return current_table(spark, target)
    path = f"{target}/snapshots/through={through}"
    current_table(spark, target).write.mode("overwrite").parquet(path)
    (spark.range(1).select(F.lit(through).alias("through_batch"))
     .write.mode("overwrite").parquet(f"{target}/_snapshots/s={through}"))
    return current_table(spark, target)
