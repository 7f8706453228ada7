"""Line dedup across sites: remove lines that many distinct sites carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_panel.llm.lines import line_table, mark_lines, text_without_lines
from retail_panel.plans.output import materialize

#: log2 of the sketch's registers; its relative standard error is 1.04 / sqrt(2 ** this).
SKETCH_BITS = 12


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of lines on at least ``min_sites`` distinct sites, with their first document.

    A HyperLogLog sketch per line settles the clear cases; lines whose estimate
    is within four standard errors (and one site) of the limit are counted
    exactly, so the result is that of an exact count.
    """
    margin = 1 + min_sites * 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
    estimated = materialize(
        lines.groupBy("line_hash").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
            F.min(F.struct("line_doc_id", "text_key")).alias("home"))
        .where(F.col("sites") >= min_sites - margin), "line_sites")
    near = estimated.where(F.col("sites") <= min_sites + margin)
    exact = (lines.join(near.select("line_hash"), "line_hash", "left_semi").select("line_hash", "site").distinct()
             .groupBy("line_hash").count().where(F.col("count") >= min_sites))
    clear = estimated.where(F.col("sites") > min_sites + margin)
    return clear.unionByName(near.join(exact.select("line_hash"), "line_hash", "left_semi")).drop("sites")


def drop_widespread_lines(documents: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """Remove lines that ``min_sites`` or more sites carry from every document but their first.

    Returns the input's columns with ``text`` rewritten (and ``n_chars``, if
    there is one), plus ``n_removed_lines``.  Each line stays in the document
    with the smallest ``doc_id`` that has it, so no content is lost for good.
    No row is dropped: a document of such lines alone ends up empty.  Lines
    without a word stay.  Repeated rows are treated alike; a null site is a
    site of its own.
    """
    lines = materialize(line_table(documents, site), "spread_lines")
    marked = (lines.join(widespread_lines(lines, min_sites), "line_hash")
              .where(F.struct("line_doc_id", "text_key") != F.col("home")))
    result = mark_lines(documents, marked)
    changed = {"n_removed_lines": F.coalesce(F.size("removed_lines"), F.lit(0)), "text": text_without_lines(result)}
    result = result.withColumns(changed).drop("removed_lines")
    if "n_chars" in documents.columns:
        result = result.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return result
