"""Typed ingestion with quarantine.

Raw files are read with their declared schemas (Parquet or CSV).  Rows
that break a rule are written, as they are and with the reason, to a
quarantine table; the rest are written as a typed table.  Writes replace
their target, so loading the same input again gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_panel.functions.sizing import bounded_broadcast
from retail_panel.plans.output import materialize
from retail_panel.sources.tables import SCHEMAS

#: Columns that must be non-null for a dimension row to load.
DIMENSION_KEYS = {
    "stores": ["store_nbr"],
    "holidays_events": ["date", "locale", "locale_name"],
    "oil_prices": ["date"],
    "store_transactions": ["date", "store_nbr"],
    "forecast_requests": ["id", "date", "store_nbr", "family"],
}


def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw files of table ``name`` with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def _any_null(cols: list[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def split_train(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loaded sales lines and quarantined ones.

    A line is valid when all its columns are non-null.  Exact copies of a
    valid line load once.  When valid lines share an id but differ
    elsewhere, every line of that id is quarantined.  Such ids are found
    first and written, so that both results need one more pass each.
    """
    cols = raw.columns
    invalid, row = _any_null(cols), F.struct(*cols)
    valid = raw.filter(~invalid)
    conflicts = materialize(valid.groupBy("id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
                            .filter(F.col("_lo") != F.col("_hi")).select("id"), "conflicting_ids")
    conflicts = bounded_broadcast(conflicts)
    marked = raw.join(conflicts.withColumn("_conflict", F.lit(True)), "id", "left")
    reason = F.when(invalid, F.lit("null_column")).when(F.col("_conflict"), F.lit("conflicting_id"))
    quarantined = marked.select(*cols, reason.alias("reason")).filter(F.col("reason").isNotNull())
    return valid.join(conflicts, "id", "left_anti").select(*cols).dropDuplicates(["id"]), quarantined


def ingest_train(spark: SparkSession, raw_path: str, out_path: str, quarantine_path: str,
                 fmt: str = "parquet") -> DataFrame:
    """Load raw sales lines into a typed table, quarantining bad lines."""
    loaded, quarantined = split_train(read_raw(spark, raw_path, "train", fmt))
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    loaded.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(SCHEMAS["train"]).parquet(out_path)


def ingest_dimensions(spark: SparkSession, raw_paths: dict[str, str], out_dir: str,
                      fmt: str = "parquet") -> DataFrame:
    """Load the dimension tables; quarantine rows with a null key column.

    Exact repeated rows load once; other nulls and repeated keys with
    different values load as they are.  Returns one report row per table:
    rows read, distinct valid rows loaded, rows quarantined.
    """
    reports = []
    for name, path in raw_paths.items():
        raw = read_raw(spark, path, name, fmt)
        bad = _any_null(DIMENSION_KEYS[name])
        raw.filter(bad).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        # Group by every column once: group sizes count what was read, the
        # valid groups are the loaded rows, and the invalid sizes the
        # quarantine.
        groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        groups.filter(~bad).drop("_n").write.mode("overwrite").parquet(f"{out_dir}/{name}")
        reports.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.count_if(~bad).cast("bigint").alias("rows_loaded"),
            F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("bigint").alias("rows_quarantined")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
