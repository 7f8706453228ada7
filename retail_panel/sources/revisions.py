"""Every version that a sales figure ever had, kept load by load.

A version is one line id; the versions of a (date, store, family) follow each
other by id.  The history lies in folders by month of sale.  A load rewrites only
the months it brings new lines for, into a folder of its own, and then adds a
marker naming the load and those months; the table is the newest folder of each
month.  So an old table stays readable while a load runs, a load that stops
half-way leaves nothing behind that counts, and late lines cost their months only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_panel.sources.merge import KEY

HISTORY_SCHEMA = ("id long, date date, store_nbr long, family string, version int, sales decimal(10,3), "
                  "onpromotion int, sales_change decimal(11,3), replaced_by long")
HISTORY_COLUMNS = [column.split()[0] for column in HISTORY_SCHEMA.split(", ")]


def with_versions(lines: DataFrame) -> DataFrame:
    """Number the lines of each (date, store, family) by id and link each to the next."""
    by_id = Window.partitionBy(*KEY).orderBy("id")
    return lines.select(
        "id", *KEY, F.row_number().over(by_id).alias("version"), "sales", "onpromotion",
        (F.col("sales") - F.lag("sales").over(by_id)).cast("decimal(11,3)").alias("sales_change"),
        F.lead("id").over(by_id).alias("replaced_by"))


def _month(date: str = "date"):
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


def _latest_loads(spark: SparkSession, target: str) -> dict[str, int]:
    """The load that wrote each month last; the calendar bounds their number."""
    try:
        marks = spark.read.schema("load int, months array<string>").parquet(f"{target}/_loads")
        return {row.month: row.load for row in
                marks.select("load", F.explode("months").alias("month")).groupBy("month").agg(F.max("load").alias("load")).collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def _read(spark: SparkSession, target: str, loads: dict[str, int]) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    paths = [f"{target}/load={load}/month={month}" for month, load in sorted(loads.items())]
    return spark.read.schema(HISTORY_SCHEMA).parquet(*paths)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The history as of the last completed load."""
    return _read(spark, target, _latest_loads(spark, target))


def add_loads(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Add sales lines to the history in folder ``target`` and return it.

    Lines without an id or a sales value are ignored, and so are ids that the
    history has already; copies of one id count once.  Ids may come in any
    order: a late lower id takes its place among the versions.
    """
    loads = _latest_loads(spark, target)
    lines = lines.filter(F.col("id").isNotNull() & F.col("sales").isNotNull()).select("id", *KEY, "sales", "onpromotion")
    known = _read(spark, target, loads)
    fresh = lines.join(known.select("id"), "id", "left_anti").dropDuplicates(["id"]) if loads else lines.dropDuplicates(["id"])
    months = sorted(row.month for row in fresh.select(_month().alias("month")).distinct().collect())
    if not months:
        return known
    touched = _read(spark, target, {month: loads[month] for month in months if month in loads})
    history = with_versions(fresh.unionByName(touched.select(*fresh.columns)))
    load = max(loads.values(), default=0) + 1
    history.withColumn("month", _month()).write.mode("overwrite").partitionBy("month").parquet(f"{target}/load={load}")
    (spark.range(1).select(F.lit(load).alias("load"), F.array(*map(F.lit, months)).alias("months"))
     .write.mode("append").parquet(f"{target}/_loads"))
    return read_history(spark, target)


def as_loaded(history: DataFrame, last_id: int) -> DataFrame:
    """The current sales figures as they stood once the line ``last_id`` was loaded."""
    return history.filter((F.col("id") <= last_id) & (F.col("replaced_by").isNull() | (F.col("replaced_by") > last_id)))
