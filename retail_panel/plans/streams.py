"""Streaming jobs over the sales table of a data folder.

The sales file is read as a stream and processed until no new file is
left; sinks and checkpoints sit under the output folder, keyed by the
source, so running a job again resumes its own progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_panel.plans.loading import source_tag
from retail_panel.plans.output import table_dir
from retail_panel.sources.tables import Tables
from retail_panel.streaming import jobs


def _paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    base = table_dir(spark, f"{name}/{source_tag(data_dir)}")
    return f"{base}/table", f"{base}/_checkpoint"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern finds the table whether it is one file or a folder of files.
    return jobs.read_sales_stream(spark, f"{data_dir}/train.parque[t]")


def streaming_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sink, ckpt = _paths(spark, "streaming_wide_table", data_dir)
    return jobs.enrich_stream(_lines(spark, data_dir), t.stores, t.holidays_events, t.oil_prices,
                              t.store_transactions, sink, ckpt)


def streaming_store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sink, ckpt = _paths(spark, "streaming_store_daily_totals", data_dir)
    return jobs.store_day_totals_stream(_lines(spark, data_dir), t.store_transactions, sink, ckpt)


def streaming_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sink, ckpt = _paths(spark, "streaming_city_sales", data_dir)
    return jobs.city_sales_stream(_lines(spark, data_dir), t.stores, sink, ckpt)


def streaming_train_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _paths(spark, "streaming_train_quarantine", data_dir)
    quarantine = sink.rsplit("/", 1)[0] + "/quarantine"
    return jobs.validate_stream(_lines(spark, data_dir), sink, quarantine, ckpt)
