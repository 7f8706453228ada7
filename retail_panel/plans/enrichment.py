"""Jobs over the enriched sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_panel.operators import enrich, hierarchy
from retail_panel.plans.output import save_version, source_tag, table_dir
from retail_panel.sources.tables import Tables

WIDE_VIEW = "wide_table"


def build_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return enrich.wide_table(t.train, t.stores, t.holidays_events, t.oil_prices,
                             t.store_transactions)


def wide_table(spark: SparkSession, data_dir: str, sort_by_id: bool = False) -> DataFrame:
    """Enriched sales lines, published as the temporary view ``wide_table``.

    ``sort_by_id`` orders the output by line id (a global sort, so only on
    request).
    """
    wide = build_wide_table(spark, data_dir)
    if sort_by_id:
        wide = wide.orderBy("id")
    wide.createOrReplaceTempView(WIDE_VIEW)
    return spark.table(WIDE_VIEW)


def clean_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales lines with tidied holiday labels, written as Parquet.

    The written version is returned, so later steps read it instead of
    recomputing the joins; later runs add versions and leave it readable.
    """
    clean = enrich.clean_holiday_labels(build_wide_table(spark, data_dir))
    return save_version(clean, table_dir(spark, f"clean_wide_table/{source_tag(data_dir)}"))


def join_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return enrich.join_row_audit(t.train, t.stores, t.holidays_events, t.oil_prices,
                                 t.store_transactions)


def hierarchy_sales_averages(spark: SparkSession, data_dir: str, sort: bool = False) -> DataFrame:
    """Daily sales and trailing means for the country, every state and city;
    ``sort`` orders the rows by level, member and date."""
    t = Tables(spark, data_dir)
    out = hierarchy.hierarchy_sales_averages(t.train, t.stores)
    return out.orderBy("level", "member", "date") if sort else out


def member_sales_averages(spark: SparkSession, data_dir: str, level: str = "city",
                          name: str | None = None) -> DataFrame:
    """Daily sales and trailing means of one state or city.

    Without a name, the city with the most stores is taken (ties by name),
    which makes the job runnable on any store list.
    """
    t = Tables(spark, data_dir)
    if name is None:
        from pyspark.sql import functions as F
        row = (t.stores.filter(F.col(level).isNotNull()).groupBy(level).count()
               .orderBy(F.desc("count"), level).first())
        if row is None:
            raise ValueError("the store list is empty")
        name = row[0]
    return hierarchy.member_sales_averages(t.train, t.stores, level, name)
