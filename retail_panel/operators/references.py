"""References between tables that lead nowhere: store numbers, families and
holiday places that the table they refer to does not hold.

Each table is counted by value first, so what is compared afterwards are distinct
values, however many rows hold them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_panel.plans.output import materialize


def plain_spelling(name: str) -> str:
    """``name`` without letter case, accents and outer white space."""
    letters = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return "".join(c for c in letters if not unicodedata.category(c).startswith("M")).strip()


@F.pandas_udf(T.StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_spelling, na_action="ignore")


def _held(rows: DataFrame, reference: str, column: str) -> DataFrame:
    """The values of a referring column with their rows and dates."""
    return (rows.filter(F.col(column).isNotNull())
            .groupBy(F.lit(reference).alias("reference"), F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def _known(rows: DataFrame, column: str, *references: str) -> DataFrame:
    """The values that ``references`` may hold."""
    names = rows.filter(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value")).distinct()
    return names.select(F.explode(F.array(*map(F.lit, references))).alias("reference"), "value")


def unmatched_references(train: DataFrame, stores: DataFrame, transactions: DataFrame, requests: DataFrame,
                         holidays: DataFrame) -> DataFrame:
    """Values without an exact match in the table they refer to.

    ``suggestion`` is the one name there that differs only in letter case,
    accents or outer white space.  Store numbers get none, and neither do values
    that several names resemble.  Nulls refer to nothing and are left out.
    """
    sold = materialize(train.groupBy("store_nbr", "family").agg(
        F.count(F.lit(1)).alias("lines"), F.min("date").alias("first"), F.max("date").alias("last")), "sold")
    sold_by_store = (sold.groupBy(F.lit("train.store_nbr").alias("reference"), F.col("store_nbr").cast("string").alias("value"))
                     .agg(F.sum("lines").alias("row_count"), F.min("first").alias("first_date"), F.max("last").alias("last_date"))
                     .filter(F.col("value").isNotNull()))
    held = (sold_by_store
            .union(_held(transactions, "store_transactions.store_nbr", "store_nbr"))
            .union(_held(requests, "forecast_requests.store_nbr", "store_nbr"))
            .union(_held(requests, "forecast_requests.family", "family"))
            .union(_held(holidays.filter(F.col("locale") == "Local"), "holidays_events.city", "locale_name"))
            .union(_held(holidays.filter(F.col("locale") == "Regional"), "holidays_events.state", "locale_name")))
    names = (_known(sold, "family", "forecast_requests.family")
             .union(_known(stores, "city", "holidays_events.city"))
             .union(_known(stores, "state", "holidays_events.state")))
    numbers = _known(stores, "store_nbr", "train.store_nbr", "store_transactions.store_nbr", "forecast_requests.store_nbr")
    alike = (names.groupBy("reference", _plain("value").alias("plain"))
             .agg(F.count(F.lit(1)).alias("names"), F.min("value").alias("suggestion"))
             .filter("names = 1").drop("names"))
    return (held.join(names.union(numbers), ["reference", "value"], "left_anti")
            .withColumn("plain", _plain("value"))
            .join(alike, ["reference", "plain"], "left")
            .select("reference", "value", "row_count", "first_date", "last_date", "suggestion"))
