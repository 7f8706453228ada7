"""Declared schemas of the input tables and a typed reader.

Every table is read with its schema stated up front, so a file with a
drifting type fails loudly instead of flowing on with an inferred one, and
Spark never has to sample files to infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRAIN = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("sales", T.DecimalType(10, 3)),
    T.StructField("onpromotion", T.IntegerType()),
])

STORES = T.StructType([
    T.StructField("store_nbr", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

STORE_TRANSACTIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("transactions", T.IntegerType()),
])

OIL_PRICES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("dcoilwtico", T.DoubleType()),
])

HOLIDAYS_EVENTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("locale_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("transferred", T.StringType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("onpromotion", T.IntegerType()),
])

PLACES = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("population", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "train": TRAIN,
    "stores": STORES,
    "store_transactions": STORE_TRANSACTIONS,
    "oil_prices": OIL_PRICES,
    "holidays_events": HOLIDAYS_EVENTS,
    "forecast_requests": FORECAST_REQUESTS,
    "places": PLACES,
}

#: The seven input tables, in the order reports list them.
TABLE_NAMES = ("train", "stores", "store_transactions", "oil_prices",
               "holidays_events", "forecast_requests", "places")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (any Hadoop file system)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder.

    ``Tables(spark, path).train`` reads ``train`` with its declared schema.
    Nothing is scanned until an action runs, and every query prunes columns
    and pushes filters into its own scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
