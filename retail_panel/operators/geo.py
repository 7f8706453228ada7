"""Locate store cities with a gazetteer table.

Instead of one web request per name, the cities are left-joined to a
gazetteer (``place_id, name, country_code, lat, lng, population``) on a
normalised name and country code.  Names are normalised by trimming outer
white space and case folding; accents still count.  Among namesakes the most
populous wins (unknown population last), then the smallest ``place_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_panel.functions.sizing import bounded_broadcast

DEFAULT_COUNTRY = "XV"


def normalised_name(col: Column) -> Column:
    """Outer white space of any kind removed, case folded (sharp s counts as ss)."""
    # Spark's upper() leaves a sharp s as it is.
    trimmed = F.regexp_replace(col, r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$", "")
    return F.replace(F.lower(F.upper(F.lower(trimmed))), F.lit("ß"), F.lit("ss"))


def geocode_places(stores: DataFrame, places: DataFrame, country_code: str = DEFAULT_COUNTRY) -> DataFrame:
    """One row per distinct store city with the chosen place's id and
    coordinates; cities without a candidate keep null coordinates."""
    cities = stores.select("city").filter(F.col("city").isNotNull()).distinct() \
        .withColumn("_key", normalised_name(F.col("city")))
    cands = (places.filter(F.col("country_code") == F.lit(country_code))
             .withColumn("_key", normalised_name(F.col("name")))
             .groupBy("_key")
             .agg(F.min(F.struct(F.col("population").isNull().alias("_unknown"),
                                 (-F.col("population")).alias("_neg_pop"),
                                 F.col("place_id").alias("place_id"),
                                 F.col("lat").alias("lat"), F.col("lng").alias("lng"))).alias("_best")))
    return (cities.join(bounded_broadcast(cands), "_key", "left")
            .select("city", F.col("_best.place_id").alias("place_id"),
                    F.col("_best.lat").alias("lat"), F.col("_best.lng").alias("lng")))
