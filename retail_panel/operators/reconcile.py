"""Sales forecasts for country, states, cities and stores that add up.

Every member is first forecast from its own history: the mean of each weekday,
where older days weigh less.  Stores need a long memory, since single days say
little about them; the country's total is smooth and follows recent weeks.  The
levels then disagree, and are reconciled from the cities up: the stores of a
member are scaled until their sum lies between it and the member's own forecast.
Scaling keeps forecasts non-negative and leaves alone what adds up already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.functions.sizing import bounded_broadcast
from retail_panel.plans.output import materialize

#: Days after which history counts half, by level.
HALF_LIVES = {"country": 30, "state": 90, "city": 90, "store": 500}
#: Levels above the stores, in the order of reconciling, with the columns that name their members.
UPPER_LEVELS = {"city": ["city"], "state": ["state"], "country": []}


def members(stores: DataFrame) -> DataFrame:
    """``store_nbr`` with each ``level`` and ``member`` it belongs to; the country's member is empty."""
    names = {"country": F.lit(""), "state": F.col("state"), "city": F.col("city"), "store": F.col("store_nbr").cast("string")}
    return stores.select("store_nbr", F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), name.alias("member")) for level, name in names.items()])).alias("m")).select("store_nbr", "m.*")


def base_forecasts(train: DataFrame, stores: DataFrame, days: int) -> DataFrame:
    """``level, member, date, base_forecast`` for the days after the last date of ``train``.

    Days without sales lines are skipped, not read as zero.  A weekday without
    history gets the member's mean, and a member without history gets 0.
    """
    last = F.lit(train.agg(F.max("date")).first()[0]).cast("date")
    places = members(stores)
    daily = (train.groupBy("store_nbr", "date").agg(F.sum("sales").cast("double").alias("sales"))
             .join(bounded_broadcast(places), "store_nbr").groupBy("level", "member", "date").agg(F.sum("sales").alias("sales"))
             .filter(F.col("sales").isNotNull()))
    half_life = F.create_map(*[F.lit(x) for pair in HALF_LIVES.items() for x in pair])[F.col("level")]
    weight = F.pow(F.lit(0.5), F.datediff(last, "date") / half_life)

    def mean(weight):
        return F.try_divide(F.sum(weight * F.col("sales")), F.sum(weight))

    weekdays = [mean(F.when(F.dayofweek("date") == day, weight)) for day in range(1, 8)]
    means = daily.groupBy("level", "member").agg(F.array(*weekdays).alias("by_weekday"), mean(weight).alias("mean"))
    ahead = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days))).alias("date")
    forecast = F.coalesce(F.get("by_weekday", F.dayofweek("date") - 1), F.col("mean"), F.lit(0.0))
    return (places.select("level", "member").distinct().join(means, ["level", "member"], "left").select("*", ahead)
            .select("level", "member", "date", F.greatest(forecast, F.lit(0.0)).alias("base_forecast")))


def reconcile(base: DataFrame, stores: DataFrame, trust: float = 0.5) -> DataFrame:
    """Add ``forecast``, which adds up over the levels, to ``base`` forecasts.

    ``trust`` is the weight of a member's own forecast against the sum of its
    stores.  Stores of one city are all scaled alike, so the work is done on one
    row per city and day, however many stores there are.
    """
    of_stores = (base.filter(F.col("level") == "store")
                 .join(stores.select(F.col("store_nbr").cast("string").alias("member"), "state", "city"), "member"))
    cells = of_stores.groupBy("state", "city", "date").agg(F.sum("base_forecast").alias("before")).withColumn("forecast", F.col("before"))
    for level, names in UPPER_LEVELS.items():
        own = base.filter(F.col("level") == level).select(
            *[F.col("member").alias(name) for name in names], "date", F.col("base_forecast").alias(f"{level}_base"))
        total = F.sum("forecast").over(Window.partitionBy(*names, "date"))
        cells = (cells.join(own, [*names, "date"]).withColumn("total", total)
                 .withColumn("forecast", F.when(F.col("total") > 0, F.col("forecast") * (trust * F.col(f"{level}_base") + (1 - trust) * F.col("total")) / F.col("total"))
                             .otherwise(F.col("forecast"))))
    cells = materialize(cells, "reconciled_cities")
    scale = F.when(F.col("before") > 0, F.col("forecast") / F.col("before")).otherwise(1.0)
    results = of_stores.join(bounded_broadcast(cells.select("state", "city", "date", scale.alias("scale"))), ["state", "city", "date"]).select(
        "level", "member", "date", "base_forecast", (F.col("base_forecast") * F.col("scale")).alias("forecast"))
    for level, names in UPPER_LEVELS.items():
        member = F.col(names[0]) if names else F.lit(None).cast("string")
        results = results.unionByName(cells.groupBy(*names, "date").agg(F.first(f"{level}_base").alias("base_forecast"), F.sum("forecast").alias("forecast"))
                                      .select(F.lit(level).alias("level"), member.alias("member"), "date", "base_forecast", "forecast"))
    return results


def reconciled_forecast(train: DataFrame, stores: DataFrame, days: int = 28, trust: float = 0.5) -> DataFrame:
    """Forecast and reconcile the ``days`` after the last sales date for every listed store, city and state, and the country."""
    stores = stores.select("store_nbr", "city", "state").dropDuplicates(["store_nbr"])
    return reconcile(materialize(base_forecasts(train, stores, days), "base_forecasts"), stores, trust)
