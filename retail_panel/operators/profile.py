"""Column profiles, correlations and numeric narrowing.

Profiles count how often every value of every column occurs, and compute all
statistics from these counts, quartiles included.  Moments follow the population forms ``m3 / m2^1.5`` and
``m4 / m2^2 - 3`` (Spark's ``skewness`` and ``kurtosis``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_panel.functions.metrics import pearson
from retail_panel.functions.sizing import bounded_broadcast
from retail_panel.operators.quantiles import exact_quantiles
from retail_panel.plans.output import materialize

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)

PROFILE_COLUMNS = ["table_name", "column_name", "n", "n_distinct", "n_zero", "min", "max", "mean",
                   "stddev", "q1", "median", "q3", "skewness", "kurtosis"]


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts, distinct values, zeros, range, moments and quartiles per column.

    Date and text columns get only ``n`` and ``n_distinct``.  A column of
    nulls alone has a row with counts of 0.

    Each table is read once, to count how often every value occurs; all
    statistics come from these counts.
    """
    columns = [(name, f.name, isinstance(f.dataType, _NUMERIC)) for name, df in tables.items() for f in df.schema.fields]
    pairs = []
    for name, df in tables.items():
        values = [F.struct(F.lit(i).alias("_col"), (F.col(c) if numeric else F.lit(None)).cast("double").alias("_v"),
                           (F.lit(None) if numeric else F.col(c)).cast("string").alias("_text"))
                  for i, (table, c, numeric) in enumerate(columns) if table == name]
        pairs.append(df.select(F.inline(F.array(*values))))
    v, text, times = F.col("_v"), F.col("_text"), F.col("_n")
    counts = materialize(reduce(DataFrame.unionByName, pairs).filter(v.isNotNull() | text.isNotNull())
                         .groupBy("_col", "_v", "_text").agg(F.count(F.lit(1)).alias("_n")), "value_counts")
    numbers = counts.filter(v.isNotNull()).select("_col", "_v", "_n")

    sums = materialize(counts.groupBy("_col").agg(
        F.sum(times).alias("n"), F.count(F.lit(1)).alias("n_distinct"), F.sum(F.when(v == 0, times)).alias("n_zero"),
        F.min(v).alias("min"), F.max(v).alias("max"), (F.sum(v * times) / F.sum(times)).alias("mean")), "column_sums")
    apart = v - F.col("mean")  # one mean per column
    powers = numbers.join(F.broadcast(sums.select("_col", "mean")), "_col").groupBy("_col").agg(
        *[F.sum(times * apart ** k).alias(f"s{k}") for k in (2, 3, 4)])
    quartiles = exact_quantiles(numbers, ["_col"], [0.25, 0.5, 0.75], ["q1", "median", "q3"]).drop("n")
    names = counts.sparkSession.createDataFrame(
        [(i, *column) for i, column in enumerate(columns)], "_col int, table_name string, column_name string, numeric boolean")
    profile = (names.join(sums, "_col", "left").join(powers, "_col", "left").join(quartiles, "_col", "left")
               .withColumns({name: F.coalesce(name, F.lit(0)) for name in ("n", "n_distinct", "n_zero")}))
    n, varies = F.col("n"), F.col("min") < F.col("max")
    return profile.withColumns({
        "n_zero": F.when(F.col("numeric"), F.col("n_zero")),
        "stddev": F.when(n > 1, F.when(varies, F.sqrt(F.col("s2") / (n - 1))).when(F.col("min").isNotNull(), 0.0)),
        "skewness": F.when(varies, F.sqrt(n) * F.col("s3") / F.col("s2") ** 1.5),
        "kurtosis": F.when(varies, n * F.col("s4") / F.col("s2") ** 2 - 3)}).select(*PROFILE_COLUMNS)


def correlation_profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sample Pearson correlation and pair count for each unordered pair of
    ``measures``, over rows where both are non-null; one aggregate pass."""
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1:]]
    x = {m: F.col(m).cast("double") for m in measures}
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs.append(F.count_if(x[a].isNotNull() & x[b].isNotNull()).alias(f"_n{i}"))
        aggs.append(pearson(x[a], x[b]).alias(f"_r{i}"))
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(f"_n{i}").cast("bigint").alias("n"),
                 F.when(F.col(f"_n{i}") >= 2, F.col(f"_r{i}")).alias("pearson"))
        for i, (a, b) in enumerate(pairs)])).alias("s")).select("s.*")


def oil_sales_correlation(place_day_sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Correlation of daily sales with the oil price, nationally (null state)
    and per state, from sales already summed per (state, city, date)."""
    price = oil.groupBy("date").agg(F.max("dcoilwtico").alias("price"))
    country = place_day_sales.groupBy("date").agg(F.sum("sales").alias("sales")) \
        .select(F.lit(None).cast("string").alias("state"), "date", "sales")
    states = (place_day_sales.filter(F.col("state").isNotNull())
              .groupBy("state", "date").agg(F.sum("sales").alias("sales")))
    daily = country.unionByName(states).join(bounded_broadcast(price), "date", "left")
    s, p = F.col("sales").cast("double"), F.col("price")
    both = s.isNotNull() & p.isNotNull()
    return daily.groupBy("state").agg(
        F.count_if(both).cast("bigint").alias("n_days"),
        pearson(s, p).alias("_r")).select(
        "state", "n_days", F.when(F.col("n_days") >= 2, F.col("_r")).alias("pearson"))


#: Narrowing ladder for 64-bit integers: (type, lowest, highest) allowed.
INTEGER_LADDER = (("TINYINT", -128, 127), ("SMALLINT", -32767, 32767),
                  ("INT", -2147483647, 2147483647))
#: Largest magnitude a 32-bit float holds.
FLOAT_MAX = 3.4028235e38


def downcast_plan(df: DataFrame) -> DataFrame:
    """For each BIGINT or DOUBLE column: min and max of its non-null (and
    non-NaN) values and the narrowest type that holds them."""
    cols = [(f.name, f.dataType) for f in df.schema.fields
            if isinstance(f.dataType, (T.LongType, T.DoubleType))]
    aggs = []
    for i, (c, t) in enumerate(cols):
        v = F.col(c)
        if isinstance(t, T.DoubleType):
            v = F.when(~F.isnan(v), v)
        aggs += [F.min(v).cast("double").alias(f"_lo{i}"), F.max(v).cast("double").alias(f"_hi{i}")]
    row = df.agg(*aggs)
    entries = []
    for i, (c, t) in enumerate(cols):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        if isinstance(t, T.LongType):
            chosen = F.lit("BIGINT")
            for name, a, b in reversed(INTEGER_LADDER):
                chosen = F.when((lo >= a) & (hi <= b), F.lit(name)).otherwise(chosen)
            chosen = F.when(lo.isNull(), F.lit("BIGINT")).otherwise(chosen)
        else:
            chosen = F.when(lo.isNotNull() & (lo >= -FLOAT_MAX) & (hi <= FLOAT_MAX), F.lit("FLOAT")) \
                .otherwise(F.lit("DOUBLE"))
        entries.append(F.struct(F.lit(c).alias("column_name"), lo.alias("min_value"),
                                hi.alias("max_value"), chosen.alias("chosen_type")))
    return row.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


def apply_downcast(df: DataFrame, plan_rows: Sequence[tuple[str, str]]) -> DataFrame:
    """Cast the columns named in ``plan_rows`` (column, chosen type)."""
    chosen = dict(plan_rows)
    return df.select(*[F.col(c).cast(chosen[c].lower()).alias(c) if c in chosen else F.col(c)
                       for c in df.columns])
