"""Seasonality of daily sales: trend, month effect, weekday effect and remainder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days before and after a date whose mean is its trend: a year in all.
HALF_YEAR = 182


def seasonal_decomposition(treated: DataFrame, half_width: int = HALF_YEAR) -> DataFrame:
    """Split ``sales_clipped`` of outlier-treated daily sales into four parts that add up to it.

    ``trend`` is the mean of the days around a date, as many as there are;
    ``month_effect`` the mean of what is left in the same month of all years;
    ``weekday_effect`` that of what is left then on the same weekday; and
    ``remainder`` the rest.  Rows without ``sales_clipped`` are left out.  All
    means are of one store, so its days are shuffled once for the four of them.
    """
    sales = F.col("sales_clipped")
    around = Window.partitionBy("store_nbr").orderBy(F.unix_date("date")).rangeBetween(-half_width, half_width)
    month = Window.partitionBy("store_nbr", F.month("date"))
    weekday = Window.partitionBy("store_nbr", F.dayofweek("date"))
    return (treated.filter(sales.isNotNull()).select("store_nbr", "date", "sales_clipped")
            .withColumn("trend", F.avg(sales).over(around))
            .withColumn("month_effect", F.avg(sales - F.col("trend")).over(month))
            .withColumn("weekday_effect", F.avg(sales - F.col("trend") - F.col("month_effect")).over(weekday))
            .withColumn("remainder", sales - F.col("trend") - F.col("month_effect") - F.col("weekday_effect")))
