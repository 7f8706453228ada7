"""Forecast error expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_log_error(actual: Column, forecast: Column) -> Column:
    """``(ln(1 + forecast) - ln(1 + actual))^2`` for one pair."""
    return F.pow(F.log1p(forecast) - F.log1p(actual), 2)


def is_scorable(actual: Column, forecast: Column) -> Column:
    """A pair can be scored on a log scale when both sides are non-negative."""
    return (actual >= 0) & (forecast >= 0)


def msle(actual: Column, forecast: Column) -> Column:
    """Mean squared log error over scorable pairs, as an aggregate."""
    return F.avg(F.when(is_scorable(actual, forecast), squared_log_error(actual, forecast)))


def rmsle(actual: Column, forecast: Column) -> Column:
    """Root mean squared log error over scorable pairs, as an aggregate."""
    return F.sqrt(msle(actual, forecast))


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation over rows where both are non-null.

    ``corr`` raises on a constant side under ANSI mode; ``try_divide`` turns
    that case into null, and a single pair gives null too.
    """
    both = x.isNotNull() & y.isNotNull()
    xb, yb = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xb, yb), F.stddev_samp(xb) * F.stddev_samp(yb))
