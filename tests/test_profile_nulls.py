"""Columns without a value are profiled too."""

from __future__ import annotations

from retail_panel.operators.profile import column_profile


def test_columns_of_nulls_have_a_row(spark):
    rows = spark.createDataFrame([(1, None, None), (2, None, None)], "id long, sales double, note string")
    found = {r["column_name"]: (r["n"], r["n_distinct"], r["median"]) for r in column_profile({"t": rows}).collect()}
    assert found == {"id": (2, 2, 1.5), "sales": (0, 0, None), "note": (0, 0, None)}
