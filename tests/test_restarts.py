"""Batch splits, stops and restarts do not change results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from retail_panel.operators.geo import geocode_places
from retail_panel.sources import merge
from retail_panel.sources.tables import STORE_TRANSACTIONS, STORES, TRAIN
from retail_panel.streaming import jobs
from tests.compare import assert_same_rows, spark_rows

D = dt.date


def _lines(spark):
    # Made-up sales lines: a late line for an old day, an exact copy, a
    # restated key under a new id, and lines with nulls.
    rows = [
        (1, D(2016, 1, 1), 1, "A", Decimal("1.000"), 0),
        (2, D(2016, 1, 1), 1, "B", Decimal("2.000"), 1),
        (3, D(2016, 1, 2), 2, "A", Decimal("3.000"), 0),
        (3, D(2016, 1, 2), 2, "A", Decimal("3.000"), 0),
        (4, D(2016, 1, 3), 1, "A", None, 2),
        (5, D(2016, 1, 3), 9, "A", Decimal("5.000"), None),
        (6, D(2016, 1, 1), 1, "A", Decimal("7.000"), 0),
        (7, D(2016, 1, 2), 2, "B", Decimal("-1.000"), 0),
    ]
    return spark.createDataFrame(rows, TRAIN)


def _write_files(df, folder, n_files):
    tagged = df.withColumn("_f", F.monotonically_increasing_id() % n_files)
    for i in range(n_files):
        tagged.filter(F.col("_f") == i).drop("_f").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _stream_totals(spark, source, out, stores, tx, glob="*.parquet"):
    lines = jobs.read_sales_stream(spark, source, glob=glob)
    totals = jobs.store_day_totals_stream(lines, tx, f"{out}/totals", f"{out}/ck_totals")
    lines = jobs.read_sales_stream(spark, source, glob=glob)
    city = jobs.city_sales_stream(lines, stores, f"{out}/city", f"{out}/ck_city")
    lines = jobs.read_sales_stream(spark, source, glob=glob)
    valid = jobs.validate_stream(lines, f"{out}/valid", f"{out}/quarantine", f"{out}/ck_valid")
    return totals, city, valid


def test_streams_are_split_and_restart_invariant(spark):
    from retail_panel.operators import series
    data = _lines(spark)
    stores = spark.createDataFrame([(1, "Sol", "Luna", "A", 1), (2, "Mar", "Luna", "B", 2)], STORES)
    tx = spark.createDataFrame([(D(2016, 1, 1), 1, 10), (D(2016, 1, 1), 1, 10)], STORE_TRANSACTIONS)

    # One pass over three files.
    src = tempfile.mkdtemp(prefix="rp-src-")
    out = tempfile.mkdtemp(prefix="rp-out-")
    _write_files(data, src, 3)
    flat = tempfile.mkdtemp(prefix="rp-flat-")
    for i in range(3):
        spark.read.parquet(f"{src}/part{i}").write.mode("append").parquet(flat)
    totals, city, valid = _stream_totals(spark, flat, out, stores, tx)
    want_totals = spark_rows(series.store_daily_totals(data, tx))
    assert_same_rows(spark_rows(totals), want_totals)
    assert_same_rows(spark_rows(valid), spark_rows(
        data.dropna().dropDuplicates(["id"])))
    assert spark.read.parquet(f"{out}/quarantine").count() == 2

    # The same data arriving in two runs (a stop between them).
    src2 = tempfile.mkdtemp(prefix="rp-src2-")
    out2 = tempfile.mkdtemp(prefix="rp-out2-")
    spark.read.parquet(f"{src}/part0").write.mode("append").parquet(src2)
    _stream_totals(spark, src2, out2, stores, tx)
    for i in (1, 2):
        spark.read.parquet(f"{src}/part{i}").write.mode("append").parquet(src2)
    totals2, city2, valid2 = _stream_totals(spark, src2, out2, stores, tx)
    assert_same_rows(spark_rows(totals2), want_totals)
    assert_same_rows(spark_rows(city2), spark_rows(city))
    assert_same_rows(spark_rows(valid2), spark_rows(valid))
    # Running again with nothing new changes nothing.
    totals3, _, valid3 = _stream_totals(spark, src2, out2, stores, tx)
    assert_same_rows(spark_rows(totals3), want_totals)
    assert valid3.count() == valid.count()


def test_validation_keeps_no_ids_in_memory(spark):
    # Made-up lines: ids 2 and 3 come again in later files, in and out of the order of ids.
    src, out = tempfile.mkdtemp(prefix="rp-ids-"), tempfile.mkdtemp(prefix="rp-valid-")
    for ids in ([3, 5], [2, 3, 2, 9], [1, 2, 5]):
        rows = [(i, D(2016, 1, i), 1, "A", Decimal(i), 0) for i in ids]
        spark.createDataFrame(rows, TRAIN).coalesce(1).write.mode("append").parquet(src)
    lines = jobs.read_sales_stream(spark, src, files_per_batch=1)
    valid = jobs.validate_stream(lines, f"{out}/valid", f"{out}/quarantine", f"{out}/ck")
    assert sorted(row["id"] for row in valid.collect()) == [1, 2, 3, 5, 9]
    assert len(os.listdir(f"{out}/ck/valid/commits")) >= 3 and not os.path.exists(f"{out}/ck/valid/state")


def test_merge_independent_of_batches_and_restarts(spark):
    data = _lines(spark)
    results = []
    for n, stop in ((1, None), (3, None), (5, 2)):
        target = tempfile.mkdtemp(prefix="rp-merge-")
        out = merge.merge_in_batches(spark, data, target, n_batches=n, stop_after=stop)
        if stop is not None:
            out = merge.merge_in_batches(spark, data, target, n_batches=n)
        again = merge.merge_in_batches(spark, data, target, n_batches=n)
        assert_same_rows(spark_rows(out), spark_rows(again))
        results.append(spark_rows(out))
    assert results[0] and all(sorted(r) == sorted(results[0]) for r in results)
    keys = {(r[1], r[2], r[3]): r[0] for r in results[0]}
    assert keys[(D(2016, 1, 1), 1, "A")] == 6  # the restated line wins


def test_merge_compaction_keeps_the_table(spark):
    data = _lines(spark)
    want = spark_rows(merge.merge_in_batches(spark, data, tempfile.mkdtemp(prefix="rp-m1-"), n_batches=1))
    target = tempfile.mkdtemp(prefix="rp-m2-")
    merge.merge_in_batches(spark, data, target, n_batches=4, stop_after=2)
    assert_same_rows(spark_rows(merge.compact(spark, target)), spark_rows(merge.current_table(spark, target)))
    resumed = merge.merge_in_batches(spark, data, target, n_batches=4)
    assert_same_rows(spark_rows(resumed), want)
    assert_same_rows(spark_rows(merge.compact(spark, target)), want)


def test_csv_ingest_matches_parquet_ingest(spark):
    from retail_panel.sources import ingest
    data = _lines(spark)
    base = tempfile.mkdtemp(prefix="rp-csv-")
    data.write.option("header", True).csv(f"{base}/raw_csv")
    data.write.parquet(f"{base}/raw_parquet")
    from_csv = ingest.ingest_train(spark, f"{base}/raw_csv", f"{base}/out_csv", f"{base}/q_csv", fmt="csv")
    from_parquet = ingest.ingest_train(spark, f"{base}/raw_parquet", f"{base}/out_pq", f"{base}/q_pq")
    assert_same_rows(spark_rows(from_csv), spark_rows(from_parquet))
    ids = sorted(r["id"] for r in from_parquet.collect())
    assert ids == [1, 2, 3, 6, 7]  # the copy of 3 loads once; lines with a null are quarantined
    quarantined = spark.read.parquet(f"{base}/q_pq")
    assert sorted(r["id"] for r in quarantined.collect()) == [4, 5]


def test_tree_regressor_candidate(spark):
    from retail_panel.operators import regression
    feats = spark.createDataFrame(
        [(1, D(2016, 1, 1) + dt.timedelta(days=i), float(i % 7)) + (0.0,) * (len(regression.FEATURES))
         for i in range(60)],
        "store_nbr long, date date, label double, " + ", ".join(f"{c} double" for c in regression.FEATURES))
    windows = spark.createDataFrame([(1, 1, D(2016, 2, 15), D(2016, 2, 16), D(2016, 2, 20))],
                                    "store_nbr long, fold int, cutoff date, test_start date, test_end date")
    out = regression.fit_and_forecast(feats, windows, "random_forest").collect()
    assert len(out) == 5 and all(r["forecast"] >= 0 for r in out)


def test_merge_compacts_when_batches_pile_up(spark):
    data = _lines(spark)
    target = tempfile.mkdtemp(prefix="rp-m3-")
    out = merge.merge_in_batches(spark, data, target, n_batches=5, compact_after=2)
    assert merge._snapshots(spark, target)
    want = spark_rows(merge.merge_in_batches(spark, data, tempfile.mkdtemp(prefix="rp-m4-"), n_batches=1))
    assert_same_rows(spark_rows(out), want)


def test_merge_drops_a_line_that_lost_its_sales(spark):
    lines = _lines(spark)
    withdrawn = lines.withColumn("sales", F.when(F.col("id") != 6, F.col("sales")))
    for compacted in (False, True):
        target = tempfile.mkdtemp(prefix="rp-merge-")
        merge.merge_in_batches(spark, lines, target, n_batches=3)
        if compacted:
            merge.compact(spark, target)
        # The older line of the same day, store and family counts again.
        found = {r.id for r in merge.merge_in_batches(spark, withdrawn, target, n_batches=3).collect()}
        assert found == {1, 2, 3, 5, 7}
        for _ in range(2):
            assert {r.id for r in merge.compact(spark, target).collect()} == found
        back = merge.merge_in_batches(spark, lines, target, n_batches=3)
        assert {r.id for r in back.collect()} == {2, 3, 5, 6, 7}


def test_streams_read_a_folder_of_files(spark, small_dir, tmp_path):
    import os

    from retail_panel.plans import enrichment, streams
    for name in os.listdir(small_dir):
        if name != "train.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    spark.read.parquet(f"{small_dir}/train.parquet").repartition(3).write.parquet(str(tmp_path / "train.parquet"))
    for folder in (small_dir, str(tmp_path)):
        assert streams.streaming_wide_table(spark, folder).count() == enrichment.wide_table(spark, folder).count() > 0
    assert streams.streaming_city_sales(spark, str(tmp_path)).count() == streams.streaming_city_sales(spark, small_dir).count() > 0


def test_merge_takes_in_all_that_a_growing_source_brings(spark):
    """Made-up lines: the source grows at both ends and gets late ids, and the batch count changes."""
    def lines(ids):
        return spark.createDataFrame([(i, D(2017, 1, 1 + i % 9), i % 7, "F", Decimal(i), 0) for i in ids], TRAIN)

    target = tempfile.mkdtemp(prefix="rp-merge-")
    early, late = [i for i in range(100, 200) if i != 150], range(50, 400)
    merge.merge_in_batches(spark, lines(early), target, n_batches=5, stop_after=2)
    merge.merge_in_batches(spark, lines(early), target, n_batches=2)
    assert len(merge.committed_batches(spark, target)) == 4
    merge.merge_in_batches(spark, lines(late), target, n_batches=3, stop_after=1)
    out = merge.merge_in_batches(spark, lines(late), target, n_batches=2)
    fresh = merge.merge_in_batches(spark, lines(late), tempfile.mkdtemp(prefix="rp-merge-"), n_batches=1)
    assert_same_rows(spark_rows(out), spark_rows(fresh))
    done = merge.committed_batches(spark, target)
    merge.merge_in_batches(spark, lines(late), target, n_batches=9)
    assert merge.committed_batches(spark, target) == done


def test_names_match_without_regard_to_case_and_outer_space(spark):
    """Made-up places."""
    stores = spark.createDataFrame([("STRASSE\u00a0",), ("Quito",)], "city string")
    places = spark.createDataFrame([(1, "stra\u00dfe", "XV", 1.0, 2.0, 5), (2, " QUITO", "XV", 3.0, 4.0, 6)],
                                   "place_id long, name string, country_code string, lat double, lng double, population long")
    assert {r["city"]: r["place_id"] for r in geocode_places(stores, places).collect()} == {"STRASSE\u00a0": 1, "Quito": 2}
