"""Loading jobs: typed ingestion with quarantine and the restatement merge.

Targets live under the session's output folder, in a sub-folder named by a
fingerprint of the source folder and the library version, so a rerun on the
same source resumes or replaces its own target and never mixes two sources
or the output of two versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_panel.plans.output import source_tag, table_dir
from retail_panel.sources import ingest, merge, revisions
from retail_panel.sources.tables import read_table, table_path


def train_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales table with unique ids; bad lines go to the quarantine."""
    base = table_dir(spark, f"train_ingest/{source_tag(data_dir)}")
    return ingest.ingest_train(spark, table_path(data_dir, "train"), f"{base}/train", f"{base}/quarantine")


def dimension_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dimension tables and a load report."""
    base = table_dir(spark, f"dimension_ingest/{source_tag(data_dir)}")
    paths = {name: table_path(data_dir, name) for name in ingest.DIMENSION_KEYS}
    return ingest.ingest_dimensions(spark, paths, base)


def train_restatement_merge(spark: SparkSession, data_dir: str, n_batches: int = 4) -> DataFrame:
    """Current row per (date, store, family), merged in id-ordered batches."""
    target = table_dir(spark, f"train_restatement_merge/{source_tag(data_dir)}-{n_batches}")
    return merge.merge_in_batches(spark, read_table(spark, data_dir, "train"), target, n_batches)


def sales_revision_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every version of each sales figure and the line that replaced it.

    With a ``target`` folder, the lines that its history lacks are added to it.
    Otherwise a new history is started with the older half of the lines, and
    the newer half is added as a later load.
    """
    train = read_table(spark, data_dir, "train")
    if target:
        return revisions.add_loads(spark, train, target)
    target = table_dir(spark, f"sales_revision_history/{source_tag(data_dir)}-{uuid.uuid4().hex[:8]}")
    middle = train.agg(F.percentile_approx("id", 0.5, 1000)).first()[0]
    if middle is not None:
        revisions.add_loads(spark, train.filter(F.col("id") <= middle), target)
    return revisions.add_loads(spark, train.filter(F.col("id") > (middle or 0)), target)
