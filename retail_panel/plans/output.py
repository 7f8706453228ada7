"""Where jobs write the tables they produce.

A produced table keeps every version that was written: each run adds a folder
of its own and then a marker that names it, so results read earlier stay
readable, and a run that stops half-way leaves the current version in force.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Session setting naming the folder for produced tables; when absent, a
#: ``tables`` folder under the shared checkpoint folder is used.
OUTPUT_CONF = "spark.retail_panel.output.dir"


def output_dir(spark: SparkSession) -> str:
    """Folder for produced tables, shared by every executor.

    Taken from ``spark.retail_panel.output.dir`` or else from
    ``spark.checkpoint.dir``.  Only a local-mode session with neither set
    (a test run) gets a fresh private folder, which is then installed as
    its checkpoint folder too.
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        ckpt = tempfile.mkdtemp(prefix="retail_panel-")
        spark.conf.set("spark.checkpoint.dir", ckpt)
        spark.sparkContext.setCheckpointDir(ckpt)
    out = f"{ckpt.rstrip('/')}/tables"
    spark.conf.set(OUTPUT_CONF, out)
    return out


def table_dir(spark: SparkSession, name: str) -> str:
    """Folder of produced table ``name``."""
    return f"{output_dir(spark)}/{name}"


def source_tag(data_dir: str) -> str:
    """Short name for a source folder, so that tables made from two sources stay apart."""
    from retail_panel import __version__
    return hashlib.sha1(f"{data_dir.rstrip('/')}|{__version__}".encode()).hexdigest()[:12]


def save_version(df: DataFrame, table: str, fmt: str = "parquet", **options) -> DataFrame:
    """Write ``df`` as the new current version of the table in folder ``table`` and read it back.

    Older versions stay until their owner removes them.
    """
    version = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).options(**options).save(f"{table}/{version}")
    spark = df.sparkSession
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{table}/_versions")
    return _read_version(spark, table, version, fmt, df.schema, options)


def _read_version(spark, table, version, fmt, schema, options) -> DataFrame:
    reader = spark.read.format(fmt).options(**options)
    return (reader.schema(schema) if schema else reader).load(f"{table}/{version}")


def current_version(spark: SparkSession, table: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """The version of a table that was completed last."""
    latest = spark.read.parquet(f"{table}/_versions").agg(F.max("version")).first()[0]
    return _read_version(spark, table, latest, fmt, schema, options)


def materialize(df, name: str = "intermediate"):
    """Write ``df`` as Parquet under the shared output folder and read it back.

    Used where one intermediate feeds several passes, so the upstream work
    runs once, later passes read columns instead of recomputing, and
    lineage stays short if an executor is lost.  Each call writes a fresh
    folder.
    """
    spark = df.sparkSession
    path = f"{output_dir(spark)}/_work/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def python_parallelism(spark: SparkSession) -> int:
    """Partitions for grouped pandas work: at least the configured shuffle
    partitions and the cluster's default parallelism."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)
