"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job of this library relies on: adaptive execution
#: (runtime coalescing, skew-join splitting, join re-planning), UTC session
#: time so dates never shift, and Arrow for the grouped pandas functions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "retail_panel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with :data:`DEFAULT_CONF` applied.

    ``master`` is left to ``spark-submit`` when it is ``None``, which is what a
    cluster deployment wants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder named in ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach.  Only when the setting
    is absent (a test session, say) is ``fallback`` installed in its place.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if fallback is None:
            raise ValueError("spark.checkpoint.dir is not set and no fallback was given")
        spark.conf.set("spark.checkpoint.dir", fallback)
        current = fallback
    spark.sparkContext.setCheckpointDir(current)
    return current


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local-mode Python workers.

    Grouped pandas functions are pickled by reference, so workers must be
    able to import ``retail_panel``.  On a cluster the package is shipped
    the usual way (``spark-submit --py-files`` or installed on the
    executors); in local mode a zip of it is added with ``addPyFile``, once
    per context.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="retail_panel-pyfiles-"), "retail_panel.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(key)
