"""Streaming jobs over sales lines arriving as files.

* Enrichment is a stream-static join; the Parquet file sink and the
  checkpoint make each line land exactly once across restarts.
* Totals are stateful aggregates with no watermark, since late lines for
  old days must still count.  In update mode each micro-batch emits the
  current totals of the keys it touched; ``foreachBatch`` writes them to
  that batch's own folder, replacing any earlier attempt of the same
  batch, so a replayed batch cannot count twice.  The totals table is the
  newest row per key over the batch folders.
* Validation splits lines into a valid stream, from which each batch writes
  the ids that no earlier batch has written to a folder of its own, and a
  quarantine stream with a file sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_panel.functions.sizing import bounded_broadcast
from retail_panel.operators import enrich
from retail_panel.operators.enrich import transactions_by_store_day
from retail_panel.sources.tables import TRAIN


def read_sales_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                      files_per_batch: int = 1000) -> DataFrame:
    """Sales lines as a stream of Parquet files in ``source_dir``, which may be a path pattern."""
    return (spark.readStream.schema(TRAIN)
            .option("pathGlobFilter", glob)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def enrich_stream(lines: DataFrame, stores: DataFrame, holidays: DataFrame, oil: DataFrame,
                  transactions: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append enriched lines to ``sink``; process what is available, then stop."""
    wide = enrich.wide_table(lines, stores, holidays, oil, transactions)
    _run(wide.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(sink))
    return lines.sparkSession.read.schema(wide.schema).parquet(sink)


def _epoch_writer(sink: str, finish: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, epoch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")
    return write


def latest_per_key(spark: SparkSession, sink: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Newest row per key across the epoch folders of ``sink``."""
    rows = spark.read.parquet(sink)
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("epoch")).alias("_r"))
            .select("_r.*"))


def store_day_totals_stream(lines: DataFrame, transactions: DataFrame, sink: str,
                            checkpoint: str) -> DataFrame:
    """Keep store-day sales and promotion totals current; late lines count."""
    totals = lines.groupBy("store_nbr", "date").agg(
        F.sum("sales").alias("_sales"), F.sum("onpromotion").alias("_promo"))
    tickets = bounded_broadcast(transactions_by_store_day(transactions))

    def finish(batch: DataFrame) -> DataFrame:
        return (batch.join(tickets, ["store_nbr", "date"], "left")
                .select("store_nbr", "date", F.col("_sales").cast("double").alias("sales_sum"),
                        F.col("_promo").cast("bigint").alias("onpromotion_sum"),
                        F.col("transactions").cast("bigint").alias("transactions_sum")))

    _run(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_epoch_writer(sink, finish)).trigger(availableNow=True).start())
    cols = ["store_nbr", "date", "sales_sum", "onpromotion_sum", "transactions_sum"]
    return latest_per_key(lines.sparkSession, sink, ["store_nbr", "date"], cols)


def city_sales_stream(lines: DataFrame, stores: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Keep daily sales per city current; lines of unlisted stores are left out."""
    totals = (lines.join(bounded_broadcast(stores.select("store_nbr", "city")), "store_nbr")
              .groupBy("city", "date").agg(F.sum("sales").cast("decimal(20,3)").alias("sales")))
    _run(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_epoch_writer(sink, lambda b: b)).trigger(availableNow=True).start())
    return latest_per_key(lines.sparkSession, sink, ["city", "date"], ["city", "date", "sales"])


def _new_lines_writer(sink: str):
    """Write each batch's lines whose id neither an earlier batch nor the batch itself has passed already."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        new = batch.dropDuplicates(["id"])
        if epoch_id > 0:
            # Ids grow over time, so their range spares most of the earlier files.
            low, high = batch.agg(F.min("id"), F.max("id")).first()
            passed = (batch.sparkSession.read.parquet(sink)
                      .filter((F.col("epoch") < epoch_id) & F.col("id").between(low, high)).select("id"))
            new = new.join(passed, "id", "left_anti").select(*batch.columns)
        new.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")
    return write


def validate_stream(lines: DataFrame, sink: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Pass each valid line once (by id); send lines with a null to quarantine.

    The table of passed lines itself says which ids were seen, so memory does
    not grow with it.
    """
    spark = lines.sparkSession
    complete = F.lit(True)
    for c in lines.columns:
        complete = complete & F.col(c).isNotNull()
    # Batches count from 0; the empty one before them makes the table readable when no file has come yet.
    (spark.range(0).select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in TRAIN])
     .write.mode("ignore").parquet(f"{sink}/epoch=-1"))
    q_valid = (lines.filter(complete).writeStream.option("checkpointLocation", f"{checkpoint}/valid")
               .foreachBatch(_new_lines_writer(sink)).trigger(availableNow=True).start())
    q_bad = (lines.filter(~complete).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
             .outputMode("append").trigger(availableNow=True).start(quarantine))
    _run(q_valid)
    _run(q_bad)
    return spark.read.schema(TRAIN).parquet(sink).select(*TRAIN.names)
