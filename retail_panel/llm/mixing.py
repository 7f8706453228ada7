"""Mix sources of documents to target weights, exactly to the word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.llm.lines import WORD, count_words, text_of
from retail_panel.plans.output import materialize

#: Leading bits of a key that name its range; each source's keys fall into this many ranges.
RANGE_BITS = 16


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words, dealt out by weight.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Weights go
    to the sources in code point order, null last, and repeat.  A source gives
    at most ``max_epochs`` times its size; what it cannot give is dealt out
    again.  Ordered by that limit per unit of weight, the limited sources come
    first, so running sums show where the common level lies.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limited = (sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
               .withColumn("most", max_epochs * F.col("source_size"))
               .withColumn("level", F.col("most") / F.col("weight")))
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = limited.withColumn("common", rest / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    common = F.max(F.when(F.col("level") > F.col("common"), F.col("common"))).over(everything)
    return levels.withColumn("target", F.least("most", F.coalesce(F.col("weight") * common, F.col("most")))).select(
        "source", "source_size", "target")


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0,
                max_epochs: float = 3) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (in words) to every document.

    Documents of a source are ordered by a hash-random key.  The source's whole
    text is taken as often as the target allows, and then documents in key
    order up to the exact remainder; the document at the cut is taken in part.
    The cut is found from sums over ranges of keys, then within one range, so
    no task sorts a whole source.  Rows with equal keys (repeated rows) share
    what falls to their key.  Null and empty texts have size 0 and give nothing.
    The same input always gives the same mix.
    """
    documents = documents.withColumns({
        "size": count_words(text_of(documents)),
        "mix_key": F.xxhash64(F.lit("mix"), F.col("doc_id"), F.col("text"))})
    keyed = materialize(documents.select(
        "source", "size", "mix_key", F.shiftrightunsigned("mix_key", 64 - RANGE_BITS).alias("key_range"),
        ), "mix_keys").withColumn("mix_key", F.col("mix_key").bitwiseXOR(F.lit(-2**63)))  # unsigned order
    ranges = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(source_targets(sizes, weights, share, max_epochs).withColumn("epochs", whole)
                       .withColumn("rest", (F.round("target") - F.col("epochs") * F.col("source_size")).cast("long")), "mix_plan")

    def first_beyond(sums: DataFrame, key: str) -> DataFrame:
        """The row of each source in which the running sum passes ``rest``, which becomes what is left there."""
        start = F.sum("words").over(Window.partitionBy("source").orderBy(key)) - F.col("words")
        return (sums.withColumn("start", start).where("start <= rest AND rest < start + words")
                .withColumn("rest", F.col("rest") - F.col("start")).drop("start"))

    rests = plan.select(F.col("source").alias("plan_source"), "rest")
    in_range = first_beyond(ranges.join(rests, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source"), "key_range")
    in_range = in_range.select(F.col("source").alias("range_source"), F.col("key_range").alias("cut_range"), "rest")
    inside = keyed.join(in_range, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("key_range") == F.col("cut_range")))
    cuts = first_beyond(inside.groupBy("source", "mix_key").agg(F.sum("size").alias("words"), F.first("rest").alias("rest")), "mix_key")
    cuts = cuts.select(F.col("source").alias("cut_source"), F.col("mix_key").alias("cut_key"), F.col("rest").alias("cut_rest"), F.col("words").alias("cut_words"))
    table = materialize(plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")
                        .select(F.col("source").alias("cut_source"), "source_size", "target", "epochs", "cut_key", "cut_rest", "cut_words"), "mix_cuts")
    key = F.col("mix_key").bitwiseXOR(F.lit(-2**63))
    part = (F.when(key < F.col("cut_key"), F.col("size"))
            .when(key == F.col("cut_key"), F.expr("size * cut_rest div cut_words")).otherwise(0))
    documents = documents.drop(*table.columns)
    return (documents.join(table, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .withColumn("taken", (F.col("epochs") * F.col("size") + part).cast("long"))
            .drop("mix_key", "cut_source", "epochs", "cut_key", "cut_rest", "cut_words"))


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """Write out a mix: each document as often as it was taken, with the last copy cut to its words."""
    times = F.expr("CASE WHEN taken > 0 THEN sequence(1, cast(ceil(taken / size) AS int)) ELSE array() END")
    rows = mixed.withColumn("mix_copy", F.explode(times))
    words = (F.col("taken") - (F.col("mix_copy") - 1) * F.col("size")).cast("int")
    start = F.concat_ws(" ", F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), words))
    rows = rows.withColumn("text", F.when(words >= F.col("size"), F.col("text")).otherwise(start))
    return rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in mixed.columns else rows
