"""Words and lines of documents, as Spark expressions shared by the line filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(documents: DataFrame) -> Column:
    return F.coalesce(documents["text"], F.lit(""))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def line_table(documents: DataFrame, site: str) -> DataFrame:
    """One short row for every line that has a word.

    Lines are compared by a hash of their lower-case words, so white space and
    case make no difference.  ``text_key`` tells apart different texts that
    bear the same ``doc_id``; a null site is a site of its own.
    """
    text = text_of(documents)
    split = documents.select(
        F.col("doc_id").alias("line_doc_id"), F.xxhash64(text).alias("text_key"),
        F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("")).alias("site"),
        F.posexplode(F.split(text, "\n")).alias("position", "line"))
    return (split.withColumn("line_words", count_words(F.col("line"))).where("line_words > 0")
            .withColumn("line_hash", F.xxhash64(F.lower(F.regexp_replace(F.trim(F.regexp_replace("line", r"[\x09-\x0D]", " ")), " +", " "))))
            .drop("line"))


def mark_lines(documents: DataFrame, marked: DataFrame) -> DataFrame:
    """Add ``removed_lines`` (position and words of each marked line) to documents.

    ``marked`` has rows of :func:`line_table`.  Repeated rows of a document
    share their marks, and each line is listed once.
    """
    per_document = marked.groupBy("line_doc_id", "text_key").agg(
        F.collect_set(F.struct("position", "line_words")).alias("removed_lines"))
    left = documents.drop(*per_document.columns).withColumn("document_text_key", F.xxhash64(text_of(documents)))
    joined = left.join(per_document, F.col("doc_id").eqNullSafe(F.col("line_doc_id"))
                       & (F.col("document_text_key") == F.col("text_key")), "left")
    return joined.drop("line_doc_id", "text_key", "document_text_key")


def text_without_lines(documents: DataFrame) -> Column:
    """The text without the lines that ``removed_lines`` lists."""
    def rest(lines):
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines.position"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return F.when(F.col("removed_lines").isNull(), documents["text"]).otherwise(
        let(F.split(text_of(documents), "\n"), rest))
