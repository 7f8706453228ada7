"""Quality rules: counts within a document, and lines that a host repeats everywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_panel.llm.lines import WORD, count_words, let, line_table, mark_lines, text_of
from retail_panel.plans.output import materialize

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Words in a window when looking for repeated passages within a text.
WINDOW = 8


def _repeated_words(text: Column) -> Column:
    """Words covered by windows of :data:`WINDOW` words that occur twice or more in the text."""
    def hashes(words):
        starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def starts_of_repeats(ordered):
        same = lambda e, i: F.coalesce(F.get(ordered, i)["h"] == e["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["i"]))

    def covered(starts):
        steps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def count(windows):
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(let(ordered, starts_of_repeats), covered)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), repeats).otherwise(F.lit(0).cast("long"))

    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.when(
        F.size(words) > WINDOW, let(hashes(words), count)).otherwise(F.lit(0).cast("long")))


def base_counts(documents: DataFrame) -> DataFrame:
    """Add the counts that need one document only, and ``base_failed``."""
    text = text_of(documents)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return documents.withColumns({
        "n_words": count_words(text),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(text),
    }).withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))


def quality_rules(documents: DataFrame, host: str = "source", max_documents: int = 50,
                  least_left: float = 0.3) -> DataFrame:
    """Judge every document; returns its columns, the counts, ``removed_lines`` and ``kept``.

    A line is too frequent when more than ``max_documents`` documents of one
    host have it.  Documents with the same text count once, so plain copies do
    not make a text look like boilerplate.  Such a line is listed in
    ``removed_lines`` of every document but the first (smallest ``doc_id``)
    that has it.  A document is rejected when the counts fail, or when less
    than ``least_left`` of its words would remain.  Null or empty texts have no
    words and fail; repeated rows get the same verdict; a null host is a host
    of its own.
    """
    lines = materialize(line_table(documents, host), "quality_lines")
    by_text = lines.groupBy("site", "line_hash", "text_key").agg(F.min("line_doc_id").alias("first_id"))
    frequent = (by_text.groupBy("site", "line_hash").agg(F.count("*").alias("n"), F.min("first_id").alias("first_id"))
                .where(F.col("n") > max_documents).drop("n"))
    marked = (lines.join(frequent, ["site", "line_hash"])
              .where(~F.col("line_doc_id").eqNullSafe(F.col("first_id"))))
    judged = mark_lines(base_counts(documents), marked)
    removed = F.coalesce(F.aggregate("removed_lines", F.lit(0).cast("long"), lambda n, line: n + line["line_words"]), F.lit(0))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - removed >= least_left * F.col("n_words")))
