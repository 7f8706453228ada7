"""Block and allow rules for the hosts and paths of URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_panel.functions.sizing import bounded_broadcast

#: Hex digits of a digest that the join compares before the whole digest is looked at.
SHORT = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL; both are empty without ``://``."""
    start = F.locate("://", url)
    rest = F.coalesce(F.when(start > 0, F.substr(url, start + 3)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _folder(path: Column, depth: Column) -> Column:
    """The path up to and including its slash number ``depth``."""
    return F.when(depth == 0, F.lit("")).otherwise(
        F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains where the URL's path starts with
    the rule's.  The longest rule wins, then the one with the longer host, then
    ``block``.  Where none fits, ``rule`` is null and ``verdict`` is
    ``default``; so it is for null URLs and those without a host.  Rules with a
    null part fit nothing.  Repeated rows and rules change nothing, and an
    empty table gives an empty one.

    Every URL is written as the host suffixes and folders that a rule could
    name.  These meet the rules on the first digits of their digests; whole
    digests and paths then decide.  Only expressions as long as some rule's are
    made, so a host of many labels or a deep path costs no more than others.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        (_count(F.col("host"), ".") + 1).alias("labels"), _count(F.col("path"), "/").alias("depth"))
    rules = rules.withColumn("rule_digest", F.sha2(F.concat("rule_host", _folder(F.col("rule_path"), F.col("depth"))), 256))
    # One pair for each number of labels and slashes that occurs, however many rules there are.
    shapes = [F.struct(F.lit(row.labels).alias("labels"), F.lit(row.depth).alias("depth"))
              for row in rules.select("labels", "depth").distinct().collect()]
    host, path = host_and_path(F.col(url))
    pages = pages.drop("rule", "verdict", "judged_url").withColumns({"host": host, "path": path})
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    urls = pages.select(F.col(url).alias("judged_url"), "host", "path").where("host != ''")
    fitting = F.filter(F.array(*shapes), lambda shape: (shape.labels <= _count(F.col("host"), ".") + 1)
                       & (shape.depth <= _count(F.col("path"), "/")))
    expressions = F.transform(fitting, lambda shape: F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -shape.labels), _folder(F.col("path"), shape.depth)))
    asked = (urls.withColumn("expression", F.explode(expressions)).withColumn("digest", F.sha2("expression", 256))
             .withColumn("short", F.left("digest", F.lit(SHORT))))
    matched = (asked.join(bounded_broadcast(rules.withColumn("short", F.left("rule_digest", F.lit(SHORT)))), "short")
               .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = (matched.groupBy("judged_url")
            .agg(F.max(F.struct(F.length(rule).alias("length"), F.length("rule_host").alias("host_length"),
                                (F.col("rule_verdict") == "block").alias("blocks"), rule.alias("rule"), "rule_verdict")).alias("best"))
            .select("judged_url", "best.rule", F.col("best.rule_verdict").alias("verdict")))
    return (pages.join(best, F.col(url) == F.col("judged_url"), "left").drop("judged_url")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
