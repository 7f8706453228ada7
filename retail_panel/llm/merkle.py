"""Merkle tree over the rows of a dataset, with a proof for every row.

Each source has a tree of its own, whose roots are the leaves of one more tree.
Trees have sixteen children to a node.  A row's place in its source, written in
base 16, names its path: grouping the last digit away joins sixteen rows into
their parent, grouping the next one away joins sixteen parents, and so on.  After
three digits a block of 4,096 rows is one nested row.  Blocks are the leaves of
the next turn, so no row grows with the dataset.  The way back explodes the
blocks, and every node hands its siblings down to its children.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_panel.functions.sizing import broadcast_when, has_at_most
from retail_panel.plans.output import materialize

ARITY_BITS, DIGITS = 4, 3
ARITY, BLOCK = 1 << ARITY_BITS, 1 << ARITY_BITS * DIGITS
#: Most blocks whose proofs (some kilobytes each) are broadcast to them.
BROADCAST_BLOCKS = 5_000


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, and a null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_text(path: Column) -> Column:
    """All siblings of a proof, from the leaf to the root and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give; it differs from the tree's if the leaf does."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step.left, digest, step.right), 256))


def _ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``n`` and ``rank`` (from 0) within each ``tree``, without a task that sorts a whole tree."""
    keys = ["tree", *order]
    sliced = materialize(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumns({"slice": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "merkle_order")
    counts = sliced.groupBy("tree", "slice").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = F.sum("rows").over(Window.partitionBy("tree").orderBy("slice")) - F.col("rows")
    starts = counts.select("tree", "slice", (before - F.col("first")).alias("start"),
                           F.sum("rows").over(Window.partitionBy("tree")).alias("n"))
    starts = broadcast_when(starts, has_at_most(counts, 1_000_000))
    return sliced.join(starts, ["tree", "slice"]).withColumn("rank", F.col("at") + F.col("start"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest each run of 4,096 nodes (``tree, n, rank, digest, item``) into one row with their common digest.

    A tree with a single node left keeps that node's digest.
    """
    digit = lambda i: F.shiftright("rank", ARITY_BITS * i).bitwiseAND(F.lit(ARITY - 1)).cast("int").alias(f"digit{i}")
    keys = ["tree", "n", "block", *[f"digit{i}" for i in reversed(range(DIGITS))]]
    nodes = nodes.select("tree", "n", F.shiftright("rank", ARITY_BITS * DIGITS).alias("block"), *map(digit, range(DIGITS)), "digest", "item")
    nodes = nodes.repartition("tree", "block")
    for i in range(DIGITS):
        last = keys.pop()
        nodes = nodes.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(last, "digest", "item"))).alias("item"))
        nodes = nodes.withColumn("digest", F.when(F.col("n") > ARITY ** i, F.sha2(F.array_join("item.digest", ""), 256))
                                 .otherwise(F.col("item.digest")[0]))
    return nodes


def _unfolded(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of the blocks again, each with its ``path``; ``above`` has the paths of the blocks."""
    above = broadcast_when(above.select("tree", F.col("rank").alias("block"), "path", "subroot", "root"),
                           has_at_most(blocks.select("block"), BROADCAST_BLOCKS))
    nodes = blocks.select("tree", "n", "block", "item").join(above, ["tree", "block"]).withColumnRenamed("block", "rank")
    for i in reversed(range(DIGITS)):
        nodes = nodes.select("tree", "n", "rank", "path", "subroot", "root", F.col("item.digest").alias("run"), F.posexplode("item").alias("at", "node"))
        step = F.struct(F.array_join(F.slice("run", F.lit(1), F.col("at")), "").alias("left"),
                        F.array_join(F.slice("run", F.col("at") + 2, F.lit(ARITY)), "").alias("right"))
        nodes = nodes.select("tree", "n", (F.col("rank") * ARITY + F.col("at")).alias("rank"), "subroot", "root", "node.digest", "node.item",
                             F.when(F.col("n") > ARITY ** i, F.concat(F.array(step), "path")).otherwise(F.col("path")).alias("path"))
    return nodes


def _proved(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Give every node its path; ``finish`` gives the roots of the trees theirs."""
    blocks = materialize(_blocks(nodes), "merkle_blocks")
    tops = blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("rank"), "digest", F.lit(0).alias("item"))
    above = finish(tops) if tops.where("n > 1").isEmpty() else _proved(tops, finish)
    return _unfolded(blocks, above)


def merkle_proofs(leaves: DataFrame, source: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row of ``leaves``.

    The column ``leaf`` holds the rows' digests.  Leaves of a source are ordered
    by ``order`` (null first), then by digest, so repeated rows change nothing
    but the number of leaves.  Every sixteen consecutive ones, and the last run
    however short, become the SHA-256 of their joined digests, until one is left:
    the source's ``subroot``.  Subroots, ordered by source (null first), likewise
    give ``root``.  ``path`` lists the joined digests ``left`` and ``right`` of the
    row's node in its run, from the leaf up; :func:`folded` turns it back into the
    root.  All other columns travel along, so keep them few; columns named like
    results are replaced.  An empty table gives an empty one.
    """
    leaves = leaves.drop("subroot", "root", "path")
    row = F.struct(*[F.col(name) for name in leaves.columns])
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # null before all others
    # Written first: sorting by range reads its input twice.
    nodes = materialize(leaves.select(tree.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), row.alias("item")), "merkle_leaves")

    def over_all(subroots: DataFrame) -> DataFrame:
        tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", "digest").alias("item"))
        end = lambda root: root.withColumns({"root": F.col("digest"), "subroot": F.col("digest"),
                                             "path": F.array().cast("array<struct<left:string,right:string>>")})
        return _proved(_ranked(tops, ["key"]), end).select(
            "item.tree", F.lit(0).cast("long").alias("rank"), "path", F.col("item.digest").alias("subroot"), "root")

    return _proved(_ranked(nodes, ["key", "digest"]), over_all).select("item.*", "subroot", "root", "path")
