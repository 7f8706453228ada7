"""Corpus jobs of ``(spark, data_dir)``: each reads a whole table and runs one operator on it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_panel.llm.ball_tree import top_by_inner_product
from retail_panel.llm.byte_bpe import round_trip_digests
from retail_panel.llm.centroids import cluster_vectors
from retail_panel.llm.jaccard_join import near_duplicates
from retail_panel.llm.line_spread import drop_widespread_lines
from retail_panel.llm.merkle import folded, merkle_proofs, proof_text, row_digest
from retail_panel.llm.mixing import mix_sources
from retail_panel.llm.quality import quality_rules
from retail_panel.llm.repeats import remove_repeats
from retail_panel.llm.token_counts import count_tokens
from retail_panel.llm.toxicity import score_toxicity
from retail_panel.llm.url_rules import judge_urls
from retail_panel.session import ship_package


#: Hosts and paths whose pages are blocked or allowed.
URL_RULES = """VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return quality_rules(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def lines_across_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sites carry."""
    return drop_widespread_lines(read(spark, data_dir, "documents")).select("doc_id", "text", "n_removed_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 : 2 : 1."""
    return mix_sources(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 32k sentencepiece vocabulary."""
    return count_tokens(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    return round_trip_digests(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector."""
    return top_by_inner_product(read(spark, data_dir, "embeddings"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(read(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur elsewhere.

    ``text`` is the remaining text; where a cut split a character, U+FFFD stands for its rest.
    """
    left = remove_repeats(read(spark, data_dir, "documents"))
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides about every page's URL, and whether the page is allowed."""
    return judge_urls(read(spark, data_dir, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}")).select(
        "page_id", "host", "path", "rule", "verdict")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest and a proof for every document, and how the proof takes a changed text.

    Of the documents whose id's CRC-32 is divisible by five, the check gets the
    text in lower case (A-Z only); their proofs must fail if that changed anything.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = read(spark, data_dir, "documents").select(
        "doc_id", "source", row_digest([F.col(name) for name in columns]).alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
               row_digest([*map(F.col, columns[:-1]), lower])).alias("changed_leaf"))
    return (merkle_proofs(leaves, "source", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("path")), 256).alias("proof_sha256"),
                    folded(F.coalesce("changed_leaf", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, its distance to the centroid, and the clusters' inertia."""
    vectors, clusters = cluster_vectors(read(spark, data_dir, "embeddings"))
    clusters = clusters.select("cluster", *[F.col(name).cast("long").alias(name) for name in ("cluster_inertia", "inertia")],
                               F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
