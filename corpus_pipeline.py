"""Prepare a corpus for training: filter, deduplicate, mix and encode documents.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before
kept.  :func:`run` writes every stage's result as Parquet before the next
reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_panel.llm.byte_bpe import encode_documents
from retail_panel.llm.jaccard_join import one_of_each
from retail_panel.llm.line_spread import drop_widespread_lines
from retail_panel.llm.lines import text_without_lines
from retail_panel.llm.mixing import mix_sources, mixed_rows
from retail_panel.llm.quality import quality_rules
from retail_panel.plans.output import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rejected documents, and from the others the lines that their host repeats everywhere."""
    kept = quality_rules(docs).where("kept")
    kept = kept.withColumn("text", text_without_lines(kept))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many sites carry."""
    return drop_widespread_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources have their target weights; some come more than once."""
    return mixed_rows(mix_sources(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", dedup_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
