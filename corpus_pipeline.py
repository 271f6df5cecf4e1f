"""From raw documents to packed training sequences.

Each stage takes the documents that the one before left and returns documents again; the
last returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import line_quality, mixing, near_duplicates, packing, secret_scan
from quarry.llm.common import documents, staged


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop bad lines, and documents that fail the rules."""
    return line_quality.clean_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets."""
    return secret_scan.redact_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out sources to their target weights."""
    return mixing.mixed_corpus(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack into training sequences."""
    return packing.pack_table(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near dedup", near_dedup),
    ("secret scans", secret_scans),
    ("source mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next reads it."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
