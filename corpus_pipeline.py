"""Turn raw documents into tokenised training text, stage by stage.

Each stage takes the documents that the one before kept, and its result is written before the next one reads it. All
stages but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starlens.llm import curriculum, exact_duplicates, near_duplicates, quality_rules
from starlens.llm.queries import new_digest_index, piece_model
from starlens.llm.sampled_pieces import sampled_pieces
from starlens.session import pin


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop very short and repetitive documents, and those of hosts that mostly hold such. Documents without text are too short."""
    return quality_rules.judge_documents(docs).where("_quality.kept").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest id. Of rows repeated with their id one stays."""
    table, buckets = new_digest_index(spark)
    return exact_duplicates.keep_rows(docs, exact_duplicates.deduplicate(docs, table, buckets))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the largest id. Texts without a word are one group."""
    return exact_duplicates.keep_rows(docs, near_duplicates.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as the target of their source asks, in training order. Documents without a word are not taken."""
    return curriculum.training_order(curriculum.mix(docs))


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the pieces of one sampled segmentation of each text. Rows with the same id and text get the same pieces."""
    return docs.withColumn("pieces", sampled_pieces(spark, docs["text"], docs["doc_id"], piece_model()))


STAGES = [
    ("drop_poor_documents", drop_poor_documents),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_text", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = pin(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
