"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of new documents is reduced to one row per
digest, an anti-join against the index finds the digests never seen, and these are appended. As the table is
bucketed, the stored side of the join is read in place and never shuffled, however large it has grown.

Texts are equal when they are the same after lower-casing A-Z. Of equal texts in a batch the row with the largest
id stays, unless an earlier batch already stored the text: then that earlier document stays and all rows of the
batch go. Running a batch again gives the same answer.

Defined cases: NULL text equals empty text. Of rows repeated with the same id and text exactly one stays. A row
with a NULL id stays only if none of its equals has an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.session import pin

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does just that on pure ASCII text and is much faster there."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(normalised(text), 256))


def open_index(spark: SparkSession, table: str, path: str, buckets: int) -> None:
    """Register the digest index stored at ``path`` as ``table``; an empty folder starts an empty index."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")


def deduplicate(docs: DataFrame, table: str, buckets: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Look up a batch in the index, append what is new, and return a decision for each row.

    Columns: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` (equal rows in this batch), ``kept`` and
    ``repeats`` (rows of the batch that share text and id with the one that stays).
    """
    spark = docs.sparkSession
    rows = pin(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), digest(F.col(text_col)).alias("digest"),
                           F.monotonically_increasing_id().alias("row_no")))
    ids = rows.groupBy("digest", "doc_id").agg(F.max("row_no").alias("row_no"), F.count(F.lit(1)).alias("repeats"))
    groups = pin(ids.groupBy("digest").agg(F.max(F.struct("doc_id", "row_no", "repeats")).alias("last"),
                                           F.sum("repeats").alias("group_size")))
    new = groups.join(spark.table(table).hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("last.doc_id").alias("keep_id")).repartition(buckets, "digest").write.insertInto(table)
    spark.catalog.refreshTable(table)
    stays = F.col("last.doc_id").eqNullSafe(F.col("keep_id"))
    # The index is read in place, so its partitions cannot be split for a large group; those of this copy can.
    known = pin(groups.join(spark.table(table).hint("merge"), "digest").select(
        "digest", "keep_id", "group_size", F.when(stays, F.col("last.row_no")).alias("keep_row"),
        F.when(stays, F.col("last.repeats")).alias("repeats")))
    return rows.join(known, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.coalesce(F.col("row_no") == F.col("keep_row"), F.lit(False)).alias("kept"),
        "repeats")


def keep_rows(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (``doc_id``, ``digest``, ``repeats``, ``kept``) keeps, one per digest.

    Whole rows are grouped only where ``docs`` repeats a kept row.
    """
    kept = pin(decisions.where("kept").select(F.col("doc_id").alias("_keep_id"), F.col("digest").alias("_keep_digest"),
                                              "repeats"))

    def named(wanted: DataFrame) -> DataFrame:
        wanted = wanted.drop("repeats")
        return docs.withColumn("_digest", digest(F.col(text_col))).join(
            wanted, (F.col("_digest") == F.col("_keep_digest")) & F.col(id_col).eqNullSafe(F.col("_keep_id")), "left_semi")

    repeated = kept.where("repeats > 1")
    if repeated.isEmpty():
        return named(kept).select(docs.columns)
    return named(kept.where("repeats = 1")).unionByName(named(repeated).dropDuplicates(["_digest"])).select(docs.columns)
