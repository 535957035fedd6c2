"""The text jobs: each takes ``(spark, data_dir)`` and returns one row per document, page or record it covers."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm import (
    curriculum, exact_duplicates, hard_negatives, licences, near_duplicates, packing, quality_rules, resampling, sampled_pieces,
    token_counts, warc, whitening, word_languages,
)
from starlens.llm.vector_algebra import finite
from starlens.session import pin, work_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, make these seekable, and read every record back by its offset.

    Of pages with equal content the one with the largest id holds it; the others refer to it.
    """
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select(
        "page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    revisits = pin(warc.find_revisits(pages, "page_id")).withColumnsRenamed({"page_id": "_id", "sha1": "_sha1"})
    name = lambda c: F.concat(F.lit("urn:page:"), c.cast("string"))
    records = pages.join(revisits, (F.col("page_id") == F.col("_id")) & (F.sha1("payload") == F.col("_sha1")), "left")
    records = records.select(name(F.col("page_id")).alias("record_id"), F.col("url").alias("uri"), "payload",
                             name(F.col("original")).alias("refers_to"))
    folder = work_dir(spark, "archives")
    archives = pin(warc.write_archives(records, f"{folder}/streams"))
    seekable = pin(warc.normalise_archives(archives, f"{folder}/records"))
    read = warc.read_records(warc.read_index(seekable), with_payload=False)
    page = lambda c: F.try_to_number(F.substring_index(c, ":", -1), F.lit("S9999999999999999999")).cast("bigint")
    return read.select(page("record_id").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"),
                       "record_type", page("refers_to").alias("refers_to"), F.col("uri").alias("url"))


def filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, on its own and by its host."""
    q = F.col("_quality")
    judged = quality_rules.judge_documents(_documents(spark, data_dir).select("doc_id", "text", "source"))
    return judged.select("doc_id", *[q[name].alias(name) for name in quality_rules.FEATURES],
                         q["base_failed"].alias("base_failed"), q["kept"].alias("kept"), q["bad_host_rate"].alias("bad_host_rate"))


def remove_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    table, buckets = new_digest_index(spark)
    found = exact_duplicates.deduplicate(_documents(spark, data_dir), table, buckets)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def new_digest_index(spark: SparkSession) -> tuple[str, int]:
    """An empty digest index in the shared folder, with as many buckets as shuffles have partitions."""
    table, buckets = f"digests_{uuid.uuid4().hex[:12]}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    exact_duplicates.open_index(spark, table, work_dir(spark, table), buckets)
    return table, buckets


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and when in training it is first due."""
    docs = _documents(spark, data_dir).select("doc_id", "source", "text")
    m = F.col("_mix")
    return curriculum.mix(docs).select("doc_id", m["size"].alias("size"), m["source_size"].alias("source_size"),
                                       m["target"].alias("target"), m["taken"].alias("taken"),
                                       F.try_element_at(m["positions"], F.lit(1)).alias("position")).orderBy("position", "doc_id")


def piece_model() -> str:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens and pre-tokens of every document."""
    counts = token_counts.token_counts(spark, "text", model_file or piece_model())
    return _documents(spark, data_dir).select("doc_id", counts.alias("n")).select("doc_id", "n.*")


def encode_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding it returns the same text."""
    model_file = model_file or piece_model()
    pieces = sampled_pieces.sampled_pieces(spark, "text", "doc_id", model_file)
    encoded = _documents(spark, data_dir).select("doc_id", "text", pieces.alias("pieces"))
    restored = sampled_pieces.decoded_text(spark, "pieces", model_file).eqNullSafe(F.col("text"))
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), restored.alias("restored"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, alone or with others."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir)).select("doc_id", "class_id", "class_size", "kept")


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return licences.scan_licences(_documents(spark, data_dir), licences.known_digests(spark))


def select_like_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw documents that resemble those labelled good, as many as the labels say are good."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0]
    return resampling.resample(_documents(spark, data_dir), labels.where("quality = 1"), 1.0 if share is None else share)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest are held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = _documents(spark, data_dir).withColumn("held_out", held_out)
    field = word_languages.fit(word_languages.training_sample(docs.where(~F.col("held_out")), "text", "lang"))
    found = docs.select("doc_id", "held_out", word_languages.languages_of("text", field).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def _whole_numbers(scale: int, shift: int = 0):
    """The components of ``embedding`` as whole numbers: scaled, rounded down and shifted."""
    return F.transform("embedding", lambda x: F.floor(x.cast("double") * scale) + F.lit(shift).cast("bigint"))


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")).where(finite("embedding"))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of other labels that score almost as high as the best rows of the anchor's own label.

    Every hundredth row is an anchor. As labels that follow from the vectors would leave no hard case, every seventh row
    counts under the next label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _embeddings(spark, data_dir).select("vec_id", label.alias("label"), _whole_numbers(256).alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("id") % 100 == 0)


@F.arrow_udf(T.LongType())
def _checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each array of ids, four bytes an id, lowest byte first."""
    ends = ids.offsets.to_numpy()
    data = ids.values.to_numpy().astype("<u4")
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The place of every document in training sequences of 1,024 tokens, with a checksum of its tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.tokenised_pieces(_documents(spark, data_dir), tokenizer_file)
    return packing.place_pieces(pieces.withColumn("ids", _checksum("ids")).withColumnRenamed("ids", "ids_crc32"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings vary most, each scaled to unit variance."""
    vectors = _embeddings(spark, data_dir).select("vec_id", _whole_numbers(1024, 100_000).alias("x"))
    fitted = whitening.fit_whitening(vectors, "x", 8)
    rows = pin(vectors.where(fitted.takes("x")).select("vec_id", fitted.deviation("x").alias("deviation"), fitted.whitened(spark, "x").alias("whitened")))
    error = whitening.identity_error(rows.select("whitened"), fitted)
    explained = F.array(*[F.lit(share) for share in fitted.explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("axis", "at")).select(
        "vec_id", (F.col("axis") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "at.whitened", "at.explained",
        F.lit(error).cast("double").alias("identity_error"))
