"""Prepares a document table for language-model training, stage by stage.

Texts of low quality are dropped, of near-duplicates one stays, texts with
benchmark passages are dropped, personal data is masked, and the rest is
encoded as tokens. Every stage is written as Parquet before the next one starts,
so a failure costs one stage, and each works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm import byte_bpe, compression_quality, decontaminate, minhash_dedup, personal_data
from sheetlake.session import materialize, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a quality score of at least a half; the classifier learns from the labelled ones."""
    model = compression_quality.fit(docs, read_table(spark, data_dir, "labels"))
    return compression_quality.score(docs, model, into="__score").where("__score >= 0.5").drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id. Texts without words all stay."""
    groups = materialize(minhash_dedup.near_duplicates(docs), "groups")
    rows = groups.where("n_shingles > 0").groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    last = F.col("doc_id").isNull()
    first = rows.groupBy("component").agg(F.min_by(F.struct("doc_id", "text_key", "copies"), F.struct(last, "doc_id", "text_key")).alias("first"))
    empty = groups.where("n_shingles = 0").select("doc_id", "text_key", F.lit(1).cast("long").alias("copies")).distinct()
    keep = materialize(first.select("first.*").unionByName(empty), "kept").withColumnsRenamed({"doc_id": "__id", "text_key": "__key", "copies": "__copies"})
    same_row = docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__key"))
    single = docs.join(keep.where("__copies = 1"), same_row, "left_semi")
    repeated = keep.where("__copies > 1")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, same_row, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = decontaminate.find_overlap(docs, read_table(spark, data_dir, "benchmark"), into="__overlap")
    return found.where(~decontaminate.is_contaminated(F.col("__overlap"))).drop("__overlap")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document instead of its text, and whether they decode to the same text."""
    rank_file = byte_bpe.read_ranks()
    both = byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file)
    lossless = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return both.select("doc_id", "lang", "source", "tokens", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), lossless.alias("lossless"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_overlap", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of all documents that the stages keep."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
