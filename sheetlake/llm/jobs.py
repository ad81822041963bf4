"""The corpus jobs: each applies one operator to a whole table and returns a digest per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm import (
    byte_bpe,
    collocations,
    compression_quality,
    decontaminate,
    embedding_dedup,
    license_scan,
    minhash_dedup,
    personal_data,
    secret_scan,
    sharding,
    source_divergence,
    spans,
    suffix_dedup,
    warc,
)
from sheetlake.session import fresh_folder, read_table


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences announced in each document, with the identifiers of the sentences seen."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return license_scan.find_licences(docs).select("doc_id", "licences", "licence_sentences")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts per kind and the places of all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).select("doc_id", "personal")
    base = F.filter("personal", lambda s: s["kind"].isin(*personal_data.BASE))
    counts = [spans.count(F.col("personal"), kind).alias(f"n_{kind}") for kind in personal_data.BASE]
    return found.select("doc_id", *counts, F.sha2(spans.listed(base), 256).alias("base_sha256"), spans.listed(F.col("personal")).alias("spans"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts per kind and the places of all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE))
    counts = [spans.count(F.col("secrets"), kind).alias(f"n_{kind}") for kind in secret_scan.BASE]
    return found.select("doc_id", *counts, F.sha2(spans.listed(base), 256).alias("base_sha256"), spans.listed(F.col("secrets")).alias("spans"))


def token_round_trip(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token count and digests of each document's token ids and of the bytes they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rank_file = byte_bpe.read_ranks(ranks)
    both = byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file)
    return both.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a third of the documents gives no labels and serves to test the scores."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = compression_quality.score(docs, compression_quality.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_overlap(docs, read_table(spark, data_dir, "benchmark"))
    overlap = F.col("overlap")
    return found.select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        decontaminate.n_hit(overlap).alias("n_hit"),
        F.size(overlap["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(overlap["items"], ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(overlap).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by pairs of adjacent words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = minhash_dedup.near_duplicates(docs, shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as web archives, reads those back and lists each page's record."""
    folder = fresh_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    found = warc.read_archives(spark, folder).where("problem is null")
    number = lambda c: F.nullif(F.replace(F.col(c), F.lit(warc.ID), F.lit("")), F.lit("")).cast("long")
    digest = F.when(F.col("type") == "revisit", F.col("digest")).otherwise(F.sha1("payload"))
    return found.select(number("id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of each embedding."""
    found = embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what stays."""
    found = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words differ from those of each other source of its language, and the words it uses most of all."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of each language whose words hold together."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard of each document and its place there; shards have equal numbers of documents."""
    text = F.coalesce("text", F.lit(""))
    measures = {"size": (F.octet_length(text) + 1).cast("long"), "text_crc32": F.crc32(text)}  # taken first, so that no text is shuffled
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents").withColumns(measures), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
