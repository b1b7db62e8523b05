"""One job for each operator: takes a session and the folder of tables, returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockmart.llm import (
    decontaminate,
    language,
    license_scan,
    line_dedup,
    packing,
    records,
    repeated_passages,
    sharding,
    simhash,
    toxicity,
    vectors,
)
from dockmart.session import fresh_dir


def _remainder(folds: int) -> Column:
    """A document's fold by the checksum of its id, so that held-out documents are known by id alone."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the text that is left when repeated lines are removed."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document on a bounded-load ring of 16 shards."""
    placed = sharding.assign_shards(_table(spark, tables, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in a packed sequence."""
    return packing.pack(_table(spark, tables, "documents"))


def token_records(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written as binary token records and read back."""
    files = records.write_records(_table(spark, tables, "documents"), fresh_dir(spark, "token-records"))
    return records.read_summary(files)


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, tables, "documents"), shingle_words=4, max_bits=4)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.contaminated(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's links and group of near-duplicates."""
    return vectors.near_duplicate_vectors(_table(spark, tables, "embeddings"), cosine=0.9)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's chance of being toxic; a fifth of the documents is held out from learning."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    fitted = toxicity.fit_toxicity(docs, _table(spark, tables, "labels").where(~held_out))
    return fitted.score(docs, "score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses found in every document."""
    return license_scan.scan_licenses(_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    docs = _table(spark, tables, "documents")
    held_out = _remainder(4) == 2
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document when runs of 35 words that occur more than once are removed."""
    kept = repeated_passages.drop_repeated_passages(_table(spark, tables, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
