"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecourse.functions.values import literal_struct_array
from duecourse.llm.fertility import assess_quality
from duecourse.llm.fuzzy_lines import dedup_lines
from duecourse.llm.licenses import scan_licenses
from duecourse.llm.mixing import MixConfig, round_robin_weights, plan_mix
from duecourse.llm.near_duplicates import MinHashConfig, find_near_duplicates
from duecourse.llm.packing import tokenize_and_chunk, pack_pieces
from duecourse.llm.sharding import HashRing, assign_shards
from duecourse.llm.syncmers import fingerprint_texts, find_repeated_passages
from duecourse.llm.url_rules import apply_url_rules
from duecourse.llm.vocabularies import VocabularyFile
from duecourse.llm.warc import read_warc, write_warc
from duecourse.storage.folder import Folder
from duecourse.storage.scratch import new_scratch_folder

TRAINING_VOCABULARY = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_MIX = MixConfig(volume=1.5, max_epochs=2)
DOCUMENT_RING = HashRing(shards=40)

# Storage overhead per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16

# The crawl's URL rules, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Notice phrases whose word positions are included in the licence report.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet((Folder(spark, data_dir) / "documents.parquet").pattern)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet((Folder(spark, data_dir) / "pages.parquet").pattern)


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages that documents share with earlier ones, using syncmer fingerprints."""
    return find_repeated_passages(fingerprint_texts(read_documents(spark, data_dir)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their word bigrams, and flag the one to keep."""
    return find_near_duplicates(read_documents(spark, data_dir), MinHashConfig(words=2))


def page_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to compressed WARC files, and return the records read back from them."""
    folder = (
        Folder(spark, output) if output else new_scratch_folder(spark, "page_archive")
    )
    write_warc(read_pages(spark, data_dir), folder)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    return read_warc(folder).select(*columns)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules = literal_struct_array(
        dict.fromkeys(("host", "path", "verdict"), "string"), URL_RULES
    )
    urls = read_pages(spark, data_dir).select("page_id", "url")
    return apply_url_rules(urls, spark.range(1).select(F.inline(rules))).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier lines removed."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word and token metrics per document, and flag whether it is suitable for training."""
    assessed_docs = assess_quality(read_documents(spark, data_dir))
    metric_names = ("chars_per_token", "fallback_share", "entropy")
    return assessed_docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "script",
        *(F.col("fertility")[0][name].alias(name) for name in metric_names),
        F.array_join("reasons", ",").alias("reasons"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents and pack their chunks into sequences of 2048 tokens."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), VocabularyFile.read(TRAINING_VOCABULARY)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licences, and score how much they restrict reuse."""

    def join_sorted_distinct(labels: Column | str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    return (
        scan_licenses(read_documents(spark, data_dir))
        .withColumn("base", base_findings)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            join_sorted_distinct("base.label").alias("base_labels"),
            join_sorted_distinct("labels").alias("labels"),
            F.col("burden").alias("score"),
            join_sorted_distinct("obligations").alias("obligations"),
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards whose row counts differ by at most one."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = assign_shards(doc_metadata, DOCUMENT_RING)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight, and report the number of words sampled from each document."""
    plan = plan_mix(
        read_documents(spark, data_dir),
        round_robin_weights(SOURCE_WEIGHTS),
        TRAINING_MIX,
    )
    return plan.selectExpr(
        "key.id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * size(draws) AS taken",
        "array_join(CAST(draws.shard AS array<string>), ',') AS shards",
    )
