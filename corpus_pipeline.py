"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last preserve the input columns. Handling of nulls, duplicate rows and similar edge cases follows
the underlying operator. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecourse.llm.fertility import assess_quality
from duecourse.llm.frames import working_space
from duecourse.llm.fuzzy_lines import dedup_lines
from duecourse.llm.jobs import (
    SOURCE_WEIGHTS,
    TRAINING_MIX,
    TRAINING_VOCABULARY,
    read_documents,
)
from duecourse.llm.mixing import round_robin_weights, mix_sources
from duecourse.llm.near_duplicates import drop_near_duplicates
from duecourse.llm.packing import tokenize_and_chunk, pack_pieces
from duecourse.llm.vocabularies import VocabularyFile
from duecourse.storage.runs import open_run


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with no text."""
    return _unpack_columns(assess_quality(_pack_columns(docs, "lang")).filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars``, and drop documents left blank as a result."""
    deduped_df = dedup_lines(_pack_columns(docs, "doc_id"))
    filtered_df = deduped_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return _unpack_columns(filtered_df).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, then shuffle documents by shard."""
    weights = round_robin_weights(SOURCE_WEIGHTS)
    return _unpack_columns(
        mix_sources(_pack_columns(docs, "doc_id", "source"), weights, TRAINING_MIX)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its 16-bit token ids and position in a sequence."""
    return pack_pieces(
        tokenize_and_chunk(docs, VocabularyFile.read(TRAINING_VOCABULARY), id_bytes=2)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under its stage name.

    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    docs = read_documents(spark, sf_dir)
    run_dir = open_run(output, "corpus_pipeline", [docs])
    for name, stage in STAGES:
        if not (run_dir / name).exists():
            with working_space(spark):
                (run_dir / name).publish(stage(spark, docs, sf_dir))
        docs = (run_dir / name).read()
    return docs


def _pack_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs and nest all columns in a struct to avoid output name clashes."""
    return docs.select(
        "text", *input_cols, F.struct("*").withField("text", F.lit("")).alias("rest")
    )


def _unpack_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("rest").withField("text", F.col("text")).alias("row")
    ).select("row.*")
