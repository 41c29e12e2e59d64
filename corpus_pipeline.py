"""From raw documents to token ids: the stages that prepare a training corpus, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import line_quality, piece_scan, shingle_join, source_mix, sparse_suffixes
from marketlake.session import stored
from marketlake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules, without the lines that recur all over their source."""
    return line_quality.clean(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return shingle_join.without_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with each passage of 50 words or more in one place only."""
    return sparse_suffixes.without_repeats(docs)


def source_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of each source up to its share of the corpus, some of them repeated."""
    return source_mix.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return piece_scan.encoded(docs)


STAGES = [("quality_rules", quality_rules), ("near_copies", near_copies), ("repeated_passages", repeated_passages),
          ("source_weights", source_weights), ("token_ids", token_ids)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; what each but the last returns is stored for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
