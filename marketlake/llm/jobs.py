"""Ready-to-run jobs: each applies one operator, with its production settings, to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (collocations, importance_sampling, language_id, license_scan, line_quality, merkle_manifest, neighbour_graph, piece_scan, shard_table, shingle_join,
                            source_mix, sparse_suffixes, url_rules)
from marketlake.session import job_folder, remove_at_exit
from marketlake.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return line_quality.judge(read_table(spark, data_dir, "documents")).drop("furniture", "content")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of the documents that share 85% of their four-word shingles."""
    return shingle_join.similar_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    return source_mix.mix(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document to its shard and returns which one that is; documents without an id are spread by source and text."""
    placed = shard_table.placed(read_table(spark, data_dir, "documents"), "doc_id", shard_table.shard_names(), spread=("source", "text"))
    folder = job_folder(spark, "document_shards")
    written = shard_table.write_shards(placed, folder)
    remove_at_exit(spark, folder)
    return written.select("doc_id", "shard")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that occurs in more than one place of the documents."""
    return sparse_suffixes.repeated_passages(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document and the text they decode to."""
    return piece_scan.decoded(piece_scan.encoded(read_table(spark, data_dir, "documents")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    return neighbour_graph.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to good text, and whether it is in the sample drawn by it."""
    return importance_sampling.resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.judge(read_table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices found in the documents."""
    return license_scan.licenses(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, as learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.learned(docs.filter(~language_id.held_out(docs.doc_id)), language_id.vocabulary_path())
    return language_id.predicted(docs, model).select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digest of every document, its proof against the root of all, and whether a damaged copy passes."""
    return merkle_manifest.document_manifest(read_table(spark, data_dir, "documents"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
