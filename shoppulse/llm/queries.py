"""Each operator applied to its whole input table: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import table_path
from .divergence import source_divergence
from .html_text import main_text_column
from .language import language_column, learn_languages
from .mixture import mix_sources
from .pieces import PieceTransducer, encoded_column, read_transducer
from .quality import judge_documents
from .secret_scan import find_secrets
from .shards import byte_shards
from .simhash import near_duplicate_groups
from .toxicity import learn_toxicity, toxicity_column
from .vectors import near_duplicate_vectors
from .workers import share_package

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
# Tokens that a training sequence takes.
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(table_path(base_dir, name))


def _fold(folds: int) -> Column:
    """A document's fold, from 0, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_transducer(model_file: str | None = None) -> PieceTransducer:
    """The transducer of a model file, by default the one in the folder that TOKENIZER_DIR names."""
    return read_transducer(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", main_text_column("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate embeddings."""
    return near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_column(model, "text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents in 24 contiguous shards of nearly equal bytes."""
    return byte_shards(_table(spark, base_dir, "documents"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate documents by fingerprint."""
    groups = near_duplicate_groups(_table(spark, base_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = _table(spark, base_dir, "documents")
    return (docs.select("doc_id", encoded_column(piece_transducer(), "text").alias("found"))
            .select("doc_id", "found.ids", F.size("found.ids").alias("n_ids"), "found.restored"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from four of five folds."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = learn_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_column(model, "text").alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    "found.sentences"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(_table(spark, base_dir, "documents"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mixture of all sources: which document is used in which step and pass."""
    mixed = mix_sources(_table(spark, base_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc.doc_id", "doc.source", "pass", "step")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return judge_documents(_table(spark, base_dir, "documents"))


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How differently the sources of each language use its words, and the words that mark each source."""
    return source_divergence(_table(spark, base_dir, "documents"))
