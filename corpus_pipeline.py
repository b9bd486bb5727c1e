"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

``run`` applies the stages in order.  Each stage's result is written to the
shared checkpoint folder and read again, so a lost executor costs at most the
stage that it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoppulse.llm.mixture import mix_sources
from shoppulse.llm.pieces import encoded_column
from shoppulse.llm.quality import keep_good_documents
from shoppulse.llm.queries import piece_transducer
from shoppulse.llm.secret_scan import redact_secrets
from shoppulse.llm.simhash import drop_near_duplicates
from shoppulse.llm.workers import share_package
from shoppulse.session import new_run_dir, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host whose documents mostly do."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice; every document stays at least once."""
    return mix_sources(docs).select("doc.*")


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return (docs.select("doc_id", "source", encoded_column(piece_transducer(), "text").alias("found"))
            .select("doc_id", "source", "found.ids", F.size("found.ids").alias("n_ids"), "found.restored"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    share_package(spark)
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
