"""From raw documents to training tokens.

Each stage takes all documents that the one before it kept.  Between stages the
documents are written and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiclime.llm import document_quality, mixing, near_duplicates, private_data, subwords
from epiclime.llm.stored import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return document_quality.good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the lowest id, of each group of near-duplicates."""
    return near_duplicates.deduplicated(docs)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their personal data replaced by its kind."""
    return private_data.without_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of each document."""
    return subwords.encoded(docs, subwords.vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("personal data", redact),
    ("source mix", mix),
    ("subword pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of the documents in ``tables_dir`` that pass all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
