"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept. All but the last return the columns of
``documents``; the last says where each piece of each document lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partweave.llm.exact_copies import drop_copies
from partweave.llm.near_copies import drop_near_copies
from partweave.llm.private_spans import fit_classifier, mask_private_spans
from partweave.llm.quality_rules import drop_low_quality
from partweave.llm.queries import table, vocabulary
from partweave.llm.scratch import passing_tables
from partweave.llm.sequence_packing import pack_texts
from partweave.session import new_work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return drop_low_quality(docs, table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each set of identical documents."""
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return drop_near_copies(docs, shingle=3, most_bits=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = mask_private_spans(docs, fit_classifier(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_texts(docs, vocabulary("byte_bpe_50k.json"), capacity=2048, end_id=0)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_similar),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes Parquet that the next one reads.

    What a stage read and stored on its way is removed once its result is written.
    """
    docs, read = table(spark, sf_dir, "documents"), []
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        with passing_tables(spark) as passing:
            stage(spark, docs, sf_dir).write.parquet(path)
            passing += read
        docs, read = spark.read.parquet(path), [path]
    return docs
