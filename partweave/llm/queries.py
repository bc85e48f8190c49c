"""Each operator on its whole table with production settings.

Every function takes the session and the folder that holds the tables. Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partweave.llm.dataset_manifest import manifest_versions, row_digest
from partweave.llm.exact_copies import mark_copies
from partweave.llm.lexical_search import rank_texts
from partweave.llm.near_copies import near_copy_groups
from partweave.llm.page_text import extract_main_text, train_trees
from partweave.llm.private_spans import find_private_spans, fit_classifier
from partweave.llm.quality_rules import judge_quality
from partweave.llm.secret_scan import find_secrets
from partweave.llm.sequence_packing import pack_texts
from partweave.llm.subword_codec import round_trip_digests
from partweave.llm.url_rules import judge_addresses
from partweave.llm.web_archive import archive_report
from partweave.session import new_work_dir

#: Addresses that are blocked or allowed whatever their words.
BLOCKED, ALLOWED = ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the word vocabulary and decode it again."""
    return round_trip_digests(table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Say for every document which of its exact copies stays."""
    docs = table(spark, sf_dir, "documents")
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return mark_copies(docs, carry=["doc_id", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(table(spark, sf_dir, "pages"), train_trees(spark))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose fingerprints of three-word shingles differ in three bits or fewer."""
    return near_copy_groups(table(spark, sf_dir, "documents"), shingle=3, most_bits=3)


def page_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_addresses(table(spark, sf_dir, "pages"), BLOCKED, ALLOWED)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives and report the captures read back from them."""
    return archive_report(table(spark, sf_dir, "pages"), new_work_dir(spark, "archives"))


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal data in every document."""
    docs = table(spark, sf_dir, "documents")
    return find_private_spans(docs, fit_classifier(docs))


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and reject those of low quality."""
    judged = judge_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_texts(table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"), capacity=2048, end_id=0)


def best_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten documents that match each benchmark item best."""
    return rank_texts(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=10)


def tampered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every document in the manifest, as if capital letters of a third of them had been changed."""
    docs = table(spark, sf_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return manifest_versions(docs, row_digest([*columns, "text"]), F.when(chosen, row_digest([*columns, lowered])))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passwords, keys and tokens in every document."""
    return find_secrets(table(spark, sf_dir, "documents"))
