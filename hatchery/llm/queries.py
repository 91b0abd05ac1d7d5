"""The text operators as jobs over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hatchery.llm import (
    decontamination,
    language_id,
    lm_scoring,
    near_dedup,
    quality,
    secret_scan,
    source_divergence,
    substring_dedup,
    token_store,
    toxicity,
    url_rules,
)
from hatchery.llm.bpe import encoding_report
from hatchery.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each document is by a language model and by single words."""
    return lm_scoring.score_report(_documents(spark, base_dir))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document."""
    return language_id.language_report(_documents(spark, base_dir))


def encode_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the text they decode to."""
    return encoding_report(_documents(spark, base_dir), vocabulary_path(WORD_VOCABULARY, tokenizers))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word measures, compression ratios and the verdict for each document."""
    return quality.quality_measures(_documents(spark, base_dir))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones have."""
    return substring_dedup.repeat_report(_documents(spark, base_dir))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark passages in each document."""
    return decontamination.contamination_report(_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return near_dedup.near_duplicate_report(_documents(spark, base_dir))


def leaked_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every string in a document that might be a credential, and whether it is."""
    return secret_scan.secret_report(_documents(spark, base_dir))


def store_tokens(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to searchable files, and report what the files hold."""
    return token_store.token_round_trip(_documents(spark, base_dir), vocabulary_path(BYTE_VOCABULARY, tokenizers))


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return url_rules.allowed_pages(read_table(spark, base_dir, "pages"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is to be toxic, also in disguised spelling."""
    return toxicity.toxicity_report(_documents(spark, base_dir), read_table(spark, base_dir, "labels"))


def source_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the words of each source are from those of the other sources of its language."""
    return source_divergence.divergence(_documents(spark, base_dir))
