"""Five-stage pipeline from raw documents to a tokenised training mix. Each stage is materialised before the next.

Each stage takes ``(spark, docs, sf_dir)`` and processes only ``docs``. All but the last return ``DOCUMENT_COLUMNS``;
any extra input columns are dropped first. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.language import fit_language_model, identify_language
from tallyboard.llm.pieces import encode_texts
from tallyboard.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    build_default_mix,
    load_default_piece_model,
)
from tallyboard.llm.secret_scan import scan_secrets
from tallyboard.llm.simhash import drop_near_duplicates
from tallyboard.sources.scratch import stage
from tallyboard.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the input labels, drop rejected documents and impute null ``lang`` values.

    Null texts and texts without letters are always dropped. Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    accepted_df = identify_language(docs, fit_language_model(docs)).filter(
        "NOT rejected"
    )
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each cluster. Blank texts form a single cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS),
        shingle_words=SHINGLE_WORDS,
        radius=MAX_HAMMING_DISTANCE,
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    scanned_df = scan_secrets(docs.select(DOCUMENT_COLUMNS))
    return scanned_df.withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    ).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the default mix, emitting each document zero to two times. Texts without words are dropped."""
    return build_default_mix(docs.select(DOCUMENT_COLUMNS)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and token count ``n_tokens``; both are null for a null text."""
    encoded_df = encode_texts(
        docs.select(DOCUMENT_COLUMNS), load_default_piece_model(spark)
    )
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(array_size(token_ids)) AS n_tokens",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Each result is a Parquet table in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
