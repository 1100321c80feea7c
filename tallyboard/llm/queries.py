"""The corpus operators with their default parameters, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm import (
    embedding_dedup,
    language,
    maxscore,
    mixing,
    ngram_lm,
    pieces,
    quality,
    simhash,
    warc,
)
from tallyboard.llm.piece_model import PieceModel
from tallyboard.llm.secret_scan import KINDS, PATTERN_KINDS, scan_secrets
from tallyboard.sources.scratch import new_scratch_path, stage
from tallyboard.sources.tables import read_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_QUALITY = 0.3
MIN_COSINE = 0.9


def load_default_piece_model(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> PieceModel:
    """Load the default SentencePiece model from a local directory, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    return pieces.load_piece_model(spark, f"file://{path.resolve()}")


def build_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 3, 1 and 2 and at most two epochs."""
    return mixing.mix_sources(
        docs, mixing.weights_round_robin([3, 1, 2]), share=1.5, max_epochs=2
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id``. A null id gives null, which excludes the row from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = load_default_piece_model(spark, tokenizer_dir)
    encoded_df = pieces.encode_texts(read_table(spark, data_dir, "documents"), model)
    return pieces.decode_ids(encoded_df, model).selectExpr(
        "doc_id",
        "bigint(array_size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded <=> text AS round_trip",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model trained on four of five folds.

    Multiple labels for the same document are averaged.
    """
    docs = read_table(spark, data_dir, "documents")
    stats_df = stage(
        quality.with_statistics(docs).select(
            "doc_id", _in_fold(0, 5).alias("held_out"), "statistics"
        )
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    model = quality.fit_quality_model(
        stats_df.filter("NOT held_out").join(labels, "doc_id")
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return quality.score_quality(stats_df, model).select(
        "doc_id", "held_out", "score", predicted
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those matches, and all findings as a string.

    Spans cover the full match, so an assignment runs from its keyword to the end of its value.
    """

    def to_sortable_span(span: Column) -> Column:
        start = (span.start - span.lead).alias("start")
        text = F.concat_ws(":", span.kind, start, span.end).alias("text")
        return F.struct(
            start, F.array_position(F.lit(list(KINDS)), span.kind).alias("kind"), text
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_span)).text, ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, with duplicates as revisit records, then read back a summary for each page."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    records = warc.summarise_records(warc.read_chunks(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ((('0x' || hex[i // 4 * 5 + 1:i // 4 * 5 + 5])::BIGINT
                                                    >> (15 - i % 4 * 5)) & 31)]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    return build_default_mix(read_table(spark, data_dir, "documents")).taken()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, training on the ``lang`` labels of two of three folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(1, 3).alias("held_out")
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.simhash_groups(
        docs, shingle_words=SHINGLE_WORDS, radius=MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained on six of seven folds."""
    scores = ngram_lm.score_texts(
        read_table(spark, data_dir, "documents"), ~_in_fold(2, 7)
    )
    return scores.select(
        "doc_id",
        _in_fold(2, 7).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-neighbour count, its group, and whether it is the group's representative."""
    return embedding_dedup.index_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=MIN_COSINE
    ).groups()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five others by quantised inner product."""
    weights = maxscore.quantize(F.col("embedding"), 256).alias("weights")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", weights)
    return maxscore.top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, 5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.weights, other.weights)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
