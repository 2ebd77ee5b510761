"""Queries that run the corpus operators on a data directory, returning one row per input row."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm.decontamination import find_contamination
from kilowatch.llm.extraction import extract_articles
from kilowatch.llm.language import fit_language_model
from kilowatch.llm.line_dedup import drop_common_lines
from kilowatch.llm.mixing import MixtureConfig, allocate_copies
from kilowatch.llm.near_duplicates import near_duplicate_classes
from kilowatch.llm.quality import QualityClassifier, fit_quality_classifier
from kilowatch.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from kilowatch.llm.token_counts import count_tokens
from kilowatch.llm.warc_reader import read_archives, resolve_revisits
from kilowatch.llm.warc_writer import write_archives
from kilowatch.workspace import create_scratch_folder

TRAINING_MIXTURE = MixtureConfig(weights=(5, 2, 1), share=1.0, max_copies=3)
TOKENIZER_FILE = "piece_bpe_32k.model"


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the training mix and its source's target."""
    allocated = allocate_copies(
        DOCUMENTS.read_spread(spark, data_dir), TRAINING_MIXTURE
    )
    return allocated.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = f"{create_scratch_folder(spark, 'pages')}/archives"
    write_archives(PAGES.read_spread(spark, data_dir), archive_dir)
    captures = read_archives(spark, archive_dir).withColumn(
        "payload_bytes", F.length("payload")
    )
    return resolve_revisits(captures.drop("payload"), "payload_bytes").select(
        "page_id",
        F.col("payload_bytes").cast("long"),
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
), firsts AS (
    SELECT *, nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || digit)::INT + 1]
           FOR digit IN regexp_extract_all(bits, '.{5}')
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       NULL::VARCHAR AS problem
FROM firsts
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. 20% are held out of training to evaluate accuracy."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    scored = train_quality_classifier(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a classifier on ``docs`` with the labels in ``data_dir``, excluding the holdout set."""
    return fit_quality_classifier(
        docs, LABELS.read(spark, data_dir).where(~_is_quality_holdout())
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    benchmark = BENCHMARK.read(spark, data_dir)
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS following
    FROM placed
), windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item,
           unnest([words[n:n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS wanted
    FROM (SELECT item_id, {_WORDS_SQL} FROM benchmark) WHERE len(words) > 0
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(wanted))) AS place
    FROM ahead JOIN windows ON word = wanted[1] AND following[:len(wanted)] = wanted
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(DOCUMENTS.read_spread(spark, data_dir), model_path)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10+ documents and return line counts and a hash of each cleaned text."""
    cleaned = drop_common_lines(DOCUMENTS.read(spark, data_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


LINE_DEDUP_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, regexp_replace({_LOWERED_SQL}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key
    FROM (SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM split)
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_common
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT is_common), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    articles = extract_articles(PAGES.read_spread(spark, data_dir))
    return articles.select("page_id", "url", "text", "n_chars")


def assign_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, using each cluster's lowest document ID as its ID."""
    clustered = near_duplicate_classes(DOCUMENTS.read_spread(spark, data_dir))
    return clustered.select("doc_id", "class_id")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. 25% are held out of training to evaluate accuracy."""
    is_holdout = _in_fold(2, of=4)
    model = fit_language_model(DOCUMENTS.read(spark, data_dir).where(~is_holdout))
    predictions = model.predict(DOCUMENTS.read_spread(spark, data_dir))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def _is_quality_holdout() -> Column:
    return _in_fold(0, of=5)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the ID string's CRC-32 modulo ``of`` equals ``fold``. Null IDs never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
