"""Predefined corpus jobs that run each operator on a full table with production settings.

A job is a function of ``(spark, source_base)`` that reads ``<source_base>/<table>.parquet``:

- ``documents (doc_id, text, lang)``, the corpus
- ``labels (doc_id, quality, toxic)``, human annotations (0 or 1) for a subset of the documents
- ``benchmark (item_id, text)``, the test items
- ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``

Jobs that write files take a new output ``folder``; without one they do a trial run in scratch space.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.folders import OwnedFolder
from loadwright.llm import personal_data, secret_scan, warc
from loadwright.llm.decontamination import build_contamination_report
from loadwright.llm.domains import fit_domain_classifier
from loadwright.llm.language_id import LanguageIdentifier, fit_language_identifier
from loadwright.llm.language_model import fit_language_model
from loadwright.llm.mixing import Mixture, fit_mixture
from loadwright.llm.neighbours import build_index, tune_beam_width, search_index
from loadwright.llm.personal_examples import generate_synthetic_examples
from loadwright.llm.rows import is_held_out
from loadwright.llm.simhash import find_near_duplicate_groups
from loadwright.llm.spans import format_spans
from loadwright.llm.token_records import write_token_records
from loadwright.llm.tokenizing import TextEncoder
from loadwright.operators.skew import repartition_if_small
from loadwright.scratch import scratch_path, stage
from loadwright.sources import read_source

log = logging.getLogger(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
LANGUAGE_FOLDS = 5
LIKELIHOOD_FOLDS = 10
QUERY_SAMPLE_INTERVAL = 100
DOMAIN_WEIGHTS = {"clean": 0.9, "low_quality": 0.08, "toxic": 0.02}
LABEL_TO_DOMAIN_EXPR = (
    "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality' "
    "WHEN quality = 1 AND toxic = 0 THEN 'clean' END"
)


def token_export(
    spark: SparkSession, source_base: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as token records and return one row per document, read from the output."""
    return export_tokens(read_source(spark, source_base, "documents"), folder)


def likelihood_scores(spark: SparkSession, source_base: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the corpus."""
    docs = read_source(spark, source_base, "documents")
    held_out = is_held_out("doc_id", LIKELIHOOD_FOLDS)
    model = fit_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, source_base: str) -> DataFrame:
    """Report whether each document contains a passage from a benchmark item."""
    docs, benchmark_items = (
        read_source(spark, source_base, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark_items)


def page_archive(
    spark: SparkSession, source_base: str, folder: str | None = None
) -> DataFrame:
    """Archive pages with deduplicated payloads and return one row per page, read from the output."""
    pages = read_source(spark, source_base, "pages")
    files = warc.write_archive(pages, folder or _get_trial_path(spark, "archive"))
    return warc.describe_records(warc.read_chunk_table(files, with_data=False))


def embedding_neighbours(
    spark: SparkSession, source_base: str, k: int = 10, min_recall: float = 0.95
) -> DataFrame:
    """Index all embeddings and find nearest neighbours for a 1% sample, tuned to ``min_recall``."""
    vectors = read_source(spark, source_base, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    index = stage(build_index(vectors)).frame
    beam = tune_beam_width(index, queries, k, min_recall)
    log.info("a beam of %d has a recall of %.3f against brute force", *beam)
    return search_index(index, queries, k, beam.width)


def personal_data_report(spark: SparkSession, source_base: str) -> DataFrame:
    """Report the PII in each document, with counts and a hash of the strict matches."""
    docs = repartition_if_small(read_source(spark, source_base, "documents"))
    detector = personal_data.fit_detector(generate_synthetic_examples(spark))
    detections = docs.select("doc_id", detector.spans().alias("spans"))
    return _build_span_report(detections, personal_data.KINDS, personal_data.is_strict)


def domain_mix(
    spark: SparkSession, source_base: str, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Compute per-document sampling rates that give the labelled domains their target weights."""
    docs, labels = (
        read_source(spark, source_base, name) for name in ("documents", "labels")
    )
    return fit_mixture_from_labels(docs, labels, weights).rates()


def document_languages(spark: SparkSession, source_base: str) -> DataFrame:
    """Predict the language of every document with a model trained on 80% of the corpus."""
    docs = read_source(spark, source_base, "documents")
    predictions = repartition_if_small(docs).select(
        "doc_id", train_corpus_language_identifier(docs).predict().alias("guess")
    )
    return predictions.select(
        "doc_id",
        is_held_out("doc_id", LANGUAGE_FOLDS).alias("held_out"),
        F.col("guess.language").alias("lang_pred"),
        "guess.score",
    )


def secret_report(spark: SparkSession, source_base: str) -> DataFrame:
    """Report the credentials in each document, with counts and a hash of the strict matches."""
    detections = secret_scan.scan_for_secrets(
        read_source(spark, source_base, "documents")
    )
    return _build_span_report(detections, secret_scan.KINDS, secret_scan.is_strict)


def near_duplicates(spark: SparkSession, source_base: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_source(spark, source_base, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


JOBS = (
    token_export,
    likelihood_scores,
    benchmark_overlap,
    page_archive,
    embedding_neighbours,
    personal_data_report,
    domain_mix,
    document_languages,
    secret_report,
    near_duplicates,
)


def train_corpus_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train on the corpus's ``lang`` column, holding out 20% of the documents for evaluation."""
    return fit_language_identifier(docs.where(~is_held_out("doc_id", LANGUAGE_FOLDS)))


def fit_mixture_from_labels(
    docs: DataFrame, labels: DataFrame, weights: Mapping[str, float] | None = None
) -> Mixture:
    """Train a clean/low-quality/toxic classifier on the labels and fit sampling rates to ``weights``."""
    domains = labels.selectExpr("doc_id", f"{LABEL_TO_DOMAIN_EXPR} AS domain")
    return fit_mixture(
        docs, fit_domain_classifier(docs, domains), weights or DOMAIN_WEIGHTS
    )


def export_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token records and return ``(doc_id, start, n_tokens, ids_crc32)`` read from the output.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = folder or _get_trial_path(docs.sparkSession, "tokens")
    records = write_token_records(
        docs, folder, TextEncoder(tokenizer_path, END_OF_DOCUMENT)
    )
    return records.in_order().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def _get_trial_path(spark: SparkSession, name: str) -> str:
    parent = OwnedFolder(spark, scratch_path(spark, "trial"))
    parent.remove_on_exit()
    return f"{parent.path}/{name}"


def _build_span_report(
    detections: DataFrame, kinds: Sequence[str], is_strict: Callable[[Column], Column]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("strict", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return detections.withColumn("strict", F.filter("spans", is_strict)).select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(format_spans(F.col("strict")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
