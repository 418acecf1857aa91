"""Five-stage pipeline that converts raw documents into training records.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last return rows of ``docs`` with their columns unchanged. ``sf_dir``
contains the auxiliary tables ``benchmark`` and ``labels``.

Every stage processes texts without truncation and returns no rows for empty input. Only
``doc_id``, ``text`` and ``lang`` are used; other columns may have any name and contain nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.llm.decontamination import drop_contaminated
from loadwright.llm.jobs import (
    export_tokens,
    train_corpus_language_identifier,
    fit_mixture_from_labels,
)
from loadwright.llm.simhash import drop_near_duplicates
from loadwright.scratch import stage
from loadwright.sources import read_source


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    Null and empty texts are dropped. Rows with a null ``lang`` or id are excluded from training but
    still classified, and duplicate rows get the same result. If there is no usable training data,
    all documents that contain letters are kept.
    """
    return train_corpus_language_identifier(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null ids sort last. Duplicate rows are reduced to one, and null and empty texts form a single
    group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped, and a clean row is
    kept even if it shares its id (including a null id) with a contaminated row.
    """
    return drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that the labelled domains match their target weights.

    Duplicate rows get the same number of copies, and null and empty texts have zero weight. If no
    document is labelled, every row is returned once.
    """
    return fit_mixture_from_labels(docs, read_source(spark, sf_dir, "labels")).sample()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write one token record per row, then read the records back and return a listing.

    Records are ordered by id with nulls last. Duplicate rows each get a record, and the record for
    a null or empty text contains only the end token id.
    """
    return export_tokens(docs, folder)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_domains),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and list the written records.

    Each intermediate result is materialized as Parquet in shared scratch space and deleted once the
    next one is written. Records are written to the new ``folder``, or to scratch space by default.
    """
    *filters, (_, write) = STAGES
    write_kwargs = {"folder": folder} if folder else {}
    docs = read_source(spark, sf_dir, "documents")
    staged = None
    for _, apply_filter in filters:
        previous = staged
        staged = stage(apply_filter(spark, docs, sf_dir))
        docs = staged.frame
        if previous:
            previous.release()
    with staged:
        return write(spark, docs, sf_dir, **write_kwargs)
