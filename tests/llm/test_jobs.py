"""Test the built-in corpus jobs and pipeline on stored, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import json
import zlib
from itertools import accumulate
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadwright.concurrency import run_in_parallel
from loadwright.llm import jobs
from loadwright.llm.__main__ import main
from loadwright.llm.token_records import TokenRecords
from loadwright.scratch import stage
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_edge_case_documents,
    reference_tokenize,
    generate_text,
)
from tests.llm.plain_rules import PII_RULES, SECRET_RULES, reference_spans
from tests.llm.test_neighbours import brute_force_knn
from tests.llm.test_simhash import expected_groups, reference_simhash
from tests.llm.test_token_records import WORD_BPE, encode_texts
from tests.llm.test_warc import digest
from tests.support import assert_same_rows, assert_schema, read_records

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
RESULT_SCHEMAS = {
    jobs.token_export: "doc_id long, start long, n_tokens long, ids_crc32 long",
    jobs.likelihood_scores: "doc_id long, held_out boolean, n_tokens long, n_known long, "
    "train_tokens long, base_score double, score double",
    jobs.benchmark_overlap: "doc_id long, contaminated boolean, n_items long, longest_overlap long",
    jobs.page_archive: "page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, url string, intact boolean",
    jobs.embedding_neighbours: "query_id long, rank int, vec_id long, score double",
    jobs.personal_data_report: "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
    "base_sha256 string, spans string",
    jobs.domain_mix: "doc_id long, n_tokens long, posteriors map<string, double>, rate double, "
    "copies int",
    jobs.document_languages: "doc_id long, held_out boolean, lang_pred string, score double",
    jobs.secret_report: "doc_id long, n_assign long, n_access long, n_hex long, "
    "base_sha256 string, spans string",
    jobs.near_duplicates: "doc_id long, fingerprint string, component_id long",
    corpus_pipeline.run: "doc_id long, start long, n_tokens long, ids_crc32 long",
}


def run_all_jobs(spark, folder):
    def run_job(job):
        result = job(spark, str(folder))
        assert_schema(result, RESULT_SCHEMAS[job])
        return result.collect()

    return dict(zip(RESULT_SCHEMAS, run_in_parallel(spark, run_job, RESULT_SCHEMAS)))


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 0


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_all_jobs(spark, folder)


@pytest.fixture(scope="module")
def texts(folder):
    return dict(
        sorted(
            (doc["doc_id"], doc["text"]) for doc in read_records(folder, "documents")
        )
    )


def test_token_export(results, texts):
    token_ids = encode_texts(WORD_BPE, texts.values())
    checksums = [
        zlib.crc32(b"".join(x.to_bytes(4, "little") for x in row)) for row in token_ids
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert_same_rows(
        results[jobs.token_export], zip(texts, offsets, map(len, token_ids), checksums)
    )


def test_likelihood_scores(results, texts):
    token_counts = {
        doc_id: len(reference_tokenize(text)) + 1 for doc_id, text in texts.items()
    }
    train_tokens = sum(
        n for doc_id, n in token_counts.items() if not is_held_out(doc_id, 10)
    )
    rows = results[jobs.likelihood_scores]
    assert_same_rows(
        [(row.doc_id, row.held_out, row.n_tokens, row.train_tokens) for row in rows],
        [
            (doc_id, is_held_out(doc_id, 10), n, train_tokens)
            for doc_id, n in token_counts.items()
        ],
    )
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_benchmark_overlap(results, texts, folder):
    items = [item["text"] for item in read_records(folder, "benchmark")]
    exact_match_ids = {
        i for i, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id for row in results[jobs.benchmark_overlap] if row.contaminated
    }
    assert (
        exact_match_ids <= flagged_ids and len(flagged_ids) <= len(exact_match_ids) + 2
    )


def test_page_archive(results, folder):
    payloads = {
        page["page_id"]: page["html"].encode() for page in read_records(folder, "pages")
    }
    expected = [
        (page_id, len(data), digest(data)) for page_id, data in payloads.items()
    ]
    assert_same_rows(
        [row[:3] for row in results[jobs.page_archive] if row.intact], expected
    )


def test_embedding_neighbours(results, folder):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_records(folder, "embeddings")
    ]
    queries = [row for row in rows if row[0] % 100 == 0]
    assert_same_rows(results[jobs.embedding_neighbours], brute_force_knn(queries, rows))


@pytest.mark.parametrize(
    "job, rules",
    [(jobs.personal_data_report, PII_RULES), (jobs.secret_report, SECRET_RULES)],
)
def test_span_reports(results, texts, job, rules):
    assert sorted(row.doc_id for row in results[job]) == list(texts)
    for doc_id, *counts, sha256, spans in results[job]:
        strict_spans = reference_spans(rules, texts[doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in strict_spans]
        assert counts == [
            sum(span[0] == kind for span in strict_spans) for kind in rules
        ]
        assert sha256 == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans


def test_domain_mix(results):
    rows = results[jobs.domain_mix]
    total_tokens = sum(row.rate * row.n_tokens for row in rows)
    for domain, weight in jobs.DOMAIN_WEIGHTS.items():
        domain_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in rows
        )
        assert domain_tokens / total_tokens == pytest.approx(weight, abs=1e-3)


def test_document_languages(results, folder):
    languages = {
        doc["doc_id"]: doc["lang"] for doc in read_records(folder, "documents")
    }
    rows = results[jobs.document_languages]
    assert_same_rows(
        [row[:2] for row in rows], [(i, is_held_out(i, 5)) for i in languages]
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_near_duplicates(results, texts):
    groups = expected_groups(
        [(i, text, reference_simhash(text)) for i, text in texts.items()]
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", min_id)
        for doc_id, fingerprint, min_id in groups
    ]
    assert_same_rows(results[jobs.near_duplicates], expected)


def test_pipeline_excludes_duplicate_and_contaminated_documents(results, texts):
    exported = {row.doc_id: row[2:] for row in results[corpus_pipeline.run]}
    duplicate_ids = {
        row.doc_id
        for row in results[jobs.near_duplicates]
        if row.doc_id != row.component_id
    }
    contaminated_ids = {
        row.doc_id for row in results[jobs.benchmark_overlap] if row.contaminated
    }
    assert len(exported) > len(texts) / 2 and not exported.keys() & (
        duplicate_ids | contaminated_ids
    )
    assert (
        exported.items()
        <= {row.doc_id: row[2:] for row in results[jobs.token_export]}.items()
    )


def test_pipeline_stages_preserve_schema_on_edge_case_input(spark, frame, folder):
    stored_df = spark.read.parquet(str(folder / "documents.parquet"))
    benchmark_text = read_records(folder, "benchmark")[0]["text"]
    rows = [
        *make_edge_case_documents(),
        (5000, f"{generate_text(Random(0), 400)} {benchmark_text}"),
    ]
    edge_case_df = frame("doc_id long, text string", *rows).withColumn(
        "lang", F.lit("aa")
    )
    docs = stored_df.unionByName(edge_case_df, allowMissingColumns=True)
    docs = docs.withColumns({name: F.lit(name) for name in CLASHING_NAMES})
    expected_dtypes, edge_case_ids = docs.dtypes, {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, str(folder))).frame
        assert docs.dtypes == expected_dtypes
        edge_case_ids[name] = [
            row.doc_id for row in docs.where("source IS NULL").collect()
        ]

    assert {1000, 1001, 1002, 1009}.isdisjoint(edge_case_ids["language_id"])
    assert [
        edge_case_ids[name].count(2**40) for name in ("language_id", "near_dedup")
    ] == [3, 2]
    assert set(edge_case_ids["near_dedup"]) - set(edge_case_ids["decontamination"]) == {
        5000
    }
    records = corpus_pipeline.STAGES[-1][1](spark, docs, str(folder))
    assert_same_rows(records.select("doc_id"), docs.select("doc_id").collect())


def test_empty_tables_produce_empty_results(spark, folder, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(folder / f"{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    assert not any(run_all_jobs(spark, tmp_path).values())


def test_cli_runs_job_with_settings(spark, folder, texts, tmp_path):
    command = ["token_export", "--source-base", str(folder), "--settings"]
    main(
        [
            *command,
            json.dumps({"folder": f"{tmp_path}/records"}),
            "--output",
            f"{tmp_path}/list",
        ]
    )
    assert TokenRecords(spark, f"{tmp_path}/records").in_order().count() == len(texts)
    assert spark.read.parquet(f"{tmp_path}/list").count() == len(texts)
    with pytest.raises(SystemExit):
        main([*command, '{"colour": 1}'])


def test_jobs_preserve_rows_with_nulls_and_invalid_utf8(spark, folder, tmp_path):
    # The second document and page are invalid UTF-8 on purpose.
    raw_texts = pa.array([None, b"a \xff\xfe 1.2.3.4", b"plain"]).view(pa.string())
    for name in TABLES:
        schema = pq.read_schema(folder / f"{name}.parquet")
        columns = [
            raw_texts if f.name in ("text", "html") else pa.nulls(3, f.type)
            for f in schema
        ]
        arrow_table = pa.table([[0, 1, 2], *columns[1:]], schema=schema)
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    row_counts = {job: len(rows) for job, rows in run_all_jobs(spark, tmp_path).items()}
    # There are no valid vectors, and the pipeline drops the row with null text.
    count_overrides = {jobs.embedding_neighbours: 0, corpus_pipeline.run: 2}
    assert row_counts == dict.fromkeys(row_counts, 3) | count_overrides
