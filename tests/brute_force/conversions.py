"""Reference implementations of the model output jobs, using per-response string operations."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import cache

from loadwright.conversions.rules import ALL_PACKS, PAYROLL_COLUMNS
from tests.brute_force.mappings import documents, find, low, mapping_catalog_build
from tests.support import read_records

__all__ = [
    "candidate_vote",
    "conversion_handover",
    "evaluation_accuracy",
    "extract_code_blocks",
    "fix_pass_scores",
    "lint_findings",
    "lint_io_rules",
    "lint_mapping_coverage",
    "lint_merge_rules",
    "lint_partition_rules",
    "lint_payroll_rules",
    "model_scoreboard",
    "review_issues",
    "split_ddl_dml",
]

CODE_FENCE = "```"


def _blocks(text):
    """Return ``(label, body)`` for each fenced code block."""
    blocks = []
    opening_fence = re.compile(CODE_FENCE + r"(\w*)\n")
    offset = 0
    while (match := opening_fence.search(text, offset)) and (
        end := text.find(CODE_FENCE, match.end())
    ) >= 0:
        blocks.append((match[1].lower(), text[match.end() : end]))
        offset = end + len(CODE_FENCE)
    return blocks


def _contains_any(text, *words):
    return any(word in text.lower() for word in words)


def _starts_with_select(body):
    return body.lstrip()[:6].lower() == "select"


def _extract_after_keyword(text, word):
    match = re.search(word, text, re.IGNORECASE)
    parts = text[match.end() :].split(CODE_FENCE) if match else []
    return parts[1].split("\n", 1)[1:] if len(parts) > 2 else []


def _extract_paragraph(text, pattern):
    match = re.search(pattern, text, re.IGNORECASE)
    return [match[0] + text[match.end() :].split("\n\n")[0]] if match else []


def _extract_code(response):
    """Return ``(python, sql, ddl, dml)``, taking the highest-priority candidate for each."""
    text = response or ""
    blocks = _blocks(text)
    sql_blocks = [body for label, body in blocks if label == "sql"]
    unlabelled = [body for label, body in blocks if not label]
    ddl_keywords = ("create table", "create or replace table")
    dml_keywords = ("merge into", "insert into")
    statements = [
        (
            b,
            _contains_any(b, *ddl_keywords, "ddl"),
            _contains_any(b, *dml_keywords, "select", "update "),
        )
        for b in sql_blocks
    ]
    statements += [
        (
            b,
            _contains_any(b, *ddl_keywords),
            _contains_any(b, *dml_keywords) or _starts_with_select(b),
        )
        for b in unlabelled
    ]
    candidates = (
        [body for label, body in blocks if label in ("python", "pyspark")]
        + [
            b
            for b in unlabelled
            if _contains_any(b, "from pyspark", "spark.") or "sparkSession" in b
        ]
        + _extract_after_keyword(text, r"\b(python|pyspark)"),
        sql_blocks
        + [
            b
            for b in unlabelled
            if _contains_any(b, "create table", *dml_keywords) or _starts_with_select(b)
        ]
        + _extract_after_keyword(text, r"\bsql\b"),
        [b for b, is_ddl, _ in statements if is_ddl]
        + _extract_paragraph(text, r"create\s+(or\s+replace\s+)?table"),
        [b for b, is_ddl, is_dml in statements if is_dml and not is_ddl]
        + [b for b, _, is_dml in statements if is_dml]
        + _extract_paragraph(text, r"\A\s*select|(merge|insert)\s+into"),
    )
    return tuple(matches[0].strip() if matches else None for matches in candidates)


def _parse_hints(note, name):
    lines = [line.strip().lower() for line in (note or "").splitlines()]
    hint_values = [
        line.partition("=")[2] for line in lines if line.startswith(f"{name}=")
    ]
    return [
        word.strip()
        for text in hint_values[-1:]
        for word in text.split(",")
        if word.strip()
    ]


@cache
def _find_malformed_doc_ids(folder):
    non_empty_ids = {
        row["doc_id"]
        for row in read_records(folder, "mapping_exports")
        if row["xml_text"]
    }
    return non_empty_ids - documents(folder).keys()


def _check_io_rules(py):
    has_write = _contains_any(py, ".write", "saveastable")
    return {
        "I1": "spark.read" not in py,
        "I2": not has_write,
        "N8": "groupby(" in py and "agg(" in py and not has_write,
        "N19": _contains_any(py, "lkp", "lookup") and "broadcast(" not in py,
        "N20": has_write and "repartition(" not in py,
        "N21": not _contains_any(py, "count()", "printschema"),
        "N23": not _contains_any(py, "row_number(", "monotonically_increasing_id("),
    }


def _check_payroll_rules(py, sql):
    def contains_all(*words):
        return all(word in py for word in words)

    has_range_lookup = contains_all("slab_min", "slab_max", "between") or contains_all(
        "slab_min", "slab_max", ">=", "<"
    )
    return {
        "I5": contains_all("filter(", "is_active") and "active_flg" not in py,
        "I6": "tax" in py and "tax_amt" not in py,
        "I7": "tax" in py and "net_sal" not in py,
        "N3": "exp_" in py and "trim(" not in py,
        "N4": "exp_" in py
        and (
            "withcolumn(" not in py or not _contains_any(py, "gross_sal", "active_flg")
        ),
        "N5": "exp_" in py and "current_timestamp()" not in f"{py} {sql}",
        "N6": _contains_any(py, "rtr_", "router", "bucket")
        and not contains_all("25000", "50000"),
        "N7": _contains_any(py, "lkp", "lookup") and not has_range_lookup,
        "N10": "dept_name" in sql and "dept_name" not in py,
        "N22": not _contains_any(py, "emp_sk", "surrogate"),
    }


def _check_merge_rules(py, sql, note):
    has_sql_merge = "merge into" in sql
    merge_missing = not has_sql_merge and "merge(" not in py
    after_on = re.split(r"\bon\s", sql.partition("merge into")[2], maxsplit=1)[1:]
    merge_condition = "".join(after_on).partition("when matched")[0]
    return {
        "N9": merge_missing and _contains_any(py, "upd_str", "update strategy"),
        "N11": "monotonically_increasing_id(" in sql,
        "N12": bool(sql)
        and not _contains_any(sql, "monotonically_increasing_id(", "row_number() over"),
        "N18": has_sql_merge and " on " not in sql,
        "N24": merge_missing,
        "N25": has_sql_merge
        and [
            key
            for key in _parse_hints(note, "merge_keys")
            if key not in merge_condition
        ],
    }


def _check_partition_rules(py, sql, note):
    partition_flags = "partitionby(" in py, "partitioned by" in sql
    partition_columns = _parse_hints(note, "partition_columns")
    return {
        "N13": bool(sql) and not partition_flags[1],
        "N16": partition_flags == (True, False),
        "N17": partition_flags == (False, True),
        "N26": partition_flags == (False, False),
        "N27": [name for name in partition_columns if name not in py],
        "N28": [name for name in partition_columns if name not in sql],
    }


def _check_coverage_rules(py, sql, has_sql, folder, doc_id):
    doc = documents(folder).get(doc_id)
    targets, transforms = (
        find(doc, tag) if doc else [] for tag in ("TARGET", "TRANSFORMATION")
    )
    fields = [field for target in targets[:1] for field in find(target, "TARGETFIELD")]
    required_columns = (
        list(filter(None, map(low, fields))) if fields else PAYROLL_COLUMNS
    )
    targets, transforms = (
        list(filter(None, map(low, elements))) for elements in (targets, transforms)
    )
    missing_columns = [
        [name for name in required_columns if name not in text] for text in (py, sql)
    ]
    return {
        "I3": not _contains_any(py, *targets) and targets,
        "I4": has_sql and not _contains_any(sql, *targets) and targets,
        "I8": missing_columns[0],
        "I9": has_sql and missing_columns[1],
        "N1": len(transforms) <= 25 and [name for name in transforms if name not in py],
        "N2": doc_id in _find_malformed_doc_ids(folder),
        "N14": bool(fields) and missing_columns[0],
        "N15": bool(fields) and has_sql and missing_columns[1],
    }


def _lint(folder, doc_id, python, sql_text, note, pack=None):
    """Return ``(rule, detail)`` findings for the given rule pack, or for all packs by default."""
    py = (python or "").lower()
    sql = (sql_text or "").lower()
    results_by_pack = {
        "io": _check_io_rules(py),
        "payroll": _check_payroll_rules(py, sql),
        "merge": _check_merge_rules(py, sql, note),
        "partition": _check_partition_rules(py, sql, note),
        "coverage": _check_coverage_rules(
            py, sql, sql_text is not None, folder, doc_id
        ),
    }
    findings = []
    for results in [results_by_pack[pack]] if pack else results_by_pack.values():
        for rule, result in results.items():
            if result and rule == "N25":
                findings += [(rule, name) for name in result]
            elif result:
                findings.append((rule, None if result is True else ", ".join(result)))
    return findings


def _severity(rule):
    return {"I": "issue", "N": "note"}[rule[0]]


def _combine_sql(ddl, dml):
    return "\n\n".join(filter(None, (ddl, dml))) or None


def _lint_blocks(folder, row, python, ddl, dml):
    code = python or row["response"], _combine_sql(ddl, dml)
    return _lint(folder, row["doc_id"], *code, row["intended_logic"])


def _extract_code_blocks(row):
    python, _, ddl, dml = _extract_code(row["response"])
    return python, ddl, dml


def _summarize_findings(findings):
    rules = ",".join(sorted(rule for rule, _ in findings))
    return len(findings), max(0, 100 - 5 * len(findings)), rules


def _read_model_outputs(folder, stage=None):
    return [
        row
        for row in read_records(folder, "model_outputs")
        if stage in (None, row["stage"])
    ]


def _lint_output_files(folder, pack):
    for row in _read_model_outputs(folder):
        code = row["py_file"], row["sql_file"]
        if code != (None, None):
            for finding in _lint(
                folder, row["doc_id"], *code, row["intended_logic"], pack
            ):
                yield row["output_id"], *finding


def extract_code_blocks(folder):
    return [
        (row["output_id"], *_extract_code(row["response"])[:2])
        for row in _read_model_outputs(folder)
    ]


def split_ddl_dml(folder):
    return [
        (row["output_id"], *_extract_code(row["response"])[2:])
        for row in _read_model_outputs(folder)
    ]


def lint_io_rules(folder):
    return [
        (output_id, rule, _severity(rule))
        for output_id, rule, _ in _lint_output_files(folder, "io")
    ]


def lint_payroll_rules(folder):
    return [
        (output_id, rule, _severity(rule))
        for output_id, rule, _ in _lint_output_files(folder, "payroll")
    ]


def lint_merge_rules(folder):
    return _lint_output_files(folder, "merge")


def lint_partition_rules(folder):
    return _lint_output_files(folder, "partition")


def lint_mapping_coverage(folder):
    return [
        (output_id, rule)
        for output_id, rule, _ in _lint_output_files(folder, "coverage")
    ]


def lint_findings(folder):
    messages = {rule.id: rule.message for pack in ALL_PACKS for rule in pack()}
    for row in _read_model_outputs(folder):
        if row["response"] is not None:
            for rule, detail in _lint_blocks(folder, row, *_extract_code_blocks(row)):
                metadata = row["output_id"], row["doc_id"], row["stage"]
                yield *metadata, rule, _severity(rule), messages[rule], detail


def _select_best_candidates(folder):
    candidates = defaultdict(list)
    for row in sorted(
        _read_model_outputs(folder, "draft"),
        key=lambda r: (r["attempt"], r["output_id"]),
    ):
        if row["doc_id"] is not None:
            summary = _summarize_findings(
                _lint_blocks(folder, row, *_extract_code_blocks(row))
            )
            candidates[row["doc_id"]].append((row, summary))
    for doc_id, group in candidates.items():
        yield doc_id, len(group), *max(group, key=lambda candidate: candidate[1][1])


def candidate_vote(folder):
    for doc_id, count, row, summary in _select_best_candidates(folder):
        metadata = row["output_id"], row["attempt"], row["model_name"]
        yield doc_id, count, *metadata, *_extract_code_blocks(row), *summary


def model_scoreboard(folder):
    findings_by_model = defaultdict(list)
    for row in _read_model_outputs(folder, "draft"):
        findings_by_model[row["model_name"]].append(
            _lint_blocks(folder, row, *_extract_code_blocks(row))
        )
    for model, draft_findings in findings_by_model.items():
        n_without_issues = sum(
            all(_severity(rule) == "note" for rule, _ in findings)
            for findings in draft_findings
        )
        mean_score = sum(
            _summarize_findings(findings)[1] for findings in draft_findings
        ) / len(draft_findings)
        yield model, len(draft_findings), draft_findings.count(
            []
        ), n_without_issues, mean_score


def fix_pass_scores(folder):
    sorted_fixes = sorted(
        _read_model_outputs(folder, "fix"), key=lambda row: row["output_id"]
    )
    fixes = {(row["doc_id"], row["attempt"]): row for row in sorted_fixes}
    for doc_id, _, draft, draft_summary in _select_best_candidates(folder):
        blocks = _extract_code_blocks(draft)
        for row in filter(
            None, (fixes.get((doc_id, attempt)) for attempt in (1, 2, 3))
        ):
            blocks = [new or old for new, old in zip(_extract_code_blocks(row), blocks)]
            findings = _lint_blocks(folder, row, *blocks)
            metadata = doc_id, row["attempt"], row["output_id"]
            yield *metadata, draft_summary[0], *_summarize_findings(
                findings
            ), not findings
            if not findings:
                break


def conversion_handover(folder):
    outputs_by_id = {row["output_id"]: row for row in _read_model_outputs(folder)}
    conversions = {
        d: (0, *_extract_code_blocks(draft), summary[0])
        for d, _, draft, summary in _select_best_candidates(folder)
    }
    for doc_id, pass_no, output_id, _, n_findings, *_ in fix_pass_scores(folder):
        block_pairs = zip(
            _extract_code_blocks(outputs_by_id[output_id]), conversions[doc_id][1:4]
        )
        conversions[doc_id] = (
            pass_no,
            *(new or old for new, old in block_pairs),
            n_findings,
        )
    sorted_reviews = sorted(
        _read_model_outputs(folder, "review"),
        key=lambda r: (r["attempt"], r["output_id"]),
    )
    latest_review_ids = {row["doc_id"]: row["output_id"] for row in sorted_reviews}
    issue_review_ids = [issue[0] for issue in review_issues(folder)]

    for doc_id, parse_status, name, *_ in mapping_catalog_build(folder):
        conversion = conversions.get(doc_id, (None,) * 5)
        review_id = latest_review_ids.get(doc_id)
        n_issues = None if review_id is None else issue_review_ids.count(review_id)
        status_checks = {
            "malformed": parse_status != "ok",
            "not_converted": conversion[1] is None,
            "needs_fix": conversion[4],
            "needs_review": n_issues != 0,
        }
        yield doc_id, name, next(
            filter(status_checks.get, status_checks), "ready"
        ), *conversion, review_id, n_issues


def evaluation_accuracy(folder):
    n_cases, failures = 0, []
    for row in _read_model_outputs(folder, "saved"):
        python, ddl, dml = _extract_code_blocks(row)
        source = "response"
        code = (python, _combine_sql(ddl, dml))
        if row["response"] is None:
            source = "files"
            code = (row["py_file"], row["sql_file"])
        if code == (None, None):
            continue
        n_cases += 1
        if findings := _lint(folder, row["doc_id"], *code, None):
            metadata = row["output_id"], row["doc_id"], row["model_name"], source
            failures.append(
                ("failure", None, None, None, *metadata, *_summarize_findings(findings))
            )
    n_passed = n_cases - len(failures)
    return [
        (
            "summary",
            n_cases,
            n_passed,
            n_passed / n_cases if n_cases else None,
            *[None] * 7,
        ),
        *failures,
    ]


def _reject_json_constant(name):
    raise ValueError(name)


def _parse_issue_list(text):
    start_match = re.search(CODE_FENCE + r"json\s*(?=\[)", text)
    end_match = start_match and re.search(
        r"\](?=\s*" + CODE_FENCE + ")", text[start_match.end() :]
    )
    try:
        json_text = text[start_match.end() :][: end_match.end()] if end_match else "[]"
        return json.loads(json_text, parse_constant=_reject_json_constant)
    except ValueError:
        return []


def review_issues(folder):
    def get_field_as_string(entry, name, default):
        value = default if entry.get(name) is None else entry[name]
        serialized = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return value if isinstance(value, str) else serialized

    for row in _read_model_outputs(folder, "review"):
        for position, entry in enumerate(
            _parse_issue_list(row["response"] or ""), start=1
        ):
            if not isinstance(entry, dict):
                break
            issue = get_field_as_string(entry, "type", "issue"), get_field_as_string(
                entry, "msg", ""
            )
            yield row["output_id"], row["doc_id"], position, *issue
