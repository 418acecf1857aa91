"""Reference implementations of the staff jobs: sequential change log replay and CSV parsing."""

from __future__ import annotations

import math
from collections import defaultdict
from operator import itemgetter

from tests.support import read_records

__all__ = [
    "csv_ingest_quarantine",
    "employee_history_load",
    "update_strategy_load",
    "update_strategy_rejects",
]

EMPLOYEE_COLUMNS = [
    "emp_id",
    "emp_name",
    "dept_id",
    "gross_sal",
    "tax_rate",
    "active_flg",
    "hire_date",
]
OPERATION_CODES = ("DD_INSERT", "DD_UPDATE", "DD_DELETE")


def _replay_changes(folder):
    get_values = itemgetter(*EMPLOYEE_COLUMNS)
    employees = {
        row["emp_id"]: (*get_values(row), None, None)
        for row in read_records(folder, "employees")
    }
    rejects = []
    for change in sorted(
        read_records(folder, "employee_changes"), key=itemgetter("change_id")
    ):
        emp_id = change["emp_id"]
        op_code = change["op_code"]
        if emp_id is None:
            reason = "null_key"
        elif op_code == "DD_REJECT":
            reason = "flagged"
        elif op_code not in OPERATION_CODES:
            reason = "unknown_code"
        elif op_code == "DD_INSERT":
            reason = "already_present" if emp_id in employees else None
        else:
            reason = None if emp_id in employees else "not_found"

        if reason:
            rejects.append((change["change_id"], emp_id, op_code, reason))
        elif op_code == "DD_DELETE":
            del employees[emp_id]
        else:
            employees[emp_id] = (*get_values(change), op_code, change["change_id"])
    return list(employees.values()), rejects


def update_strategy_load(folder):
    return _replay_changes(folder)[0]


def update_strategy_rejects(folder):
    return _replay_changes(folder)[1]


def employee_history_load(folder):
    get_tracked_values = itemgetter("dept_id", "gross_sal", "active_flg")
    history = defaultdict(list)
    for row in read_records(folder, "employees"):
        history[row["emp_id"]] = [
            {"values": get_tracked_values(row), "from": None, "to": None}
        ]
    deduped_changes = {}
    for change in sorted(
        read_records(folder, "employee_changes"), key=itemgetter("change_id")
    ):
        if change["emp_id"] is not None and change["op_code"] in OPERATION_CODES:
            deduped_changes[change["emp_id"], change["changed_at"]] = change

    for (emp_id, changed_at), change in sorted(
        deduped_changes.items(), key=itemgetter(0)
    ):
        versions, is_delete = history[emp_id], change["op_code"] == "DD_DELETE"
        if versions and versions[-1]["to"] is None:
            if not is_delete and versions[-1]["values"] == get_tracked_values(change):
                continue
            versions[-1]["to"] = changed_at
        if not is_delete:
            versions.append(
                {"values": get_tracked_values(change), "from": changed_at, "to": None}
            )
    return [
        (
            emp_id,
            version_no,
            *version["values"],
            version["from"],
            version["to"],
            version["to"] is None,
        )
        for emp_id, versions in history.items()
        for version_no, version in enumerate(versions, start=1)
    ]


def _split_csv_line(line):
    """Split a CSV line into fields, raising ValueError on a misplaced or unclosed quote."""
    fields, text, state = [], "", "start"
    for char in line + ",":
        if state == "quoted":
            state, text = ("closed", text) if char == '"' else (state, text + char)
        elif char == ",":
            fields.append(None if state == "start" else text)
            text, state = "", "start"
        elif char == '"' and state in ("start", "closed"):
            text = text + ('"' if state == "closed" else "")
            state = "quoted"
        elif char == '"' or state == "closed":
            raise ValueError(line)
        else:
            text, state = text + char, "bare"
    if state != "start":
        raise ValueError(line)
    return fields


def _parse_value(text, kind):
    if text is None or kind is str:
        return text
    value = kind(text)
    in_range = -(2**63) <= value < 2**63 if kind is int else math.isfinite(value)
    if set(text) - set("0123456789+-.eE") or not in_range:
        raise ValueError(text)
    return value


def _parse_and_validate_line(line):
    null_values = [None] * len(EMPLOYEE_COLUMNS)
    try:
        if not line or _split_csv_line(line) == EMPLOYEE_COLUMNS:
            return "skipped", *null_values
        column_types = (int, str, int, float, float, str, str)
        values = [
            _parse_value(text, kind)
            for text, kind in zip(_split_csv_line(line), column_types, strict=True)
        ]
    except ValueError:
        return "bad", *null_values
    return ("bad", *null_values) if values[0] is None else ("ok", *values)


def csv_ingest_quarantine(folder):
    lines = read_records(folder, "employee_lines")
    return [(row["line_id"], *_parse_and_validate_line(row["line"])) for row in lines]
