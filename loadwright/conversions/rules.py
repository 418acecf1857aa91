"""Lint rules, defined as predicates on the columns prepared by :mod:`loadwright.conversions.lint`.

Rule ids starting with I are issues; those starting with N are notes. Rules are grouped into packs
so that teams can exclude the ones that do not apply, such as the payroll conventions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.arrays import bind_once
from loadwright.functions.columns import column
from loadwright.functions.text import SPACE, contains_all, contains_any

ISSUE_PREFIX = "I"
# Columns that a conversion must reference when its mapping declares no target fields.
PAYROLL_COLUMNS = (
    "emp_sk",
    "emp_id",
    "emp_name",
    "dept_id",
    "dept_name",
    "gross_sal",
    "tax_rate",
    "tax_amt",
    "net_sal",
    "hire_date",
    "active_flg",
    "load_ts",
    "dw_op",
)
# Above this many named transformations, a conversion is not expected to reference each one.
MAX_TRACED_TRANSFORMATIONS = 25
MERGE_CONDITION = rf"(?sU)\A(?>.*?merge into)(?>.*?\bon{SPACE})(.*?)(?:when matched|\z)"


@dataclass(frozen=True)
class Rule:
    """A single lint check on a conversion."""

    id: str
    message: str
    fires: Column
    names: Column | None = None
    """Names to report in the finding. If set, the rule fires only when the array is non-empty."""
    per_name: bool = False
    """Whether to emit a separate finding for each name."""

    @property
    def severity(self) -> str:
        """Return ``issue`` or ``note``, based on the rule id prefix."""
        return "issue" if self.id.startswith(ISSUE_PREFIX) else "note"


RulePack = Callable[[], list[Rule]]


def _py(*substrings: str) -> Column:
    """Check whether the Python code contains any of the substrings."""
    return contains_any(column("_py"), *substrings)


def _sql(*substrings: str) -> Column:
    """Check whether the SQL code contains any of the substrings."""
    return contains_any(column("_sql"), *substrings)


def _find_missing_names(names: Column | str, text: Column | str) -> Column:
    return F.filter(names, lambda name: ~F.contains(text, name))


def io_rules() -> list[Rule]:
    """Return rules for reads, writes, row checks, key generation and basic performance tuning."""
    has_write = _py(".write", "saveastable")
    return [
        Rule("I1", "no source is read", ~_py("spark.read")),
        Rule("I2", "no target is written", ~has_write),
        Rule(
            "N8",
            "an aggregate is never written",
            _py("groupby(") & _py("agg(") & ~has_write,
        ),
        Rule(
            "N19",
            "a lookup is not broadcast",
            _py("lkp", "lookup") & ~_py("broadcast("),
        ),
        Rule("N20", "output is not repartitioned", has_write & ~_py("repartition(")),
        Rule(
            "N21",
            "neither row count nor schema is shown",
            ~_py("count()", "printschema"),
        ),
        Rule(
            "N23",
            "no key is generated",
            ~_py("row_number(", "monotonically_increasing_id("),
        ),
    ]


def payroll_rules() -> list[Rule]:
    """Return rules for payroll conventions: cleaning, active employees, buckets, tax and keys."""
    py = column("_py")
    has_cleaning, has_tax = _py("exp_"), _py("tax")
    uses_wrong_flag = contains_all(py, "filter(", "is_active") & ~_py("active_flg")
    sets_defaults = _py("withcolumn(") & _py("gross_sal", "active_flg")
    has_load_timestamp = _py("current_timestamp()") | _sql("current_timestamp()")
    has_router = _py("rtr_", "router", "bucket")
    has_thresholds = contains_all(py, "25000", "50000")
    uses_slabs = contains_all(py, "slab_min", "slab_max") & (
        _py("between") | contains_all(py, ">=", "<")
    )
    return [
        Rule(
            "I5",
            "staff are filtered on is_active instead of active_flg",
            uses_wrong_flag,
        ),
        Rule("I6", "tax is handled without tax_amt", has_tax & ~_py("tax_amt")),
        Rule("I7", "tax is handled without net_sal", has_tax & ~_py("net_sal")),
        Rule("N3", "the cleaning step trims nothing", has_cleaning & ~_py("trim(")),
        Rule("N4", "the cleaning step sets no defaults", has_cleaning & ~sets_defaults),
        Rule("N5", "rows get no load time", has_cleaning & ~has_load_timestamp),
        Rule(
            "N6",
            "buckets are not split at 25000 and 50000",
            has_router & ~has_thresholds,
        ),
        Rule(
            "N7",
            "a lookup does not test the slab range",
            _py("lkp", "lookup") & ~uses_slabs,
        ),
        Rule(
            "N10", "only the SQL has dept_name", _sql("dept_name") & ~_py("dept_name")
        ),
        Rule("N22", "no surrogate key column is named", ~_py("emp_sk", "surrogate")),
    ]


def merge_rules() -> list[Rule]:
    """Return rules for the merge statement, its condition and surrogate key generation in SQL."""
    has_sql_merge = _sql("merge into")
    no_merge = ~has_sql_merge & ~_py("merge(")
    uses_monotonic_id = _sql("monotonically_increasing_id(")
    no_key = (column("_sql") != "") & ~uses_monotonic_id & ~_sql("row_number() over")
    condition = F.regexp_extract("_sql", MERGE_CONDITION, 1)
    missing_keys = bind_once(
        condition, lambda text: _find_missing_names("_merge_keys", text)
    )
    return [
        Rule(
            "N9",
            "an update strategy has no merge",
            no_merge & _py("upd_str", "update strategy"),
        ),
        Rule("N11", "the SQL generates keys with gaps", uses_monotonic_id),
        Rule("N12", "the SQL generates no key", no_key),
        Rule("N18", "the merge has no condition", has_sql_merge & ~_sql(" on ")),
        Rule("N24", "nothing is merged", no_merge),
        Rule(
            "N25",
            "the merge ignores a hinted key",
            has_sql_merge,
            missing_keys,
            per_name=True,
        ),
    ]


def partition_rules() -> list[Rule]:
    """Return rules checking that the Python and SQL partition the target by the hinted columns."""
    py_partitioned = _py("partitionby(")
    sql_partitioned = _sql("partitioned by")
    always = F.lit(True)
    return [
        Rule(
            "N13",
            "the table definition is not partitioned",
            (column("_sql") != "") & ~sql_partitioned,
        ),
        Rule("N16", "only the Python partitions", py_partitioned & ~sql_partitioned),
        Rule("N17", "only the SQL partitions", sql_partitioned & ~py_partitioned),
        Rule("N26", "neither half partitions", ~py_partitioned & ~sql_partitioned),
        Rule(
            "N27",
            "the Python lacks hinted partitions",
            always,
            _find_missing_names("_partitions", "_py"),
        ),
        Rule(
            "N28",
            "the SQL lacks hinted partitions",
            always,
            _find_missing_names("_partitions", "_sql"),
        ),
    ]


def coverage_rules() -> list[Rule]:
    """Return rules checking that the code references the names declared in its mapping.

    These rules require the ``mapping`` column.
    """
    targets = F.col("mapping.targets")
    fields = F.col("mapping.target_fields")
    transformations = F.col("mapping.transformations")
    required_columns = F.coalesce(fields, F.lit(list(PAYROLL_COLUMNS)))
    has_sql, always = column("_has_sql"), F.lit(True)
    within_trace_limit = F.size(transformations) <= MAX_TRACED_TRANSFORMATIONS

    def is_target_missing(code_column: str) -> Column:
        return ~F.exists(targets, lambda name: F.contains(code_column, name))

    return [
        Rule("I3", "the Python names no target", is_target_missing("_py"), targets),
        Rule(
            "I4",
            "the SQL names no target",
            has_sql & is_target_missing("_sql"),
            targets,
        ),
        Rule(
            "I8",
            "the Python lacks required columns",
            always,
            _find_missing_names(required_columns, "_py"),
        ),
        Rule(
            "I9",
            "the SQL lacks required columns",
            has_sql,
            _find_missing_names(required_columns, "_sql"),
        ),
        Rule(
            "N1",
            "the Python skips transformations",
            within_trace_limit,
            _find_missing_names(transformations, "_py"),
        ),
        Rule("N2", "the mapping export is malformed", F.col("mapping.malformed")),
        Rule(
            "N14",
            "the Python lacks declared fields",
            always,
            _find_missing_names(fields, "_py"),
        ),
        Rule(
            "N15",
            "the SQL lacks declared fields",
            has_sql,
            _find_missing_names(fields, "_sql"),
        ),
    ]


ALL_PACKS: tuple[RulePack, ...] = (
    io_rules,
    payroll_rules,
    merge_rules,
    partition_rules,
    coverage_rules,
)
