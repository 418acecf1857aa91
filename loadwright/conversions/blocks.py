"""Extract Python and SQL code from responses that mix prose and fenced code blocks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.arrays import first_where, with_opaque_column
from loadwright.functions.columns import built_once, column
from loadwright.functions.text import SPACE, first_match, contains_any, strip

FENCED_BLOCK = r"(?sU)```(\w*+)\n(.*?)```"

# Lowercase language labels and phrases used to classify blocks.
PYTHON_LABELS = ("python", "pyspark")
SQL_LABEL = "sql"
PYTHON_PHRASES = ("from pyspark", "spark.")
PYTHON_EXACT_PHRASE = "sparkSession"
SQL_PHRASES = ("create table", "merge into", "insert into")
DDL_PHRASES = ("create table", "create or replace table")
DML_PHRASES = ("merge into", "insert into")
# Weaker indicators that apply only to blocks labelled as SQL.
LABELLED_DDL_PHRASES = ("ddl",)
LABELLED_DML_PHRASES = ("select", "update ")

# Patterns for language mentions in prose and for the start of unfenced SQL statements.
PYTHON_MENTION = r"\b(?:python|pyspark)"
SQL_MENTION = r"\bsql\b"
DDL_START = rf"create{SPACE}++(?:or{SPACE}++replace{SPACE}++)?table"
DML_START = rf"\A{SPACE}*+select|merge{SPACE}++into|insert{SPACE}++into"


def with_code_blocks(responses: DataFrame, text_column: str = "response") -> DataFrame:
    """Add columns with the code extracted from each response, or null where none is found.

    ``py_code`` and ``sql_code`` hold the first block in each language. Labelled blocks take
    precedence, then unlabelled blocks with typical phrases, then the block following a mention of
    the language in the prose. ``ddl`` and ``dml`` hold the table definition and the load statement.
    Spark prunes any of the four columns that are unused downstream.
    """
    blocks_df = with_opaque_column(
        responses, "_blocks", _extract_fenced_blocks(column(text_column))
    )
    return blocks_df.withColumns(_build_code_columns(text_column)).drop("_blocks")


def _extract_fenced_blocks(text: Column) -> Column:
    labels, bodies = (
        F.regexp_extract_all(text, F.lit(FENCED_BLOCK), group) for group in (1, 2)
    )
    return F.zip_with(
        labels,
        bodies,
        lambda label, body: F.struct(
            F.lower(label).alias("label"),
            body.alias("body"),
            F.lower(body).alias("folded"),
        ),
    )


@built_once
def _build_code_columns(text_column: str) -> dict[str, Column]:
    """Build one expression per code column that selects its first non-null candidate."""
    text = column(text_column)
    candidates = {
        "py_code": [
            _find_first_block_body(lambda block: block["label"].isin(*PYTHON_LABELS)),
            _find_first_block_body(
                lambda block: _is_unlabelled(block) & _looks_like_python(block)
            ),
            _extract_block_after(text, PYTHON_MENTION),
        ],
        "sql_code": [
            _find_first_block_body(_is_labelled_sql),
            _find_first_block_body(
                lambda block: _is_unlabelled(block) & _looks_like_sql(block)
            ),
            _extract_block_after(text, SQL_MENTION),
        ],
        "ddl": [
            _find_first_sql_block(_is_ddl),
            _extract_paragraph_from(text, DDL_START),
        ],
        "dml": [
            _find_first_sql_block(lambda block: _is_dml(block) & ~_is_ddl(block)),
            _find_first_sql_block(_is_dml),
            _extract_paragraph_from(text, DML_START),
        ],
    }
    return {name: strip(F.coalesce(*exprs)) for name, exprs in candidates.items()}


def _find_first_block_body(condition: Callable[[Column], Column]) -> Column:
    return first_where(F.col("_blocks"), condition)["body"]


def _find_first_sql_block(condition: Callable[[Column], Column]) -> Column:
    """Return the body of the first matching SQL block, preferring labelled to unlabelled blocks."""
    return F.coalesce(
        _find_first_block_body(
            lambda block: _is_labelled_sql(block) & condition(block)
        ),
        _find_first_block_body(lambda block: _is_unlabelled(block) & condition(block)),
    )


def _is_unlabelled(block: Column) -> Column:
    return block["label"] == ""


def _is_labelled_sql(block: Column) -> Column:
    return block["label"] == SQL_LABEL


def _starts_with_select(block: Column) -> Column:
    return block["folded"].rlike(rf"\A{SPACE}*+select")


def _looks_like_python(block: Column) -> Column:
    return contains_any(block["folded"], *PYTHON_PHRASES) | block["body"].contains(
        PYTHON_EXACT_PHRASE
    )


def _looks_like_sql(block: Column) -> Column:
    return contains_any(block["folded"], *SQL_PHRASES) | _starts_with_select(block)


def _is_ddl(block: Column) -> Column:
    weak_match = _is_labelled_sql(block) & contains_any(
        block["folded"], *LABELLED_DDL_PHRASES
    )
    return contains_any(block["folded"], *DDL_PHRASES) | weak_match


def _is_dml(block: Column) -> Column:
    weak_match = _is_labelled_sql(block) & contains_any(
        block["folded"], *LABELLED_DML_PHRASES
    )
    return (
        contains_any(block["folded"], *DML_PHRASES)
        | _starts_with_select(block)
        | weak_match
    )


def _extract_block_after(text: Column, mention_pattern: str) -> Column:
    """Extract the text between the two fences after the first mention, excluding its first line."""
    # Atomic groups commit to the first mention, so a text without fences is scanned only once.
    fenced_text = first_match(
        text, rf"(?isU)\A(?>.*?{mention_pattern})(?>.*?```)(.*?)```"
    )
    return first_match(fenced_text, r"(?s)\n(.*)")


def _extract_paragraph_from(text: Column, start_pattern: str) -> Column:
    """Extract the raw text from the first match of ``start_pattern`` to the next empty line."""
    return first_match(text, rf"(?isU)((?:{start_pattern}).*?)(?:\n\n|\z)")
