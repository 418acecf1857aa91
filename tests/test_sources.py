"""Tests for source readers."""

from __future__ import annotations

import pytest

from loadwright.sources import read_source
from tests.support import assert_same_rows

SCHEMA = "id bigint, name string"
ROWS = [
    (-(2**63), ' a "b", c\\ '),
    (0, ""),
    (None, None),
    (7, "é" * 40_000),
    (2**63 - 1, "z"),
]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_file_round_trip(spark, frame, tmp_path, file_format):
    frame(SCHEMA, *ROWS).write.save(str(tmp_path / f"t.{file_format}"), file_format)
    assert_same_rows(read_source(spark, str(tmp_path), "t", SCHEMA, file_format), ROWS)


def test_csv_requires_schema_and_raises_on_malformed_record(spark, tmp_path):
    # The second file is intentionally malformed.
    (tmp_path / "good.csv").write_text('id,name\n1,"a ""b"", c"\n2,\n')
    (tmp_path / "bad.csv").write_text("id,name\none,a\n")
    valid_df = read_source(spark, str(tmp_path), "good", SCHEMA, "csv")
    assert_same_rows(valid_df, [(1, 'a "b", c'), (2, None)])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_source(spark, str(tmp_path), "bad", SCHEMA, "csv").collect()
    with pytest.raises(ValueError, match="declared schema"):
        read_source(spark, str(tmp_path), "good", file_format="csv")
