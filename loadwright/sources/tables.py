"""Reader for file-based tables under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.sources.delimited import read_csv
from loadwright.sources.schemas import SOURCE_SCHEMAS

SELF_DESCRIBING_FORMATS = ("parquet", "orc")


def read_source(
    spark: SparkSession,
    source_base: str,
    name: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the file or directory ``<source_base>/<name>.<file_format>``.

    ``schema`` defaults to the entry for ``name`` in ``SOURCE_SCHEMAS``. If there is none, the
    schema embedded in the files is used, which requires a self-describing format.
    """
    path = f"{source_base.rstrip('/')}/{name}.{file_format}"
    declared_schema = schema or SOURCE_SCHEMAS.get(name)
    if declared_schema is None:
        if file_format not in SELF_DESCRIBING_FORMATS:
            raise ValueError(
                f"the {file_format} source {name!r} needs a declared schema"
            )
        return spark.read.load(path, file_format)
    if file_format == "csv":
        return read_csv(spark, path, declared_schema)
    return spark.read.load(path, file_format, declared_schema, mode="FAILFAST")
