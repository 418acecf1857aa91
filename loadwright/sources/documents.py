"""Readers for directories that contain one document per file."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.frames import create_literal_df


def read_documents(
    spark: SparkSession, path: str, pattern: str = "*.[xX][mM][lL]"
) -> DataFrame:
    """Recursively read XML files as ``(doc_id, file_name, exported_at, xml_text)`` rows.

    ``doc_id`` is a hash of the file path, so it is stable across runs. ``xml_text`` holds the raw
    bytes, which lets each file declare its own encoding. ``exported_at`` is null for empty files.
    """
    return _read_files(spark, path, pattern).select(
        F.xxhash64("path").alias("doc_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        F.col("content").alias("xml_text"),
    )


def read_cases(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of conversion cases, grouping files that differ only by extension.

    ``<name>.txt`` is the raw ``response``; ``<name>.py`` and ``<name>.sql`` are ``py_file`` and
    ``sql_file``. The mapping is read from ``<name>.xml`` as ``xml_text`` or from
    ``<name>.ast.json`` as ``outline_json``. All files are optional.
    """
    files_df = _read_files(spark, path, "*.{txt,py,sql,xml,ast.json}")

    def get_content(extension: str) -> Column:
        return F.max(F.when(F.col("path").endswith(extension), F.col("content")))

    case_name = F.regexp_replace("path", r"\.(ast\.json|\w+)\z", "").alias("case_name")
    cases_df = files_df.groupBy(case_name).agg(
        get_content(".txt").cast("string").alias("response"),
        get_content(".py").cast("string").alias("py_file"),
        get_content(".sql").cast("string").alias("sql_file"),
        get_content(".xml").alias("xml_text"),
        get_content(".ast.json").cast("string").alias("outline_json"),
    )
    return cases_df.withColumn("doc_id", F.xxhash64("case_name"))


def _read_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read binary files, using Spark's existing file listing to add the empty ones it skips."""
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    listing_rows = [
        (unquote(uri).replace(":///", ":/", 1), b"") for uri in files_df.inputFiles()
    ]
    listing_df = create_literal_df(spark, listing_rows, "path string, content binary")
    return files_df.unionByName(
        listing_df.join(files_df, "path", "anti"), allowMissingColumns=True
    )
