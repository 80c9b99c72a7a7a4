"""Read and write CSV files with headers. All columns are strings, with no schema inference or trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    trim,
    url_encode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.columns import backticked
from tallyhouse.sources.sizes import estimate_rows_per_file

# Options that round-trip any string, including line breaks. Empty strings are read back as null.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LINES_PER_PART = 250_000
PART_COLUMN = "part_of"


class HeaderMismatch(ValueError):
    """Raised when the CSV header is missing a required column."""


def build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def read_by_header(
    spark: SparkSession, path: str, columns: Sequence[str], **options: str
) -> DataFrame:
    """Read the given columns from a file or directory, matching them by header name.

    Each file's header is validated against the first, so a file with reordered columns fails the job
    instead of misaligning values.
    """
    options = {"header": "true", **options}
    header = spark.read.options(**options).csv(path).columns
    if missing := [name for name in columns if name not in header]:
        raise HeaderMismatch(f"the CSV header in {path} lacks the columns {missing}")
    # An unused column triggers column pruning, so Spark validates only the selected names and allows extra trailing ones.
    dummy_columns = [] if options.get("multiLine") == "true" else ["_spare"]
    reader = spark.read.options(enforceSchema="false", **options).schema(
        build_string_schema([*header, *dummy_columns])
    )
    return reader.csv(path).selectExpr(*map(backticked, columns))


def read_by_position(
    spark: SparkSession, path: str, columns: Sequence[str], **options: str
) -> DataFrame:
    """Read each line's leading fields as ``columns``, ignoring header names, and add a ``file_name`` column.

    Blank lines are skipped, short lines are padded with nulls and extra fields are dropped.
    """
    df = (
        spark.read.options(header="true", **options)
        .schema(build_string_schema(columns))
        .csv(path)
    )
    # File names are percent-encoded, both in Spark's metadata and in the partition directories of restored files.
    metadata_name_expr = "replace(_metadata.file_name, '+', '%2B')"
    encoded_name_expr = (
        f"substring_index({PART_COLUMN}, '@', 1)"
        if PART_COLUMN in df.columns
        else metadata_name_expr
    )
    return df.selectExpr(
        f"url_decode({encoded_name_expr}) AS file_name", *map(backticked, columns)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files with headers. Read it back with ``LOSSLESS_CSV_OPTIONS``."""
    df.write.options(
        **LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=estimate_rows_per_file(df)
    ).csv(path)


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def count_fields(line: Column) -> Column:
    """Count a line's fields as one plus its unquoted commas. A backslash-escaped quote is treated as a literal."""
    unquoted = regexp_replace(replace(line, lit('\\"')), r'"[^"]*+(?:"|\z)', "")
    return 1 + octet_length(unquoted) - octet_length(replace(unquoted, lit(",")))


def restore_csv_files(
    lines: DataFrame, path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write (``file_name``, ``line_no``, ``line_text``) rows as CSV files for ``read_by_position``.

    Large files are split into parts that each repeat the header, so no single task writes an entire large file.
    Each part's directory name contains the source file name and the part number.
    """
    line_text = col("line_text")
    non_blank_df = lines.filter(~is_blank(line_text)).withColumn(
        "part", floor(col("line_no") / lines_per_part)
    )
    first_lines = non_blank_df.groupBy("file_name", "part").agg(
        F.min(struct("line_no", "line_text")).alias("first")
    )
    headers = first_lines.groupBy("file_name").agg(F.min("first").alias("header"))
    repeated_headers = (
        first_lines.join(headers, "file_name")
        .filter(col("first.line_no") > col("header.line_no"))
        .select("file_name", "header.line_no", "header.line_text", "part")
    )
    # Spark skips lines containing only tabs or control characters, so append an empty field to preserve the row.
    padded_text = when(
        line_text.rlike(r"^[\x00-\x20]*\z"), concat(line_text, lit(","))
    ).otherwise(line_text)
    (
        non_blank_df.unionByName(repeated_headers)
        .select(
            concat_ws("@", url_encode("file_name"), "part").alias(PART_COLUMN),
            "line_no",
            padded_text.alias("line"),
        )
        .repartition(PART_COLUMN)
        .sortWithinPartitions(PART_COLUMN, "line_no")
        .drop("line_no")
        .write.partitionBy(PART_COLUMN)
        .option("maxRecordsPerFile", 0)
        .text(path)
    )
