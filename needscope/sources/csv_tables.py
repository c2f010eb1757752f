"""Read and write trusted tables as UTF-8 CSV with headers. Round trips are lossless.

A malformed row fails the read; use ``needscope.sources.uploads`` for files that may contain malformed rows.
"""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from needscope.sources.files import FileSystemClient

# Spark reads "" as null unless nullValue is set to something else. U+FFFF never appears in valid text.
_SENTINEL_CHAR = "\uffff"

# Spark reads files up to this size in a single task, even if they are splittable.
SPLIT_BYTES = 4 * 1024 * 1024


def write_csv(table: DataFrame, path: str) -> None:
    """Write ``table`` to a new directory of CSV files, each with a header."""
    table.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory, with or without byte-order marks.

    With a ``schema``, columns are matched by name in any order, extra columns are ignored, and missing
    columns raise an error. Without one, types are inferred at the cost of an extra pass.

    ``line_breaks`` controls whether quoted values may span lines. Multiline files are read in parallel with each
    other but are not splittable. By default, files large enough to split are first scanned in parallel for
    multiline values, and split if there are none. With ``False``, a multiline value raises an error.
    """
    fs = FileSystemClient(spark)
    first_file = fs.first_file(path)
    has_strings = schema is None or any(
        isinstance(field.dataType, StringType) for field in schema
    )
    if line_breaks is None:
        line_breaks = has_strings and (
            fs.mean_file_size(path) <= SPLIT_BYTES or _has_unclosed_quote(spark, path)
        )
    elif not line_breaks and has_strings and _has_unclosed_quote(spark, path):
        raise ValueError(f"{path} has a line break inside quotes")
    reader = spark.read.options(
        header=True, escape='"', mode="FAILFAST", multiLine=line_breaks
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)

    header = next(csv.reader([fs.first_line(first_file)]))
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise ValueError(f"{first_file} lacks the columns {', '.join(missing_columns)}")
    file_fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in header
    ]
    df = reader.csv(
        path,
        StructType(file_fields),
        enforceSchema=False,
        nullValue=_SENTINEL_CHAR if has_strings else None,
    )
    return df if header == schema.names else df.select(*schema.names)


def _has_unclosed_quote(spark: SparkSession, path: str) -> bool:
    quote_count_expr = """octet_length(value) - octet_length(replace(value, '"'))"""
    return not spark.read.text(path).filter(f"({quote_count_expr}) % 2 = 1").isEmpty()
