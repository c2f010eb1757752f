"""Read and write reports as single UTF-8 JSON documents with named sections."""

import json
import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from needscope.runtime import collect_small
from needscope.sources.files import FileSystemClient

# Captures the text before the next unquoted NaN, skipping over string literals.
_BARE_NAN_PATTERN = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"N]++)*+)NaN'


def records(df: DataFrame) -> list[dict]:
    """Collect an aggregated result as a list of dicts for a report section, preserving row order."""
    return [row.asDict(recursive=True) for row in collect_small(df)]


def write_document(spark: SparkSession, path: str, sections: Mapping[str, Any]) -> None:
    """Write ``sections`` as one valid JSON document, atomically replacing any existing file.

    DataFrame values are serialized as lists of records; NaN and infinite values become null.
    """
    text = json.dumps(
        _to_json_compatible(sections), ensure_ascii=False, indent=2, allow_nan=False
    )
    FileSystemClient(spark).write_text(path, text + "\n")


def read_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a saved report into a dict. Unquoted NaN values, written by older tools, become ``None``."""
    return _to_json_compatible(json.loads(FileSystemClient(spark).read_text(path)))


def read_section(
    spark: SparkSession, path: str, section: str, schema: str
) -> DataFrame:
    """Read one section's records into a DataFrame, from a single report or every report in a directory.

    ``section`` may be nested, as in ``kmeans.profiles``. An unquoted NaN becomes null, while the string
    "NaN" is preserved; Spark's JSON reader alone cannot distinguish them in a string column.
    """
    if not FileSystemClient(spark).exists(path):
        raise FileNotFoundError(f"There is no report at {path}")

    section_keys = section.split(".")
    json_schema = ArrayType(StructType.fromDDL(schema))
    for key in reversed(section_keys):
        json_schema = StructType().add(key, json_schema)
    cleaned_json = F.regexp_replace(
        F.regexp_replace("value", "^\ufeff", ""), _BARE_NAN_PATTERN, "$1null"
    )
    entries = F.from_json(cleaned_json, json_schema, {"mode": "FAILFAST"})
    for key in section_keys:
        entries = entries[key]

    reports_df = spark.read.text(path, wholetext=True).select(entries.alias("entries"))
    if not reports_df.agg(F.expr("every(entries IS NOT NULL)")).first()[0]:
        raise KeyError(f"A report at {path} has no section {section}")
    return reports_df.select(F.inline("entries"))


def _to_json_compatible(value: Any) -> Any:
    if isinstance(value, DataFrame):
        value = records(value)
    if isinstance(value, Mapping):
        return {key: _to_json_compatible(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_to_json_compatible(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value
