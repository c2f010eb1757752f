"""Read a directory of CSV files uploaded by field offices, dropping malformed lines."""

from codecs import BOM_UTF8

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from needscope.functions.csv_lines import (
    first_nonempty_line_index,
    header_line,
    parse_line,
    split_lines,
)
from needscope.schema import UPLOAD_SCHEMA

# Files up to this size are read whole; larger ones are split across tasks.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024


def scan_uploads(
    spark: SparkSession,
    folder: str,
    schema: StructType = UPLOAD_SCHEMA,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return well-formed records, with ``file_name``, from files whose header exactly matches ``schema``.

    Files may have a byte-order mark and LF or CRLF line endings. A line break always terminates a
    record, so a malformed line is dropped without affecting adjacent lines.
    """
    header = header_line(schema)
    is_small = F.col("_metadata.file_size") <= whole_file_bytes
    small_file_lines = _extract_whole_file_lines(
        spark.read.text(folder, wholetext=True).filter(is_small), header
    )
    large_file_lines = _extract_split_file_lines(
        spark.read.text(folder, lineSep="\n").filter(~is_small), header
    )
    record = parse_line(F.col("line"), schema)
    return (
        small_file_lines.unionByName(large_file_lines)
        .filter(~F.col("line").isin("", header))
        .select("file_name", F.inline(F.array_compact(F.array(record))))
    )


def _extract_whole_file_lines(text_df: DataFrame, header: str) -> DataFrame:
    """Return the lines of files with a matching header. Each input row is a whole file, so no shuffle is needed."""
    files = text_df.select("_metadata.file_name", split_lines("value").alias("lines"))
    has_header = F.get("lines", first_nonempty_line_index("lines")) == header
    return files.select(
        "file_name", F.explode(F.when(has_header, F.col("lines"))).alias("line")
    )


def _extract_split_file_lines(text_df: DataFrame, header: str) -> DataFrame:
    """Return the lines of files with a matching header, given one input row per line.

    Each file's header and the position of any unterminated last line are aggregated first, then joined back.
    """
    lines = text_df.select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_size",
        "value",
        F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
        ).alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    # If every line ends in LF, the line lengths add up to the file size, excluding any byte-order mark.
    # Otherwise a trailing CR on the last line is data rather than part of a line ending.
    ends_in_line_feed = (F.max("file_size") - F.sum(F.octet_length("value") + 1)).isin(
        0, len(BOM_UTF8)
    )
    files = lines.groupBy("file_path").agg(
        F.expr("min_by(line, place) FILTER (WHERE line <> '') AS header"),
        F.when(~ends_in_line_feed, F.max("place")).alias("unended"),
    )
    line = F.when(F.col("place") == F.col("unended"), F.col("value")).otherwise(
        F.col("line")
    )
    return lines.join(files.filter(F.col("header") == header), "file_path").select(
        "file_name", line.alias("line")
    )
