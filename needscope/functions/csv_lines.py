"""Strict RFC 4180 parsing of single lines.

Spark's CSV reader is permissive: it accepts stray quotes, '+1' and lines with missing fields. Validation
must detect these malformed lines, so each line is matched against a regex of the grammar. The
quantifiers are possessive, which keeps matching linear in the length of a line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_TEXT_FIELD = rf'(?:{_QUOTED}|[^",\r]*+)'
_INTEGER_FIELD = '(?:-?[0-9]++|"(?:-?[0-9]++)?+")?+'

_PARSE_ERROR = "parse_error"
_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": _PARSE_ERROR}


def header_line(schema: StructType) -> str:
    """Return the expected CSV header for ``schema``."""
    return ",".join(schema.names)


def split_lines(text: Column | str) -> Column:
    """Split file contents into lines, keeping empty lines and stripping a leading byte-order mark."""
    return F.split(F.regexp_replace(text, "^\ufeff", ""), r"\r?\n")


def first_nonempty_line_index(lines: Column | str) -> Column:
    """Return the zero-based index of the first non-empty line, or -1 if there is none."""
    return F.array_position(F.transform(lines, lambda line: line != ""), True) - 1


def parse_line(line: Column, schema: StructType) -> Column:
    """Parse a CSV line into a struct of ``schema``, which must have only string and integer fields.

    Empty fields become null. The struct is null if the line is malformed or a number overflows its type.
    """
    line_regex = "^" + ",".join(_field_regex(field) for field in schema) + r"\z"
    parse_schema = StructType([*schema, StructField(_PARSE_ERROR, StringType())])
    parsed = F.array(F.from_csv(line, parse_schema.simpleString(), _OPTIONS))
    validated = F.transform(
        parsed,
        lambda row: F.when(row[_PARSE_ERROR].isNull(), row.dropFields(_PARSE_ERROR)),
    )
    return F.when(line.rlike(line_regex), F.get(validated, 0))


def _field_regex(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return _INTEGER_FIELD
    if isinstance(field.dataType, StringType):
        return _TEXT_FIELD
    raise TypeError(
        f"Column {field.name} must be text or an integer, not {field.dataType.simpleString()}"
    )
