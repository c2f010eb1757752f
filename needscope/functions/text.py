"""Expressions for cleaning manually entered fields and formatting labels and numbers.

The cleaning functions take the name of a string column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from needscope.functions.arithmetic import as_column
from needscope.schema import MAX_AGE

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that interviewers enter for missing answers, matched case-insensitively.
NULL_PLACEHOLDERS = ("", "NA", "N/A", "NULL")

_WHITE_SPACE_SQL = (
    "'" + "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE) + "'"
)


def _trim_sql(name: str) -> str:
    return f"btrim(`{name}`, {_WHITE_SPACE_SQL})"


def _is_non_missing_sql(trimmed_sql: str) -> str:
    max_length = max(map(len, NULL_PLACEHOLDERS))
    return f"(octet_length({trimmed_sql}) > {max_length} OR upper({trimmed_sql}) NOT IN {NULL_PLACEHOLDERS})"


def _parse_digits_sql(name: str, quantifier: str) -> str:
    return rf"try_cast(regexp_extract({_trim_sql(name)}, r'^[0-9]{{{quantifier}}}\z', 0) AS INT)"


def trim_whitespace(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.expr(_trim_sql(name))


def count_non_missing(field_exprs: Sequence[str]) -> Column:
    """Count the SQL expressions in ``field_exprs`` whose value is not null, blank or a null placeholder."""
    return F.expr(
        f"size(filter(array({', '.join(field_exprs)}), field -> {_is_non_missing_sql(_trim_sql('field'))}))"
    )


def nullify_placeholders(name: str) -> Column:
    """Replace empty strings and null placeholders with null. The column must already be trimmed."""
    return F.expr(f"IF({_is_non_missing_sql(f'`{name}`')}, `{name}`, NULL)")


def normalize_code(name: str) -> Column:
    """Trim and uppercase a code so that it matches lookup keys."""
    return F.expr(f"upper({_trim_sql(name)})")


def parse_flag(name: str) -> Column:
    """Parse '0' or '1' as an integer, or return null. Only the few values without an exact match are trimmed."""
    cases = "WHEN '0' THEN 0 WHEN '1' THEN 1"
    return F.expr(f"CASE `{name}` {cases} ELSE CASE {_trim_sql(name)} {cases} END END")


def parse_age(name: str) -> Column:
    """Parse one to three ASCII digits as an age. Returns null if malformed or above ``MAX_AGE``."""
    age_sql = _parse_digits_sql(name, "1,3")
    return F.expr(f"IF({age_sql} <= {MAX_AGE}, {age_sql}, NULL)")


def parse_year(name: str) -> Column:
    """Parse four ASCII digits as an integer year. Returns null if malformed."""
    return F.expr(_parse_digits_sql(name, "4"))


def concat_matching_names(conditions: Mapping[str, Column | str]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return F.concat_ws(
        ",",
        *(F.when(as_column(condition), name) for name, condition in conditions.items()),
    )


def label_code(name: str) -> Column:
    """Extract the code before the en dash from a label such as 'A – Acute'."""
    return F.expr(f"trim(split_part(`{name}`, '–', 1))")


def label_name(name: str) -> Column:
    """Extract the name from a label such as 'A – Acute', falling back to the whole label."""
    return F.expr(f"coalesce(nullif(trim(split_part(`{name}`, '–', 2)), ''), `{name}`)")


def format_display_number(
    value: Column | str, digits: int = 0, suffix: str = ""
) -> Column:
    """Format a number for a dashboard card, such as '12,345' or '59.1%'."""
    return F.concat(F.format_number(as_column(value), digits), F.lit(suffix))


def year_labels(name: str) -> Column:
    """Return a row's two grouping labels for yearly reports: its year ('unknown' if null) and 'all'."""
    return F.expr(f"array(coalesce(string(`{name}`), 'unknown'), 'all')")
