"""Edge case tests for column expressions."""

import sys
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from needscope.functions import bands, flags, text
from needscope.functions.arithmetic import round_half_up, percent
from needscope.functions.chance import is_held_out
from needscope.functions.csv_lines import parse_line
from needscope.schema import FLAGS


def evaluate(spark, expression, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_percent_matches_decimal_arithmetic(spark):
    fractions = spark.range(1, 321).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    for part, whole, actual in fractions.select(
        "part", "whole", percent("part", "whole", 2)
    ).collect():
        assert actual == float(
            (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_percent_rounds_ties_up(spark):
    ties_df = spark.range(10_000).select(
        "id", percent("2 * id + 1", "20000", 2).alias("shown")
    )
    assert ties_df.filter("shown <> (id + 1) / 100").isEmpty()


def test_round_half_up_rounds_ties_away_from_zero_despite_float_error(spark):
    values = [(2.34 + 2.35) / 2, 1.005, 0.125, -0.125, 2.3449999, None]
    assert evaluate(spark, round_half_up("value", 2), values, "double") == [
        2.35,
        1.01,
        0.13,
        -0.13,
        2.34,
        None,
    ]


def test_percent_is_null_for_zero_or_null_denominator(spark):
    assert evaluate(spark, percent("1", "value", 1), [0, None, 3], "int") == [
        None,
        None,
        33.3,
    ]


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (bands.rate_band, {49.9: "low", 50.0: "medium", 80.0: "medium", 80.1: "high"}),
        (
            bands.rate_level,
            {49.9: "low", 50.0: "low", 80.0: "medium", 80.1: "critical"},
        ),
        (bands.severity, {10.0: "low", 20.0: "medium", 50.0: "high", 50.1: "critical"}),
        (
            bands.gap_band,
            {10.0: "narrow", -10.1: "medium", 20.0: "medium", -20.1: "wide"},
        ),
        (
            bands.age_band,
            {
                -1.0: None,
                5.0: "0-5",
                6.0: "6-12",
                59.0: "29-59",
                120.0: "60+",
                121.0: None,
            },
        ),
    ],
)
def test_band_boundaries(spark, label, expected):
    assert evaluate(spark, label("value"), [*expected, None], "double") == [
        *expected.values(),
        None,
    ]


def test_flag_packing_round_trips_including_nulls(spark):
    flag_exprs = [
        f"int(nullif(pmod(hash(id, {index}), 3), 2)) AS {flag}"
        for index, flag in enumerate(FLAGS)
    ]
    df = spark.range(2000).selectExpr(*flag_exprs)
    assert (
        df.select(flags.pattern()).select(*flags.unpack_flags().values()).collect()
        == df.collect()
    )


def test_patterns_decode_in_flag_order(spark):
    df = spark.sql(f"SELECT {flags.flag_bitmask('i1', 'i10', 'i15')} AS pattern")
    decoded = df.select(
        flags.profile(), flags.flag_names(), flags.linear_predictor(range(1, 16), 0.5)
    ).first()
    assert tuple(decoded) == ("100000000100001", "i1,i10,i15", 26.5)


def test_trim_whitespace_strips_exactly_the_unicode_whitespace_set(spark):
    # Python also treats the four ASCII separators as whitespace; Unicode does not.
    spaces = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }
    spaces -= set("\x1c\x1d\x1e\x1f")
    assert set(
        evaluate(
            spark,
            text.trim_whitespace("value"),
            [f"{s}a b{s}{s}" for s in spaces],
            "string",
        )
    ) == {"a b"}
    unchanged = ["\N{ZERO WIDTH SPACE}a", "à", "\x1fa", "\N{EN DASH}"]
    assert (
        evaluate(spark, text.trim_whitespace("value"), unchanged, "string") == unchanged
    )


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        # The malformed numbers are synthetic test data.
        (
            text.parse_age,
            {
                "007": 7,
                " 120\n": 120,
                "121": None,
                "4O": None,
                "３５": None,
                "-1": None,
                "": None,
            },
        ),
        (
            text.parse_year,
            {"2021": 2021, "0099": 99, "21": None, "20211": None, "+202": None},
        ),
        (
            text.parse_flag,
            {"0": 0, "\t1 ": 1, "01": None, "1.0": None, "2": None, None: None},
        ),
    ],
)
def test_parses_numeric_strings(spark, parse, expected):
    assert evaluate(spark, parse("value"), expected, "string") == list(
        expected.values()
    )


def test_parse_line_enforces_strict_csv_grammar(spark):
    # The malformed lines are synthetic test data.
    expected = {
        "1,plain": (1, "plain"),
        '"-2","a ""b"", c"': (-2, 'a "b", c'),
        ',""': (None, None),
        "1, padded ": (1, " padded "),
        "1,back\\": (1, "back\\"),
        "+1,a": None,
        "2147483648,a": None,
        '1,"open': None,
        '1,a"b': None,
        "1": None,
        "1,a,": None,
    }
    parsed = parse_line(F.col("value"), StructType.fromDDL("number int, words string"))
    assert evaluate(spark, parsed, expected, "string") == list(expected.values())


def test_parse_line_rejects_unsupported_column_types(spark):
    with pytest.raises(TypeError, match="price"):
        parse_line(F.col("value"), StructType.fromDDL("price double"))


def test_is_held_out_rejects_out_of_range_share():
    with pytest.raises(ValueError, match="between 0 and 1"):
        is_held_out(share=20)
