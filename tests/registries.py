"""Builders for small test registries. All names, records and corrupted text are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from needscope.schema import (
    DIMENSION_KEYS,
    DOMAINS,
    FLAGS,
    PERSON_FIELDS,
    TABLE_SCHEMAS,
    TIERS,
    UPLOAD_SCHEMA,
)

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
UPLOAD_HEADER = ",".join(UPLOAD_SCHEMA.names)

DIMENSION_ROWS = {
    "dim_municipality": [
        (1, "M1", "M", "NORTH", "SAN ALBA", "Township", -30.5, 1.5),
        (2, "M2", "M", "NORTH", "ÑUBLE", "Township", 200.0, None),
        (3, "S1", "S", "SOUTH", "SAN ALBA", "Outpost", -31.0, -91.0),
    ],
    "dim_person": [
        (1, "Female", 30, "Reads and writes", "Lower school", "Pays in", "Wage work"),
        (2, "Male", 5, None, None, None, None),
    ],
    "dim_tier": [
        (number, number, 1, tier, f"{tier[0]}1") for number, tier in enumerate(TIERS, 1)
    ],
    "dim_area": [
        (1, "T", "Town centre", "Urban"),
        (2, "V", "Village", "Rural"),
        (3, "C", "Open country", "Rural"),
    ],
    "dim_period": [(1, 1, 2021, 1), (2, 2, 2022, 1), (3, 3, 2024, 1)],
    "indicator_catalog": [
        (flag, f"Label of {flag}", domain)
        for domain, flags in DOMAINS.items()
        for flag in flags
        if flag != "i10"
    ],
    "code_book": [
        ("sex", "F", "Female"),
        ("literacy", "1", "Reads and writes"),
        ("education", "1", "Early years"),
        ("pension", "NA", "Not affiliated"),
        ("activity", "01", "Day labour"),
    ],
}


def write_table(path: Path, table_name: str, rows: list) -> None:
    """Write tuples or dicts to one Parquet file with the schema of ``table_name``. Missing keys become null."""
    schema = TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_registry(folder: Path, **tables: list) -> str:
    """Write all registry tables. Those not in ``tables`` use the default dimension rows or are empty."""
    for name in TABLE_SCHEMAS:
        write_table(
            folder / f"{name}.parquet",
            name,
            tables.get(name, DIMENSION_ROWS.get(name, [])),
        )
    return str(folder)


def fact(record_id: int, *deprived: str, **values) -> dict:
    """Build a fact row with valid dimension keys and only the ``deprived`` flags set."""
    flags = {flag: int(flag in deprived) for flag in FLAGS}
    measures = {
        "score": float(len(deprived)),
        "is_poor": int(len(deprived) >= 3),
        "stored_cluster": 0,
    }
    return {
        "record_id": record_id,
        **dict.fromkeys(DIMENSION_KEYS, 1),
        **flags,
        **measures,
        **values,
    }


def make_change(change_id: int, record_id: int | None, **values) -> dict:
    """Build a valid change record with no deprivation flags set, then apply the overrides in ``values``."""
    return {
        "change_id": change_id,
        "record_id": record_id,
        "updated_at": datetime(2022, 3, 1),
        "received_at": datetime(2022, 3, 2),
        **{
            "municipality_code": "M1",
            "area_code": "T",
            "subtier": "A1",
            "survey_year": "2022",
            "age": "30",
        },
        **{
            "sex": "F",
            "literacy": "1",
            "education": "1",
            "pension": "NA",
            "activity": "01",
        },
        **dict.fromkeys(FLAGS, "0"),
        **values,
    }


def make_upload_line(record_id: object, **overrides: object) -> str:
    """Build a CSV upload line from valid defaults, inserting ``overrides`` as raw, unescaped text."""
    defaults = {
        "municipality": "SAN ALBA",
        "tier": TIERS[0],
        "sex": "Male",
        "age": 30,
        "survey_year": 2022,
    }
    values = {
        "record_id": record_id,
        **defaults,
        **dict.fromkeys(FLAGS, 0),
        **overrides,
    }
    return ",".join(str(values[name]) for name in UPLOAD_SCHEMA.names)


def write_edge_case_registry(
    folder: Path, seed: int = 1, num_records: int = 240
) -> str:
    """Write a registry small enough for frequent ties, skewed so one record makes up about a third of the rows."""
    rng = random.Random(seed)
    return write_registry(
        folder,
        **_make_edge_case_dimensions(rng),
        survey_facts=_with_duplicates(
            rng, [_make_edge_case_fact(rng, 2**40 + 3 * i) for i in range(num_records)]
        ),
        registry_extract=_with_duplicates(
            rng, [_make_edge_case_change(rng, i) for i in range(num_records)]
        ),
        upload_files=[
            (i, "sent.csv", datetime(2023, 1, 1), text)
            for i, text in enumerate(_make_edge_case_uploads(rng))
        ],
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _make_edge_case_dimensions(rng: random.Random) -> dict[str, list]:
    texts = [
        None,
        "",
        "NaN",
        "null",
        "Café, stall",
        'a "b"\\',
        "line\r\nbreak",
        "Home duties",
        "Home duties ",
    ]
    texts += ["HOME DUTIES", "\N{FULLWIDTH LATIN CAPITAL LETTER Z}", "\N{SEEDLING}"]
    names = [
        None,
        "Pending code",
        "Pending code",
        "Sán Blas",
        "santa fe",
        "Santa Fe",
        "SANTA FE ",
        "NZ",
        "O",
    ]
    names += ["U\N{COMBINING ACUTE ACCENT}A", "ÚA", "UB", 'LA "ALTA", SAN LUIS']
    municipalities = [
        (
            key,
            f"X{key}",
            rng.choice(["M", "X", None]),
            rng.choice(["NORTH", "north", None]),
            name,
            None,
            0.0,
            90.0,
        )
        for key, name in enumerate(names, 4)
    ]
    ages = [None, -11, -1, 0, 5, 6, 12, 13, 17, 18, 28, 29, 59, 60, 120, 121, 999]
    return {
        "dim_municipality": DIMENSION_ROWS["dim_municipality"] + municipalities,
        "dim_person": [
            (
                key,
                rng.choice(["Female", "Male", "male", "Other", None]),
                age,
                *rng.choices(texts, k=4),
            )
            for key, age in enumerate(ages * 3, 1)
        ],
        "dim_tier": DIMENSION_ROWS["dim_tier"]
        + [
            (5, 9, None, "Under review", "R0"),
            (6, 4, 2, None, "D2"),
            (7, 1, 2, TIERS[0], "A2"),
        ]
        + [(8, 5, 1, "E – ", "E1"), (9, 6, 1, " F – Far – off", "F1")],
        "dim_area": DIMENSION_ROWS["dim_area"]
        + [(4, "X", None, "rural"), (5, "Y", "Village", None)],
        "dim_period": DIMENSION_ROWS["dim_period"]
        + [(9, 2, 2023, 1), (8, 3, 2024, 1), (5, 4, None, None), (6, 4, 2021, 4)],
        "indicator_catalog": DIMENSION_ROWS["indicator_catalog"][1:]
        + [("I1", "Shouted", "work"), ("i10", None, None)],
    }


def _make_edge_case_fact(rng: random.Random, record_id: int) -> dict:
    row = fact(
        record_id,
        *(
            flag
            for flag in FLAGS[:-1]
            if rng.random() < (0.5 if flag in FLAGS[:4] else 0.1)
        ),
        municipality_sk=rng.choice([None, 99, *[1] * 8, *range(2, 17)]),
        person_sk=rng.choice([None, 999, *[1] * 20, *range(1, 50)]),
        tier_sk=rng.choice([None, 99, 1, 1, 1, *range(1, 10)]),
        area_sk=rng.choice([None, 99, 1, 1, 2, 2, 3, 3, 4, 5]),
        period_sk=rng.choice([None, 99, 1, 1, 2, 2, 3, 3, 4]),
        score=rng.choice(
            [
                None,
                None,
                -9.125,
                -0.125,
                0.0,
                40.0,
                *(eighths / 8 for eighths in range(8, 40)),
            ]
        ),
        is_poor=rng.choice([None, 0, 0, 1, 1, 1, 1]),
        stored_cluster=rng.choice([None, -1, 0, 3, 3, 7]),
    )
    return row | {flag: None for flag in FLAGS if rng.random() < 0.02}


def _make_edge_case_change(rng: random.Random, change_id: int) -> dict:
    padding = [
        "",
        "",
        "",
        " ",
        "\t",
        "\n",
        "\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "\N{THIN SPACE} ",
    ]
    dirty_values = [
        None,
        "",
        "na",
        "N/a",
        "NULL",
        "4O",
        "35.5",
        "1.0",
        "-1",
        "+1",
        "121",
        "007",
        "12345678901",
        "３５",
        "1 1",
    ]

    def sample_raw_value(*typical_values: str, error_rate: float = 0.2) -> str | None:
        value = rng.choice(
            dirty_values if rng.random() < error_rate else typical_values
        )
        return value and rng.choice(padding) + value + rng.choice(padding)

    # The first hour of 11 September 2022 falls in a DST gap in the test time zone.
    event_time = rng.choice(
        [
            datetime(2021, 1, 31, 23, 59, 59),
            datetime(2022, 9, 11, 0, 30),
            datetime(2024, 12, 1),
        ]
    )
    delay = timedelta(
        days=rng.choice([-2, 0, 30, 400]), microseconds=rng.choice([-1, 0, 1])
    )
    return make_change(
        change_id,
        rng.choice([None, *[2**40] * 20, *range(2**40, 2**40 + 60)]),
        updated_at=rng.choice([event_time] * 5 + [None]),
        received_at=event_time + delay,
        municipality_code=sample_raw_value("M1", "m2", "S1", "x4"),
        area_code=sample_raw_value("T", "v", "X"),
        subtier=sample_raw_value("A1", "b1", "D2", "R0"),
        survey_year=sample_raw_value("2021", "0099"),
        age=sample_raw_value("0", "17", "060", "120"),
        remarks=sample_raw_value(
            "Two  words", 'a "quote"\nand a break', "n/a but more " * 2000
        ),
        **{name: sample_raw_value("f", "1", "01", "na") for name in PERSON_FIELDS},
        **{
            flag: sample_raw_value("0", "0", "0", "1", error_rate=0.02)
            for flag in FLAGS
        },
    )


def _make_edge_case_uploads(rng: random.Random) -> list[str | None]:
    numbers = [
        "",
        '""',
        '"1"',
        "-0",
        "01",
        "2",
        "-1",
        "+1",
        " 1",
        "1.0",
        "NA",
        "３",
        "121",
        2**31 - 1,
        2**31,
        "0" * 30,
    ]
    texts = [
        "",
        '""',
        '"ÑUBLE"',
        "ñuble",
        " SAN ALBA",
        "NA",
        '"open',
        'a"b',
        '"a"b',
        '""""',
        "a\\",
        '"a\\"',
        "a,b",
    ]
    texts += ['"LA ""ALTA"", SAN LUIS"', "#", " ", '" "', '"a\rb"', "x" * 20_000]
    lines = [
        "",
        " ",
        UPLOAD_HEADER,
        "1,2,3",
        make_upload_line(1) + ",",
        BOM + make_upload_line(1),
    ]
    lines += [
        make_upload_line(value)
        for value in (*numbers, 2**63 - 1, 2**63, -(2**63), 1, 1, 2)
    ]
    lines += [
        make_upload_line(rng.randrange(40), **{name: value})
        for name in ("age", "i15")
        for value in numbers
    ]
    lines += [
        make_upload_line(rng.randrange(40), **{name: value})
        for name in ("municipality", "sex")
        for value in texts
    ]
    headers = [
        UPLOAD_HEADER,
        BOM + UPLOAD_HEADER,
        f"{BOM}\n\r\n{UPLOAD_HEADER}",
        2 * BOM + UPLOAD_HEADER,
    ]
    headers += [UPLOAD_HEADER.replace("sex,age", "age,sex"), make_upload_line(1)]
    files = [
        line_ending.join([header, *rng.sample(lines, len(lines))])
        + rng.choice(["", line_ending])
        for header in headers
        for line_ending in ("\n", "\r\n")
    ]
    return [None, "", BOM, "\n\n", UPLOAD_HEADER, files[0], *files]
