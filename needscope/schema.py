"""Registry table schemas, and the constants and labels shared by all reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The deprivation flags in flag-number order; 1 means deprived.
FLAGS = tuple(f"i{number}" for number in range(1, 16))

# The domains of the poverty index and the flags that belong to each.
DOMAINS = {
    "education": FLAGS[0:4],
    "childhood": FLAGS[4:6],
    "work": FLAGS[6:8],
    "health": FLAGS[8:10],
    "housing": FLAGS[10:15],
}

# The default official tiers, poorest first. A registry's vocabulary can override them.
TIERS = ("A – Acute", "B – Strained", "C – Exposed", "D – Secure")


@dataclass(frozen=True)
class Vocabulary:
    """The labels that reports look for. A registry with others states them in its ``vocabulary.json``.

    Attributes:
        tiers: The official tiers from poorest to best off.
        covered: How many of them, from the first, social programmes cover.
        urban: The ``area_type`` of towns.
        rural: The ``area_type`` of the countryside.
        placeholder: The name a municipality carries until its official code is assigned.
    """

    tiers: Sequence[str] = TIERS
    covered: int = 2
    urban: str = "Urban"
    rural: str = "Rural"
    placeholder: str = "Pending code"

    def tier_columns(self, prefix: str) -> dict[str, str]:
        """Map letter-suffixed column names, such as ``tier_a``, to tier labels in order."""
        return {
            f"{prefix}_{letter}": tier
            for letter, tier in zip(ascii_lowercase, self.tiers)
        }


# Person attributes that arrive as codes and are decoded using the code book.
PERSON_FIELDS = ("sex", "literacy", "education", "pension", "activity")

# A person with at least this many deprivations counts as poor.
POVERTY_CUTOFF = 3

MAX_AGE = 120

FACT_TABLE = "survey_facts"
EXTRACT_TABLE = "registry_extract"

# Dimension NAME is stored as table dim_NAME and keyed by column NAME_sk.
DIMENSIONS = ("municipality", "person", "tier", "area", "period")
STAR_TABLES = (FACT_TABLE, *(f"dim_{name}" for name in DIMENSIONS))
DIMENSION_KEYS = tuple(f"{name}_sk" for name in DIMENSIONS)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT, _TIME = StringType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    FACT_TABLE: _build_schema(
        record_id=_LONG,
        **dict.fromkeys(DIMENSION_KEYS, _LONG),
        **dict.fromkeys(FLAGS, _INT),
        score=_DOUBLE,
        is_poor=_INT,
        stored_cluster=_INT,
    ),
    "dim_municipality": _build_schema(
        municipality_sk=_LONG,
        municipality_code=_TEXT,
        department_code=_TEXT,
        department=_TEXT,
        municipality=_TEXT,
        entity_type=_TEXT,
        longitude=_DOUBLE,
        latitude=_DOUBLE,
    ),
    "dim_person": _build_schema(
        person_sk=_LONG,
        sex=_TEXT,
        age=_INT,
        literacy=_TEXT,
        education=_TEXT,
        pension=_TEXT,
        activity=_TEXT,
    ),
    "dim_tier": _build_schema(
        tier_sk=_LONG, tier_number=_INT, tier_level=_INT, tier=_TEXT, subtier=_TEXT
    ),
    "dim_area": _build_schema(
        area_sk=_LONG, area_code=_TEXT, area=_TEXT, area_type=_TEXT
    ),
    "dim_period": _build_schema(
        line_no=_LONG, period_sk=_LONG, survey_year=_INT, survey_month=_INT
    ),
    EXTRACT_TABLE: _build_schema(
        change_id=_LONG,
        record_id=_LONG,
        updated_at=_TIME,
        received_at=_TIME,
        municipality_code=_TEXT,
        area_code=_TEXT,
        subtier=_TEXT,
        survey_year=_TEXT,
        sex=_TEXT,
        age=_TEXT,
        literacy=_TEXT,
        education=_TEXT,
        pension=_TEXT,
        activity=_TEXT,
        **dict.fromkeys(FLAGS, _TEXT),
        remarks=_TEXT,
    ),
    "upload_files": _build_schema(
        file_id=_LONG, file_name=_TEXT, uploaded_at=_TIME, csv_text=_TEXT
    ),
    "indicator_catalog": _build_schema(
        indicator_code=_TEXT, indicator_label=_TEXT, indicator_domain=_TEXT
    ),
    "code_book": _build_schema(field_name=_TEXT, field_code=_TEXT, meaning=_TEXT),
}

# Row schema of the files uploaded by field offices.
UPLOAD_SCHEMA = _build_schema(
    record_id=_LONG,
    municipality=_TEXT,
    tier=_TEXT,
    sex=_TEXT,
    age=_INT,
    survey_year=_INT,
    **dict.fromkeys(FLAGS, _INT),
)
