"""Helpers for building small test corpora from synthetic words."""

import random

from pyspark.sql import DataFrame, SparkSession

from needscope.runtime import create_small_dataframe

_SYLLABLES = ["ka", "lo", "mi", "ren", "su", "té", "ño", "va", "zü", "dor", "pe", "qui"]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")
