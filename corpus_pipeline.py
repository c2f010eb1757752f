"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but the last
return the document schema: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Extra columns pass
through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.llm import mixing, near_duplicates, packing, queries, repeats, toxicity
from needscope.llm.scratch import ScratchDirectory, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the ``labels`` table. Null texts are kept."""
    chain = queries.fit_toxicity_chain(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_flagged(docs, chain, "toxic")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a similarity threshold of 0.8 on five-word shingles.

    Keeps one row, with the smallest id, per duplicate cluster. Documents without words are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of passages of 100 bytes or more. Rows left empty are kept."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to two times and keeps its id."""
    return mixing.apply_mix(docs, queries.build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ``ids`` into chunks with a ``sequence_id`` and ``offset``. Null text counts as empty."""
    return packing.pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with ScratchDirectory(spark, "corpus-pipeline") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir), "training-sequences")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), arguments.corpus
    ).write.parquet(arguments.output)
