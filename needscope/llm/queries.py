"""Corpus queries. Each takes a Spark session and an input folder and applies an operator to its tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.llm import (
    mixing,
    near_duplicates,
    neighbours,
    packing,
    repeats,
    tokens,
    toxicity,
    url_rules,
    warc,
)
from needscope.llm.chains import CategoryClassifier
from needscope.llm.signatures import SignatureScheme
from needscope.llm.tasks import encode_utf8
from needscope.runtime import create_small_dataframe, new_work_dir

# URL filtering rules for the crawl, as (verdict, host, path).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``query_step``."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % query_step == 0),
        k,
    )


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame) -> list[CategoryClassifier]:
    """Train a classifier chain on ``labels``: first spam (defined as low quality), then toxic."""
    category_labels = labels.select(
        "doc_id", (1 - F.col("quality")).alias("spam"), "toxic"
    )
    return toxicity.train(docs, category_labels, ["spam", "toxic"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is flagged as toxic."""
    docs = read_table(spark, folder, "documents")
    chain = fit_toxicity_chain(docs, read_table(spark, folder, "labels"))
    return docs.select(
        "doc_id", toxicity.classify_text(chain, "text").alias("found")
    ).select(
        "doc_id",
        F.col("found.toxic.flagged").alias("toxic"),
        F.col("found.toxic.probability").alias("toxic_probability"),
        F.col("found.spam.probability").alias("spam_probability"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on repeated 100-byte substrings, and a SHA-256 of the remaining bytes."""
    docs_with_spans = repeats.repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    text = F.col("document.text")
    spans = F.col("spans")
    return docs_with_spans.select(
        "document.doc_id",
        F.length(encode_utf8(text)).cast("long").alias("n_bytes"),
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(repeats.remaining_bytes(text, spans), 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, folder, "documents"), SignatureScheme(2, 0.8)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and the rule it matched. Unmatched pages are allowed."""
    rules = create_small_dataframe(
        spark, SITE_RULES, "verdict string, host string, path string"
    )
    return url_rules.apply_url_rules(read_table(spark, folder, "pages"), rules)


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory ``output_dir``, then read back the record metadata."""
    output_dir = output_dir or new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), output_dir)
    headers = F.col("headers")
    damage = F.col("damage")
    corruption_error = F.raise_error(
        F.concat_ws(" ", "archive", F.lit("was written with damage:"), damage)
    )
    return warc.read_archives(spark, output_dir).select(
        headers["warc-page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.when(damage.isNull(), F.col("record_type"))
        .otherwise(corruption_error)
        .alias("record_type"),
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into checksummed pieces that fit a sequence. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or Path(os.environ["TOKENIZER_DIR"]).resolve().as_uri()
    pieces = tokens.tokenize_documents(
        docs,
        f"{resolved_dir}/{TOKENIZER_FILE}",
        EOS_TOKEN_ID,
        SEQUENCE_TOKENS,
        by_word=True,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packing_plan(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and an offset within it."""
    pieces = build_training_pieces(
        read_table(spark, folder, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Compute per-document copy counts for a mix 1.5 times the corpus size, cycling source weights 5, 2 and 1."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = build_mix_plan(read_table(spark, folder, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
