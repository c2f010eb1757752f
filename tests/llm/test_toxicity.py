"""Test classifier chain accuracy on held-out documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from needscope.llm import toxicity
from needscope.llm.chains import fit_chain, predict_probabilities
from needscope.runtime import create_small_dataframe
from tests.llm.corpora import documents, generate_text

# Synthetic toxic terms.
INSULTS = ["blorf", "snarg", "grubnik"]
THREATS = ["smitefist", "doomkick"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def test_classifies_held_out_documents_and_handles_edge_cases(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(900):
        insult = int(rng.random() < 0.15)
        threat = int(rng.random() < 0.1)
        toxic_terms = rng.choices(INSULTS, k=insult) + rng.choices(THREATS, k=threat)
        rows.append(
            (
                doc_id,
                " ".join(
                    [generate_text(rng, 30), *toxic_terms, generate_text(rng, 10)]
                ),
            )
        )
        labels.append((doc_id, insult, threat, insult | threat))
    train_labels = [
        *labels[:600],
        labels[0],
        (1, None, None, None),
        (600, None, None, None),
        (5000, 1, 1, 1),
        (None, 1, 1, 1),
    ]
    docs_df = documents(spark, [*rows, rows[0]])
    chain = toxicity.train(
        docs_df,
        create_small_dataframe(spark, train_labels, LABELS_SCHEMA),
        CATEGORIES,
        max_examples=550,
    )

    actual = (
        docs_df.filter("doc_id > 600")
        .select("doc_id", toxicity.classify_text(chain, "text"))
        .collect()
    )
    assert (
        sorted(
            (doc_id, *(pred.flagged for pred in predictions))
            for doc_id, predictions in actual
        )
        == labels[601:]
    )
    assert min(chain[-1].earlier_weights) > 1

    edge_cases = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "kalo"),
        (3, generate_text(rng, 50_000) + " SNARG!"),
    ]
    filtered_df = toxicity.drop_flagged(
        documents(spark, edge_cases).withColumn("toxic", F.lit("mine")), chain, "toxic"
    )
    assert list(map(tuple, filtered_df.collect())) == [
        (*row, "mine") for row in edge_cases[:4]
    ]


def test_distinguishes_low_from_high_toxic_term_frequency(spark):
    rng, rows, labels = random.Random(1), [], []
    cases = [(1, 150, 3), (0, 150, 1), (0, 900, 3), (0, 150, 0), (1, 900, 12)]
    for doc_id in range(500):
        toxic, length, insult_count = cases[doc_id % len(cases)]
        rows.append(
            (
                doc_id,
                " ".join([generate_text(rng, length), *INSULTS[:1] * insult_count]),
            )
        )
        labels.append((doc_id, toxic))
    docs_df = documents(spark, rows)
    chain = toxicity.train(
        docs_df,
        create_small_dataframe(spark, labels[:400], "doc_id long, toxic int"),
        ["toxic"],
    )
    filtered_df = toxicity.drop_flagged(docs_df.filter("doc_id >= 400"), chain, "toxic")
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id, toxic in labels[400:] if not toxic
    ]


def test_overfit_classifier_does_not_leak_labels_to_next_classifier():
    # Each word occurs in ten examples from a single fold, so it has no predictive value in other folds.
    labels = np.repeat(np.random.default_rng(0).integers(0, 2, 80), 10).astype(float)
    inverted_index = {
        f"w{group}": np.arange(10 * group, 10 * group + 10) for group in range(80)
    }
    first, second = fit_chain(
        inverted_index, {"a": labels, "b": labels}, np.arange(800) // 10 % 4, 0.3, 100
    )
    assert predict_probabilities([first], {f"w{labels.argmax() // 10}"})[0] > 0.8
    assert first.f1 < 0.7
    assert second.earlier_weights[0] < 1


def test_chain_trained_on_empty_input_flags_nothing(spark):
    chain = toxicity.train(
        documents(spark, []),
        create_small_dataframe(spark, [], LABELS_SCHEMA),
        CATEGORIES,
    )
    assert (
        toxicity.drop_flagged(documents(spark, [(1, "blorf")]), chain, "toxic").count()
        == 1
    )
    assert toxicity.drop_flagged(documents(spark, []), chain, "toxic").count() == 0
