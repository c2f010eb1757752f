"""Toxicity filtering: fit a classifier chain on a bounded labelled sample, then score each document's full text."""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from needscope.llm.chains import CategoryClassifier, fit_chain, predict_probabilities
from needscope.llm.scratch import ScratchDirectory
from needscope.llm.tasks import Rows, map_rows
from needscope.runtime import create_small_dataframe

MAX_EXAMPLES = 20_000
MAX_VOCABULARY = 100_000
MAX_MODEL_WORDS = 1_000

_WORD = re.compile(r"\w{1,40}|[^\w\s]{2,4}")
_STEM_LENGTH = 5
_RECURRENCE_WINDOW = 200


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_vocabulary: int = MAX_VOCABULARY,
    max_model_words: int = MAX_MODEL_WORDS,
    folds: int = 4,
    penalty: float = 3.0,
) -> list[CategoryClassifier]:
    """Fit a classifier chain over ``categories``, in order. Each is a 0/1 column of ``labels``, keyed by ``doc_id``.

    To bound memory, training uses at most ``max_examples`` labelled documents, sampled by id hash, and the
    ``max_vocabulary`` terms with the highest document frequency. Identical texts are assigned to the same fold.

    A null label excludes a document from that category only. Duplicate labels resolve to their maximum, and
    documents are deduplicated by id. Labels with no matching document are ignored. A category that lacks positive
    or negative examples, as with empty input, gets a model that flags nothing.
    """
    spark = docs.sparkSession
    max_labels = F.array(*(F.max(F.col(name).cast("int")) for name in categories))
    labelled = (
        labels.groupBy("doc_id")
        .agg(max_labels.alias("truth"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Downsample before the limit, so that thousands of tasks do not each return max_examples candidates.
    id_hash = F.xxhash64("doc_id")
    modulus = max(labelled.count() // (2 * max_examples), 1)
    sample = (
        labelled.filter(id_hash % modulus == 0)
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
        .collect()
    )
    example_ids = create_small_dataframe(
        spark, list(enumerate(row.doc_id for row in sample)), "example int, doc_id long"
    )
    label_matrix = (
        np.array([row.truth for row in sample], float)
        .reshape(-1, len(categories))
        .clip(0, 1)
    )

    def extract_row_terms(rows: Rows) -> Rows:
        return (
            (example_id, fold, list(extract_terms(text)))
            for example_id, fold, text in rows
        )

    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(example_ids), "doc_id"
    )
    sampled_docs = sampled_docs.groupBy("example").agg(F.min("text").alias("text"))
    sampled_docs = sampled_docs.select(
        "example", F.pmod(F.hash("text"), F.lit(folds)).alias("fold"), "text"
    )
    with ScratchDirectory(spark, "toxicity") as scratch:
        examples = scratch.table(
            map_rows(
                sampled_docs,
                extract_row_terms,
                "example int, fold int, words array<string>",
            )
        )
        fold_ids = np.array(
            [fold for _, fold in sorted(examples.select("example", "fold").collect())],
            int,
        )
        category_labels = dict(zip(categories, label_matrix.T))
        fit = partial(
            fit_chain,
            labels=category_labels,
            folds=fold_ids,
            penalty=penalty,
            max_words=max_model_words,
        )
        return _fit_on_executor(_build_postings(examples, max_vocabulary), fit)


def classify_text(chain: Sequence[CategoryClassifier], text: Column | str) -> Column:
    """Return a struct column with one field per category, each containing ``probability`` and ``flagged``.

    The text is never truncated. A null text is treated as empty and gets the baseline probability of a text
    with no features. A probability equal to the threshold is not flagged.
    """
    prediction_schema = StructType(
        [
            StructField("probability", DoubleType()),
            StructField("flagged", BooleanType()),
        ]
    )

    @F.arrow_udf(
        StructType(
            [
                StructField(classifier.category, prediction_schema)
                for classifier in chain
            ]
        )
    )
    def classify_batch(texts: pa.Array) -> pa.Array:
        scores = np.array(
            [
                predict_probabilities(chain, extract_terms(item.as_py()))
                for item in texts
            ]
        ).reshape(-1, len(chain))
        predictions = [
            pa.StructArray.from_arrays(
                [probabilities, probabilities > classifier.threshold],
                prediction_schema.names,
            )
            for classifier, probabilities in zip(chain, scores.T)
        ]
        return pa.StructArray.from_arrays(
            predictions, [classifier.category for classifier in chain]
        )

    return classify_batch(text)


def drop_flagged(
    docs: DataFrame, chain: Sequence[CategoryClassifier], category: str
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` is not flagged for ``category``, keeping duplicates and all columns."""
    return docs.filter(~classify_text(chain, "text")[category]["flagged"])


def extract_terms(text: str | None) -> set[str]:
    """Return the distinct lowercased words and symbol sequences in a text. Overlong ones are split into chunks.

    Longer words also emit a stem feature, such as ``idiot-``, so that the model generalizes across inflections.
    A stem that repeats, at least once per 200 words on average, also emits ``idiot+``. This distinguishes
    frequent use of a term from an occasional mention in a long text.
    """
    tokens = _WORD.findall((text or "").lower())
    words = set(tokens)
    stem_counts = Counter(word[:_STEM_LENGTH] for word in tokens)
    min_count = max(2, len(tokens) / _RECURRENCE_WINDOW)
    frequent_stems = {
        stem + "+" for stem, count in stem_counts.items() if count >= min_count
    }
    return (
        words
        | frequent_stems
        | {word[:_STEM_LENGTH] + "-" for word in words if len(word) > _STEM_LENGTH}
    )


def _build_postings(examples: DataFrame, max_vocabulary: int) -> DataFrame:
    """Build an inverted index from the most frequent terms to the examples that contain them."""
    occurrences = examples.select("example", F.explode("words").alias("word"))
    doc_frequencies = occurrences.groupBy("word").count().filter("count > 1")
    vocabulary = doc_frequencies.orderBy(F.desc("count"), "word").limit(max_vocabulary)
    posting_list = F.sort_array(F.collect_list("example")).alias("holders")
    return (
        occurrences.join(F.broadcast(vocabulary), "word", "left_semi")
        .groupBy("word")
        .agg(posting_list)
    )


def _fit_on_executor(
    postings: DataFrame,
    fit: Callable[[dict[str, np.ndarray]], list[CategoryClassifier]],
) -> list[CategoryClassifier]:
    """Run ``fit`` on an executor, so that only the model is collected.

    Falls back to the driver if Spark schedules no task, which can happen when ``postings`` is empty.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [
            (word.as_py(), ids.values.to_numpy())
            for batch in batches
            for word, ids in zip(*batch.columns)
        ]
        chain = fit(dict(sorted(entries, key=itemgetter(0))))
        yield pa.record_batch(
            {"link": [json.dumps(vars(classifier)) for classifier in chain]}
        )

    classifier_rows = (
        postings.repartition(1).mapInArrow(fit_partition, "link string").collect()
    )
    return [
        CategoryClassifier(**json.loads(row.link)) for row in classifier_rows
    ] or fit({})
