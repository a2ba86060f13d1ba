"""Predict toxicity categories with a classifier chain (Read et al., ECML 2009).

Each category has a sparse logistic model whose features are word presence and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for those
probabilities, so later models learn how reliable they are on unseen text.

The chain is fitted on a bounded sample. Scoring is a column expression and needs no shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import evaluate_once
from tillworks.llm.corpus import select_id_and_text, sanitize_text
from tillworks.llm.logistic import LinearModel, fit_chain
from tillworks.sources.scratch import materialized

MAX_TRAINING_ROWS = 20_000
VOCABULARY_SIZE = 100_000
STEM_LENGTH = 6

# Assumes that a false negative (toxic document kept) costs three times as much as a false positive.
THRESHOLD = 0.25

_MODELS_TYPE = (
    "array<struct<bias: double, words: map<string, double>, earlier: array<double>>>"
)


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category. The last category determines whether a document is rejected."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def probabilities(self, text: Column) -> Column:
        """Return an array column with the probability of each category."""
        models = F.from_json(
            F.lit(json.dumps([vars(model) for model in self.models])), _MODELS_TYPE
        )
        vocabulary = sorted({word for model in self.models for word in model.words})
        vocabulary_col = F.from_json(F.lit(json.dumps(vocabulary)), "array<string>")

        def append_prediction(
            terms: Column, previous_probs: Column, model: Column
        ) -> Column:
            contributions = F.concat(
                F.transform(terms, lambda word: F.try_element_at(model["words"], word)),
                F.zip_with(
                    previous_probs, model["earlier"], lambda prob, weight: prob * weight
                ),
            )
            margin = F.aggregate(
                contributions,
                model["bias"],
                lambda acc, x: acc + F.coalesce(x, F.lit(0)),
            )
            return F.concat(previous_probs, F.array(1 / (1 + F.exp(-margin))))

        return evaluate_once(
            F.array_intersect(_extract_terms(text), vocabulary_col),
            lambda terms: F.aggregate(
                models,
                F.array().cast("array<double>"),
                lambda previous_probs, model: append_prediction(
                    terms, previous_probs, model
                ),
            ),
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 4,
    max_rows: int = MAX_TRAINING_ROWS,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> ClassifierChain:
    """Fit a chain to ``labels``, which has a ``doc_id`` and a 0/1 column for each category.

    Samples at most ``max_rows`` labelled documents by a hash of their id, and collects an inverted
    index of their top ``vocabulary_size`` terms by document frequency to the driver.

    A null label excludes the document from that category's model. If duplicate labels conflict,
    the positive one takes precedence. A category with no positive examples is never predicted.
    """
    if folds < 2 or not categories:
        raise ValueError(
            "A chain needs a category, and two folds to hold predictions out"
        )
    flags = F.array(
        *(F.max(F.col(name).cast("int")).cast("double") for name in categories)
    )
    sampled_labels = (
        labels.dropna(how="all", subset=list(categories))
        .groupBy("doc_id")
        .agg(flags.alias("flags"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # Assign folds by text hash so duplicates of a held-out document cannot leak into training.
    examples = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.select(
        "doc_id",
        "flags",
        F.pmod(F.xxhash64("text"), F.lit(folds)).alias("fold"),
        _extract_terms(F.col("text")).alias("terms"),
    )
    with materialized(docs.sparkSession, examples) as sample:
        rows = sorted(
            sample.groupBy("doc_id", "flags").agg(F.min("fold").alias("fold")).collect()
        )
        postings = _build_inverted_index(
            sample, [row.doc_id for row in rows], vocabulary_size
        )

    targets = np.array([row.flags for row in rows], float).reshape(
        len(rows), len(categories)
    )
    models = fit_chain(postings, targets, np.array([row.fold for row in rows], int))
    return ClassifierChain(tuple(categories), tuple(models))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, one ``p_<category>`` per category, ``toxic`` and ``kept`` for each row.

    A row is toxic if the last category's probability exceeds the threshold, and kept otherwise.
    Null or empty text is scored as having no in-vocabulary words. Rows are scored independently,
    regardless of id, and empty input returns an empty result.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", chain.probabilities(F.col("text")).alias("p")
    )
    is_toxic = F.element_at("p", -1) > threshold
    return scored.select(
        "doc_id",
        *(F.col("p")[i].alias(f"p_{name}") for i, name in enumerate(chain.categories)),
        is_toxic.alias("toxic"),
        (~is_toxic).alias("kept"),
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, preserving all columns."""
    return docs.filter(
        F.element_at(chain.probabilities(sanitize_text()), -1) <= threshold
    )


def _extract_terms(text: Column) -> Column:
    """Extract the distinct lowercased letter sequences and their prefix stems.

    This makes matching insensitive to case and punctuation, and lets rare forms of a word share a
    feature with the common ones.
    """

    def add_stems(words: Column) -> Column:
        return F.array_union(
            words, F.transform(words, lambda word: word.substr(1, STEM_LENGTH))
        )

    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
    return evaluate_once(F.array_distinct(tokens), add_stems)


def _build_inverted_index(
    sample: DataFrame, doc_ids: Sequence[int], vocabulary_size: int
) -> dict[str, np.ndarray]:
    """Map each frequent term to the indices in ``doc_ids`` of the documents that contain it.

    Ids are converted to indices on the executors, as indices take a quarter of the space at the
    default sample size. The returned arrays are zero-copy views of the collected data.
    """
    doc_indices = np.arange(
        len(doc_ids), dtype=np.int16 if len(doc_ids) <= 2**15 else np.int32
    )
    index_lookup = pa.table(
        {"doc_id": pa.array(doc_ids, pa.int64()), "place": doc_indices}
    )
    top_terms = (
        sample.join(
            F.broadcast(sample.sparkSession.createDataFrame(index_lookup)), "doc_id"
        )
        .select("place", F.explode("terms").alias("word"))
        .groupBy("word")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
        .filter(F.size("places") > 1)
        .orderBy(F.size("places").desc(), "word")
        .limit(vocabulary_size)
        .toArrow()
    )
    postings = {}
    for batch in top_terms.to_batches():
        values = batch["places"].values.to_numpy()
        offsets = batch["places"].offsets.to_numpy()
        postings.update(zip(batch["word"].to_pylist(), np.split(values, offsets)[1:-1]))
    return postings
