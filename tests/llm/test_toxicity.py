"""Test the classifier chain's accuracy on held-out rows. The toxic examples are synthetic."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, corpus, random_text
from tillworks.llm import queries
from tillworks.llm.logistic import (
    LinearModel,
    fit_chain,
    fit_model,
    predict_out_of_fold,
)
from tillworks.llm.recipe import read_table
from tillworks.llm.toxicity import (
    ClassifierChain,
    drop_toxic,
    score_toxicity,
    train_chain,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark) -> ClassifierChain:
    rng = random.Random(9)
    benign_words = random_text(9, 300).split()
    rows = [*EDGE_CASE_ROWS]
    labels = [(1, 0, 0, 0), (2, None, None, None), (None, 1, 1, 1), (10, 0, 0, 0)]
    for doc_id in range(100, 700):
        insult = int(rng.random() < 0.15)
        threat = int(rng.random() < 0.1)
        words = rng.choices(benign_words, k=rng.randint(5, 60))
        words += [rng.choice(["dolt", "oaf"])] * insult + [
            rng.choice(["smite", "doom"])
        ] * threat
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, insult, threat if doc_id % 9 else None, insult | threat))
    return train_chain(
        corpus(spark, rows),
        spark.createDataFrame(labels * 2, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_recall_and_false_positive_rate_on_holdout(spark, snapshots):
    """Recall cannot reach 100%: some documents are labeled toxic but contain no toxic words, and
    low-resource languages have few training examples.
    """
    folder = str(snapshots / "sf0.1")
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    labels = labels.withColumn("spam", 1 - F.col("quality"))
    trained = train_chain(
        docs, labels.filter("doc_id % 2 = 0"), ["spam", "toxic"], max_rows=1500
    )
    holdout_df = labels.filter("doc_id % 2 = 1").select(
        "doc_id", F.col("toxic").alias("label")
    )
    scored_df = score_toxicity(docs, trained).join(holdout_df, "doc_id")
    positive_rates = dict(
        scored_df.groupBy("label").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.005


def test_report_scores_every_document(spark, snapshots):
    scores = queries.toxicity_scores(spark, str(snapshots / "sf0.001")).collect()
    assert len({row.doc_id for row in scores}) == len(scores) == 200
    assert all(row.kept != row.toxic == (row.p_toxic > 0.25) for row in scores)


def test_distinguishes_categories_and_uses_them_in_final_prediction(spark, chain):
    rows = [
        (1, "You OAF!!"),
        (2, "we smite, them"),
        (3, "a loaf"),
        (4, LONG_TEXT + " dolt"),
    ]
    scored_df = score_toxicity(corpus(spark, rows), chain)
    flags_df = scored_df.select(
        "doc_id", F.col("p_insult") > 0.5, F.col("p_threat") > 0.5, "toxic"
    )
    assert_rows_equal(
        flags_df,
        [
            (1, True, False, True),
            (2, False, True, True),
            (3, *[False] * 3),
            (4, True, False, True),
        ],
    )
    assert sum(chain.models[-1].earlier) > 1


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, chain):
    docs = corpus(spark, [*EDGE_CASE_ROWS, (20, "dolt"), (None, "doom")])
    filtered_df = drop_toxic(docs, chain)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert score_toxicity(corpus(spark, []), chain).isEmpty()


def test_chain_trained_without_labels_drops_nothing(spark):
    untrained = train_chain(
        corpus(spark, []), spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    assert drop_toxic(corpus(spark, [(1, "dolt")]), untrained).count() == 1


def test_column_expression_matches_chain_probabilities(spark):
    first = LinearModel(-1.0, {"a": 2.0}, ())
    second = LinearModel(0.5, {"b": -1.0}, (3.0,))
    chain = ClassifierChain(("x", "y"), (first, second))
    (row,) = score_toxicity(corpus(spark, [(1, "A a b")]), chain).collect()
    assert row.p_x == pytest.approx(1 / (1 + np.exp(-1)))
    assert row.p_y == pytest.approx(1 / (1 + np.exp(0.5 - 3 * row.p_x)))


def test_overfit_category_gets_low_downstream_weight():
    rng = np.random.default_rng(10)
    postings = {f"w{n}": np.flatnonzero(rng.random(200) < 0.1) for n in range(600)}
    labels = rng.integers(0, 2, 200).astype(float)
    folds = np.arange(200) % 4
    train_probs = fit_model(postings, [], labels).predict(postings, [], 200)
    assert np.mean((train_probs > 0.5) == labels) > 0.95
    assert (
        np.mean((predict_out_of_fold(postings, [], labels, folds) > 0.5) == labels)
        < 0.65
    )
    assert (
        fit_chain(postings, np.column_stack([labels, labels]), folds)[1].earlier[0] < 1
    )


def test_training_collects_two_bytes_per_posting(spark, monkeypatch):
    words = [first + second for first in "abcdefghij" for second in "klmnopqrst"]
    rows = [(2**40 + n, " ".join(words) + " dolt" * (n % 2)) for n in range(400)]
    labels = spark.createDataFrame(
        [(n, n % 2) for n, _ in rows], "doc_id long, toxic int"
    )
    df_class, collected = type(labels), []
    to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    (model,) = train_chain(corpus(spark, rows), labels, ["toxic"]).models
    assert list(model.words) == ["dolt"]
    assert 0 < sum(table.nbytes for table in collected) < 2.1 * len(rows) * len(words)


def test_fit_model_does_not_copy_all_postings():
    rng = np.random.default_rng(11)
    postings = {f"w{n}": np.flatnonzero(rng.random(1000) < 0.5) for n in range(8000)}
    labels = rng.integers(0, 2, 1000).astype(float)
    tracemalloc.start()
    try:
        fit_model(postings, [], labels)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < sum(rows.nbytes for rows in postings.values()) / 4
