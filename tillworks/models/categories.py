"""Predict a product's standard category from its name using naive Bayes over word tokens.

The model is a DataFrame with one row per word, so it scales to any vocabulary size.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import first_match
from tillworks.functions.labels import STANDARD_CATEGORIES
from tillworks.operators.joins import lookup

TEST_SPLIT_MODULUS = 5

# Smoothing pseudocount per word, distributed according to the category priors. A brand or model
# code seen only once has little effect on the score, and an unseen word has none.
PRIOR_PSEUDOCOUNT = 2

# Log ratios are stored as fixed-point integers so that identical names get identical scores.
_LOG_RATIO_SCALE = 1e6

_WORD_PATTERN = r"[\p{L}\p{N}]++"


def with_train_test_split(products: DataFrame) -> DataFrame:
    """Add a ``split`` column: ``train``, ``test``, or ``unlabelled`` for non-standard categories."""
    holdout_conditions = {
        "unlabelled": ~F.col("category").isin(*STANDARD_CATEGORIES),
        "test": F.col("product_id") % TEST_SPLIT_MODULUS == 0,
    }
    return products.withColumn(
        "split", first_match(holdout_conditions).otherwise("train")
    )


def predict_categories(products: DataFrame) -> DataFrame:
    """Fit on the ``train`` split and return a prediction and ``confidence`` for every product."""
    products = with_train_test_split(products)
    product_columns = ["product_id", "category", "split"]
    class_counts = (
        products.filter("split = 'train'")
        .agg(*map(_count_category, STANDARD_CATEGORIES))
        .first()
    )
    if sum(class_counts) == 0:
        return products.selectExpr(
            *product_columns,
            "string(NULL) AS predicted_category",
            "double(NULL) AS confidence"
        )
    priors = {
        category: (count + 1) / (sum(class_counts) + len(class_counts))
        for category, count in zip(STANDARD_CATEGORIES, class_counts)
    }

    name_words = F.array_distinct(
        F.regexp_extract_all(F.lower("name"), F.lit(_WORD_PATTERN), 0)
    )
    words = products.select(*product_columns, F.explode_outer(name_words).alias("word"))
    model = (
        words.filter("split = 'train'")
        .groupBy("word")
        .agg(
            *(
                _log_likelihood_ratio(category, prior)
                for category, prior in priors.items()
            )
        )
    )
    scores = (
        lookup(words, model, "word", "left", spread_by="product_id")
        .groupBy(product_columns)
        .agg(*(_log_score(category, prior) for category, prior in priors.items()))
    )
    max_score = F.greatest(*priors)
    predicted = first_match(
        {category: F.col(category) == max_score for category in priors}
    )
    confidence = 1 / sum(F.exp(F.col(category) - max_score) for category in priors)
    return scores.select(
        *product_columns,
        predicted.alias("predicted_category"),
        confidence.alias("confidence")
    )


def _count_category(category: str) -> Column:
    return F.count_if(F.col("category") == category)


def _log_likelihood_ratio(category: str, prior: float) -> Column:
    """Return an aggregate for a word's smoothed, fixed-point log-likelihood ratio in a category."""
    lift = (_count_category(category) / prior + PRIOR_PSEUDOCOUNT) / (
        F.count("*") + PRIOR_PSEUDOCOUNT
    )
    return (F.ln(lift) * _LOG_RATIO_SCALE).cast("bigint").alias(category)


def _log_score(category: str, prior: float) -> Column:
    return (F.zeroifnull(F.sum(category)) / _LOG_RATIO_SCALE + log(prior)).alias(
        category
    )
