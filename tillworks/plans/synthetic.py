"""Generate dirty test data of any size, with a known distribution of defects.

Every value is derived from a hash of the seed and the row id, so the output is deterministic
regardless of partitioning. All names and emails are fictitious and use reserved example domains.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import SUSPECT_DATES
from tillworks.functions.draws import RandomSampler
from tillworks.functions.emails import DENIED_EMAILS
from tillworks.functions.labels import capitalized
from tillworks.functions.money import round_to_cents
from tillworks.operators.running import number_rows
from tillworks.schema import EXPORTS, Datasets
from tillworks.sources.csv_files import MAX_FILES, write_exports
from tillworks.sources.scratch import materialize

DEFAULT_SEED = 42

# Sampling weights for each kind of value, out of 20.
EMAIL_KIND_WEIGHTS = {"missing": 3, "invalid": 2, "borderline": 2, "valid": 13}
DATE_KIND_WEIGHTS = {
    "missing": 2,
    "odd": 2,
    "loose": 2,
    "future": 2,
    "ancient": 2,
    "recent": 10,
}
CATEGORY_SPELLING_WEIGHTS = {
    "Electronics": 5,
    "electronics": 4,
    "ELECTRONICS": 1,
    "Books": 2,
    "books": 2,
    "BOOKS": 1,
    "Home": 2,
    "home": 2,
    "HOME": 1,
}

# Edge cases for email validation: the first two fail and the others pass.
BORDERLINE_EMAILS = (
    "user@example",
    "user@example.c",
    "user@example.co.uk",
    "user+tag@example.com",
    "user.tag@example.com",
    "user_tag@example.com",
)

# Sampling weights for dates with an unpadded field or a two-digit year.
LOOSE_DATE_WEIGHTS = {
    "2024-1-5": 2,
    "24-01-15": 1,
    "2024-1-15": 1,
    "2024-01-5": 1,
    "24-1-5": 1,
}

PRICE_RANGE = (5, 1000)
AMOUNT_RANGE = (10, 500)
ANCIENT_YEAR = 1800
RECENT_YEARS = 10

# Probability of an exact duplicate and, for rows without one, of a near duplicate.
EXACT_DUPLICATE_RATE = 0.05
NEAR_DUPLICATE_RATE = 0.03

# Target rows per task, unless that would leave cores idle or produce too many files.
ROWS_PER_TASK = 1_000_000

_SYLLABLES = "".join(
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
)
_DOMAINS = ("example.com", "example.net", "example.org")


def _random_word(sampler: RandomSampler, label: str, num_syllables: int) -> Column:
    max_index = len(_SYLLABLES) // 2 - 1
    indices = (
        sampler.integer(f"{label} {i}", 0, max_index) for i in range(num_syllables)
    )
    return F.concat(
        *(F.substring(F.lit(_SYLLABLES), index * 2 + 1, 2) for index in indices)
    )


def _generate_sequence(spark: SparkSession, count: int, name: str) -> DataFrame:
    """Generate the integers from 1 to ``count``, ordered across partitions."""
    num_tasks = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=min(num_tasks, MAX_FILES)).toDF(name)


def _select_by_kind(kind: str, values: Mapping[str, Column]) -> Column:
    """Return the value for each row's kind as a string, or null if the kind is unmapped."""
    return F.coalesce(
        *(
            F.when(F.col(kind) == name, value.cast("string"))
            for name, value in values.items()
        )
    )


def _random_recent_date(sampler: RandomSampler, label: str, today: date) -> Column:
    start_date = date(today.year - RECENT_YEARS, today.month, 1) + timedelta(
        today.day - 1
    )
    return sampler.day(label, start_date, today)


def _generate_customer_id(seed: int, row_no: str) -> Column:
    return RandomSampler(seed, row_no).uuid("customer")


def generate_customers(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers numbered from 1, with any email defect labelled in ``email_kind``."""
    sampler = RandomSampler(seed, "row_no")
    base_df = _generate_sequence(spark, count, "row_no").withColumns(
        {
            "given": _random_word(sampler, "given name", 2),
            "family": _random_word(sampler, "family name", 3),
            "domain": sampler.choice("domain", _DOMAINS),
            "email_kind": sampler.weighted("email kind", EMAIL_KIND_WEIGHTS),
        }
    )
    emails_by_kind = {
        "invalid": sampler.choice("email", DENIED_EMAILS),
        "borderline": sampler.choice("email", BORDERLINE_EMAILS),
        "valid": F.concat(
            "given", F.lit("."), "family", "row_no", F.lit("@"), "domain"
        ),
    }
    return base_df.withColumns(
        {
            "customer_id": _generate_customer_id(seed, "row_no"),
            "name": F.concat_ws(" ", capitalized("given"), capitalized("family")),
            "email": _select_by_kind("email_kind", emails_by_kind),
        }
    ).select("row_no", *EXPORTS.customers.columns, "email_kind")


def generate_products(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate products with ids from 1, one-word names and inconsistently cased categories."""
    sampler = RandomSampler(seed, "product_id")
    df = _generate_sequence(spark, count, "product_id").withColumns(
        {
            "name": _random_word(sampler, "product name", 5),
            "category": sampler.weighted("category", CATEGORY_SPELLING_WEIGHTS),
            "price": sampler.uniform("price", *PRICE_RANGE),
        }
    )
    return df.withColumns(
        {"name": capitalized("name"), "price": round_to_cents("price")}
    )


def _generate_base_transactions(
    spark: SparkSession, sizes: Datasets[int], seed: int, today: date
) -> DataFrame:
    """Generate transactions that reference their customer and product by 1-based row number."""
    sampler = RandomSampler(seed, "row_no")
    df = _generate_sequence(spark, sizes.transactions, "row_no").withColumns(
        {
            "transaction_id": sampler.uuid("transaction"),
            "customer_no": sampler.integer("buyer", 1, max(1, sizes.customers)),
            "product_no": sampler.integer("article", 1, max(1, sizes.products)),
            "amount": sampler.uniform("amount", *AMOUNT_RANGE),
            "date_kind": sampler.weighted("date kind", DATE_KIND_WEIGHTS),
        }
    )
    dates_by_kind = {
        "odd": sampler.choice("date", SUSPECT_DATES),
        "loose": sampler.weighted("date", LOOSE_DATE_WEIGHTS),
        "future": sampler.day("date", today + timedelta(1), today + timedelta(365)),
        "ancient": F.make_date(
            F.lit(ANCIENT_YEAR),
            sampler.integer("month", 1, 12),
            sampler.integer("day", 1, 28),
        ),
        "recent": _random_recent_date(sampler, "date", today),
    }
    return df.withColumns(
        {
            "amount": round_to_cents("amount"),
            "date": _select_by_kind("date_kind", dates_by_kind),
        }
    )


def generate_transactions(
    customers: DataFrame,
    products: DataFrame,
    count: int,
    today: date,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate transactions with foreign keys sampled uniformly from the parent tables.

    Each parent needs a unique, sortable ``row_no``. Uniform sampling needs no skew handling:
    a parent either has many keys or is small enough to broadcast.
    """

    def build_id_lookup(parent_df: DataFrame, name: str) -> DataFrame:
        ids = parent_df.select("row_no", f"{name}_id")
        return materialize(number_rows(ids, ["row_no"], f"{name}_no").drop("row_no"))

    customer_ids = build_id_lookup(customers, "customer")
    product_ids = build_id_lookup(products, "product")
    sizes = Datasets(customer_ids.count(), product_ids.count(), count)
    return (
        _generate_base_transactions(customers.sparkSession, sizes, seed, today)
        .join(product_ids, "product_no", "left")
        .join(customer_ids, "customer_no", "left")
        .select("row_no", *EXPORTS.transactions.columns, "date_kind")
    )


def inject_duplicates(
    transactions: DataFrame, date_column: str, today: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add one duplicate after some transactions, and tag all rows with ``kind`` and ``source_id``.

    An ``exact`` duplicate equals its ``original``. A ``near`` one has a new id and a recent date.
    """
    sampler = RandomSampler(seed, "source_id")
    kinds = (
        F.when(
            sampler.uniform("exact copy") < EXACT_DUPLICATE_RATE,
            F.lit(["original", "exact"]),
        )
        .when(
            sampler.uniform("near copy") < NEAR_DUPLICATE_RATE,
            F.lit(["original", "near"]),
        )
        .otherwise(F.lit(["original"]))
    )
    source_df = transactions.select(F.col("transaction_id").alias("source_id"), "*")
    date_type = transactions.schema[date_column].dataType
    overrides = {
        "transaction_id": sampler.uuid("near copy"),
        date_column: _random_recent_date(sampler, "date of near copy", today).cast(
            date_type
        ),
    }
    is_near_duplicate = F.col("kind") == "near"
    return source_df.withColumn("kind", F.explode(kinds)).withColumns(
        {
            name: F.when(is_near_duplicate, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def generate_exports(
    spark: SparkSession, sizes: Datasets[int], today: date, seed: int = DEFAULT_SEED
) -> Datasets[DataFrame]:
    """Generate the three exports with matching foreign keys.

    Each duplicate transaction directly follows its original. Parent ids are derived from row
    numbers, so no join is needed.
    """
    transactions = _generate_base_transactions(spark, sizes, seed, today).withColumns(
        {
            "customer_id": _generate_customer_id(seed, "customer_no"),
            "product_id": F.col("product_no"),
        }
    )
    sort_key = F.col("row_no") * 2 + (F.col("kind") != "original").cast("int")
    return Datasets(
        generate_customers(spark, sizes.customers, seed),
        generate_products(spark, sizes.products, seed).withColumn(
            "row_no", F.col("product_id")
        ),
        inject_duplicates(transactions, "date", today, seed).withColumn(
            "row_no", sort_key
        ),
    )


def write_test_exports(
    spark: SparkSession,
    folder: str,
    sizes: Datasets[int],
    today: date,
    seed: int = DEFAULT_SEED,
) -> Datasets[str]:
    """Overwrite the three CSV exports under ``folder`` with synthetic data and return their paths.

    Rows are generated in order, so writing them needs no shuffle.
    """
    return write_exports(
        generate_exports(spark, sizes, today, seed), folder, order=None
    )
