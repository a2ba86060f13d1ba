"""Suggest fixes, for manual review, to records that cleaning drops or does not standardize.

No data is modified: the cleaning rules stay strict, and the fixes belong in the source systems.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import first_match
from tillworks.functions.emails import is_denied_email, is_valid_email, repair_email
from tillworks.functions.labels import (
    STANDARD_CATEGORIES,
    normalize_text,
    standard_spelling,
)
from tillworks.functions.money import exact_sum, to_report_amount
from tillworks.operators.dedup import keep_first
from tillworks.operators.joins import lookup
from tillworks.plans import cleaning, quality


def suggest_category_corrections(raw_products: DataFrame) -> DataFrame:
    """Suggest corrections for category spellings that cleaning does not standardize.

    Ignoring case, accents, spaces and punctuation, a spelling must be within edit distance 1 of a
    standard category or, failing that, equal to a more frequent spelling. ``basis`` is ``standard``
    or ``commoner``, respectively.
    """
    spellings = (
        quality.count_rows_by_spelling(raw_products)
        .filter(~standard_spelling("spelling").isin(*STANDARD_CATEGORIES))
        .withColumn(
            "plain", F.regexp_replace(normalize_text("spelling"), r"[^\p{L}\p{N}]", "")
        )
        .filter("plain != ''")
    )
    frequency_sort_key = F.struct(F.negative("row_count"), "spelling")
    top_spellings = spellings.groupBy("plain").agg(
        F.min(frequency_sort_key)["spelling"].alias("commonest")
    )
    standard_match = first_match(
        {
            name: F.levenshtein("plain", F.lit(name.lower()), 1) >= 0
            for name in STANDARD_CATEGORIES
        }
    )
    return (
        lookup(spellings, top_spellings, "plain", spread_by="spelling")
        .select(
            "spelling",
            "row_count",
            F.coalesce(standard_match, "commonest").alias("proposed_category"),
            F.when(standard_match.isNotNull(), "standard")
            .otherwise("commoner")
            .alias("basis"),
        )
        .filter("proposed_category != spelling")
    )


def suggest_email_repairs(raw_customers: DataFrame) -> DataFrame:
    """Suggest rule-based repairs for invalid emails, excluding denylisted form placeholders.

    ``taken_by`` is the first ``row_no`` already using the repaired address, or null if none does.
    """
    customers = cleaning.convert_customers(raw_customers)
    repaired_df = (
        customers.filter(~is_valid_email("email") & ~is_denied_email("email"))
        .withColumn("repaired_email", repair_email("email"))
        .filter(is_valid_email("repaired_email"))
    )
    existing_emails = (
        customers.filter(is_valid_email("email"))
        .groupBy(F.col("email").alias("repaired_email"))
        .agg(F.min("row_no").alias("taken_by"))
    )
    return lookup(
        repaired_df, existing_emails, "repaired_email", "left", spread_by="row_no"
    ).select("row_no", "customer_id", "email", "repaired_email", "taken_by")


def find_product_aliases(
    raw_products: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Return the product ids dropped as duplicates of ``kept_product_id`` by name and category.

    Their cleaned transactions become orphans. ``transaction_count`` and ``amount_total`` show what
    remapping them to the kept id would recover.
    """

    def select_natural_key_and_id(products: DataFrame, id_alias: str) -> DataFrame:
        complete_df = products.dropna(subset=["product_id", "name", "category"])
        natural_key = F.struct("name", "category").alias("article")
        return complete_df.select(natural_key, F.col("product_id").alias(id_alias))

    converted_df = cleaning.convert_products(raw_products)
    aliases = lookup(
        select_natural_key_and_id(
            keep_first(converted_df, ["product_id"]), "product_id"
        ),
        select_natural_key_and_id(
            cleaning.clean_products(raw_products), "kept_product_id"
        ),
        "article",
        spread_by="product_id",
        sample_from=select_natural_key_and_id(converted_df, "product_id"),
    )
    product_sales = (
        cleaning.clean_transactions(raw_transactions)
        .groupBy("product_id")
        .agg(F.count("*").alias("purchases"), exact_sum("amount").alias("spend"))
    )
    return (
        aliases.filter("product_id != kept_product_id")
        .join(product_sales, "product_id", "left")
        .select(
            "product_id",
            "kept_product_id",
            "article.*",
            F.zeroifnull("purchases").alias("transaction_count"),
            to_report_amount("spend").alias("amount_total"),
        )
    )
