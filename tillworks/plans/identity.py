"""Identity resolution: link customer IDs that belong to one person through shared emails."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import sum_where
from tillworks.functions.emails import is_valid_email
from tillworks.functions.money import exact_sum, to_report_amount
from tillworks.operators.components import connected_components, build_star_edges
from tillworks.operators.joins import lookup
from tillworks.plans import cleaning

# An email used by more IDs than this is treated as a shared till or office address, not personal.
MAX_IDS_PER_PERSONAL_EMAIL = 10


def build_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Assign each customer ID a ``cluster_id`` (the cluster's lowest ID) and ``cluster_size``.

    Two IDs are linked if they share a valid personal email, ignoring case. Clusters are the
    connected components of the resulting graph, with no limit on path length.
    """
    customers = cleaning.convert_customers(raw_customers).filter(
        "customer_id IS NOT NULL"
    )
    emails_df = (
        customers.filter(is_valid_email("email"))
        .select(F.lower("email").alias("email"), "customer_id")
        .distinct()
    )
    edges_df = build_star_edges(
        emails_df, "email", "customer_id", MAX_IDS_PER_PERSONAL_EMAIL
    )
    clusters_df = connected_components(edges_df).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(clusters_df, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def build_golden_records(raw_customers: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Build one record per cluster with its most frequent name and latest valid personal email.

    Ties between names go to the most recently used. Either field is null if there is no candidate.
    """
    customers = cleaning.convert_customers(raw_customers)
    members_df = lookup(customers, clusters_df, "customer_id", spread_by="row_no")
    name_counts_df = members_df.groupBy("cluster_id", "name").agg(
        F.count("name").alias("uses"), F.max("row_no").alias("row_no")
    )
    names_df = name_counts_df.groupBy("cluster_id").agg(
        F.max_by("name", F.struct("uses", "row_no")).alias("name")
    )

    valid_df = customers.filter(is_valid_email("email")).dropna(subset="customer_id")
    emails_df = valid_df.groupBy("email", "customer_id").agg(
        F.max("row_no").alias("row_no")
    )
    # All IDs that share a personal email are in the same cluster, so any can serve as the join key.
    personal_emails_df = (
        emails_df.groupBy(F.lower("email"))
        .agg(
            F.count_distinct("customer_id").alias("holders"),
            F.max(F.struct("row_no", "email", "customer_id")).alias("latest"),
        )
        .filter(F.col("holders") <= MAX_IDS_PER_PERSONAL_EMAIL)
        .select("latest.*")
    )
    latest_emails_df = (
        lookup(
            personal_emails_df,
            clusters_df,
            "customer_id",
            spread_by="row_no",
            sample_from=customers,
        )
        .groupBy("cluster_id")
        .agg(F.max_by("email", "row_no").alias("email"))
    )
    identities_df = clusters_df.filter("customer_id = cluster_id").drop("customer_id")
    return identities_df.join(names_df, "cluster_id").join(
        latest_emails_df, "cluster_id", "left"
    )


def revenue_by_identity(
    clusters_df: DataFrame, cleaned_customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Sum revenue per cluster. ``recovered_amount`` is the portion from IDs dropped by cleaning."""
    customer_totals_df = transactions.groupBy("customer_id").agg(
        F.count("*").alias("purchases"), exact_sum("amount").alias("spend")
    )
    retained_ids_df = cleaned_customers.select(
        "customer_id", F.lit(True).alias("is_kept")
    )
    return (
        clusters_df.join(customer_totals_df, "customer_id", "left")
        .join(retained_ids_df, "customer_id", "left")
        .groupBy("cluster_id", "cluster_size")
        .agg(
            F.zeroifnull(F.sum("purchases")).alias("transaction_count"),
            to_report_amount(F.sum("spend")).alias("total_amount"),
            to_report_amount(sum_where(F.isnull("is_kept"), "spend")).alias(
                "recovered_amount"
            ),
        )
    )
