"""Group-level views of customers: parent chains, alias clusters and group receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.books import Books
from vatbook.functions.amounts import money_sum
from vatbook.operators import graphs


def ultimate_parents(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's parent-company chain followed to its top."""
    return graphs.ultimate_parents(Books(spark, base).customer_master)


def alias_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Customer records grouped by sharing any alias, directly or through others."""
    return graphs.alias_clusters(Books(spark, base).customer_master)


def group_receivables(spark: SparkSession, base: str) -> DataFrame:
    """Receivables rolled up to the ultimate parent company across all books, per month.

    Unmatched counterparties form their own group under their exact name; a
    customer in a parent cycle is its own group under its name.
    """
    b = Books(spark, base)
    tops = graphs.ultimate_parents(b.customer_master).join(
        b.customer_master.select("code", F.col("name").alias("own_name")), "code")
    tops = tops.select(F.col("code").alias("customer_code"),
                       F.when(F.col("cyclic"), F.col("own_name")).otherwise(F.col("ultimate_name"))
                       .alias("top"))
    r = b.resolved.join(tops, "customer_code", "left")
    group = F.when(F.col("matched"), F.col("top")).otherwise(F.col("party_name"))
    return (r.withColumn("group_name", group).groupBy("year", "month", "group_name")
            .agg(F.count_distinct(F.when(F.col("matched"), F.col("customer_code"))).alias("customers"),
                 F.count_distinct("book_id").alias("books"),
                 money_sum(F.col("gross")).alias("gross"), money_sum(F.col("net")).alias("net"),
                 money_sum(F.col("tax")).alias("tax")))
