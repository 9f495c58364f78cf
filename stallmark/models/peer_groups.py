"""Peer groups of competing sellers, used to benchmark late delivery rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from stallmark.functions.measures import ratio_of_sums
from stallmark.operators.components import connected_components
from stallmark.operators.joins import lookup_join
from stallmark.operators.sizes import materialize_if_large
from stallmark.reports.lateness import order_counts
from stallmark.sources.scratch import materialize


def peer_groups(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Group sellers transitively connected by shared products, and return seller and group late shares.

    Each seller of a product is linked to the product's minimum seller id, so n sellers produce n edges, not n^2.
    """
    offers = materialize(items.select("product_id", "seller_id").distinct())
    min_sellers = offers.groupBy("product_id").agg(F.min("seller_id").alias("anchor"))
    components = connected_components(
        lookup_join(offers, min_sellers, ["product_id"]), "seller_id", "anchor"
    )
    seller_stats = (
        orders.dropna(subset="order_id").groupBy("seller_id").agg(*order_counts())
    )
    members = materialize_if_large(
        offers.select("seller_id")
        .distinct()
        .join(components.withColumnRenamed("node", "seller_id"), "seller_id", "left")
        .join(seller_stats, "seller_id", "left")
        .withColumn("group_id", coalesce("component", "seller_id"))
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        ratio_of_sums("late_orders", "orders").alias("group_late_share"),
    )
    return lookup_join(members, group_stats, ["group_id"]).selectExpr(
        "seller_id",
        "group_id",
        "group_size",
        "late_orders / orders AS late_share",
        "group_late_share",
    )
