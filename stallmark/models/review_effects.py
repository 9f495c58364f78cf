"""Seller review scores adjusted for customer rating bias.

The model is `score = mean + seller effect + customer effect`, with a ridge penalty on all effects. Given the
seller effects, each customer effect has a closed form. Substituting it leaves a sparse, positive definite system
in the seller effects alone, which is solved by conjugate gradients with a diagonal preconditioner. Alternating least
squares would be simpler, but converges slowly when a high-volume customer buys mostly from one high-volume seller.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stallmark.operators.joins import lookup_join
from stallmark.operators.skew import find_hot_keys
from stallmark.reports.customers import join_reviews_to_orders
from stallmark.session import run_concurrently
from stallmark.sources.scratch import IterationState, Scratch

REGULARIZATION = 5.0
TOLERANCE = 1e-6
MAX_ITERATIONS = 1000


def _solve_effects(
    system: DataFrame, edges: DataFrame, allowed_residual: float
) -> DataFrame:
    """Add the `effect` column that solves `(own_weight - L L') effect = target`, where L is the edge weight matrix."""
    hot_sellers = find_hot_keys(edges, ["seller_id"])
    hot_customers = find_hot_keys(edges, ["customer_id"])

    def with_matrix_product(vectors: DataFrame) -> DataFrame:
        """Multiply the matrix by `direction`, aggregating by customer and then by seller to avoid seller pairs."""
        seller_terms = lookup_join(
            edges,
            vectors.select("seller_id", "direction"),
            ["seller_id"],
            hot=hot_sellers,
        )
        customer_sums = seller_terms.groupBy("customer_id").agg(
            expr("sum(weight * direction) AS received")
        )
        customer_terms = lookup_join(
            edges, customer_sums, ["customer_id"], hot=hot_customers
        )
        seller_sums = customer_terms.groupBy("seller_id").agg(
            expr("sum(weight * received) AS echo")
        )
        product = expr("own_weight * direction - coalesce(echo, 0)")
        return (
            vectors.join(seller_sums, "seller_id", "left")
            .withColumn("product", product)
            .drop("echo")
        )

    state = IterationState()
    vectors = system.selectExpr(
        "*", "0d AS effect", "target AS residual", "target / diagonal AS direction"
    )
    for _ in range(MAX_ITERATIONS):
        vectors = state.advance(with_matrix_product(vectors))
        # A single aggregation gives the step size and, by expanding the square, the next residual norm.
        stats = vectors.selectExpr(
            "sum(direction * product) AS curvature",
            "sum(residual * residual / diagonal) AS rr",
            "sum(residual * product / diagonal) AS rp",
            "sum(product * product / diagonal) AS pp",
            "max(abs(residual)) AS worst",
        ).first()
        if (stats.worst or 0.0) <= allowed_residual:
            return vectors
        alpha = stats.rr / stats.curvature
        beta = (
            max(stats.rr - 2 * alpha * stats.rp + alpha**2 * stats.pp, 0.0) / stats.rr
        )
        residual = col("residual") - alpha * col("product")
        vectors = vectors.withColumns(
            {
                "effect": col("effect") + alpha * col("direction"),
                "residual": residual,
                "direction": residual / col("diagonal") + beta * col("direction"),
            }
        )
    raise ArithmeticError(
        f"the seller effects did not converge in {MAX_ITERATIONS} steps"
    )


def bias_adjusted_scores(
    reviews: DataFrame,
    orders: DataFrame,
    penalty: float = REGULARIZATION,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each seller's raw mean score and its expected score from an average customer.

    Every row of the system is diagonally dominant by at least `penalty`. Once no residual exceeds
    `penalty * tolerance`, every score is therefore within `tolerance` of the exact solution.
    """
    order_keys = orders.select("order_id", "seller_id", "customer_id").dropna()
    with Scratch(reviews.sparkSession) as scratch:
        pairs = scratch.store(
            join_reviews_to_orders(reviews, order_keys)
            .groupBy("seller_id", "customer_id")
            .agg(count("*").alias("reviews"), F.sum("review_score").alias("points"))
        )
        global_mean = pairs.selectExpr("sum(points) / sum(reviews)").first()[0] or 0.0
        pairs = pairs.withColumn(
            "surplus", col("points") - global_mean * col("reviews")
        )
        customer_stats = pairs.groupBy("customer_id").agg(
            (F.sum("reviews") + penalty).alias("customer_weight"),
            F.sum("surplus").alias("customer_surplus"),
            (count("*") > 1).alias("shared"),
        )
        pairs = lookup_join(pairs, customer_stats, ["customer_id"]).selectExpr(
            "*", "reviews / sqrt(customer_weight) AS weight"
        )
        # Single-seller customers only affect the diagonal, so include them in `own_weight` instead of the iteration.
        system = pairs.groupBy("seller_id").agg(
            F.sum("reviews").alias("reviews"),
            expr("sum(points) / sum(reviews) AS raw_score"),
            expr(
                "sum(surplus - reviews * customer_surplus / customer_weight) AS target"
            ),
            (expr("sum(reviews - weight * weight)") + penalty).alias("diagonal"),
            (expr("sum(reviews - if(shared, 0, weight * weight))") + penalty).alias(
                "own_weight"
            ),
        )
        edges = pairs.filter("shared").select("seller_id", "customer_id", "weight")
        solver_inputs = run_concurrently(
            reviews.sparkSession,
            [lambda: scratch.store(system), lambda: scratch.store(edges)],
        )
        solution = _solve_effects(*solver_inputs, allowed_residual=penalty * tolerance)
    return solution.select(
        "seller_id",
        "reviews",
        "raw_score",
        (global_mean + col("effect")).alias("adjusted_score"),
    )
