"""Value segments of customers by recency, orders and revenue."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.models.facts import SALES
from keelstar.operators.frames import aggregate
from keelstar.reports.measures import TOTALS
from keelstar.reports.star import Star
from keelstar.runtime import materialize

FEATURES = ("recency_days", "total_orders", "revenue")
CUSTOMERS_PER_TASK = 100_000
# k-means stops once no centre moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 1e-3
FIRST_ITERATIONS = 300
ATTEMPTS = 10


def segment_customers(star: Star) -> DataFrame:
    """Every buying customer with their recency, orders, revenue and value segment."""
    return assign_value_segments(compute_customer_rfm(star))


def compute_customer_rfm(star: Star) -> DataFrame:
    """Per buying customer: orders, revenue, and the days from their last order to the latest of all."""
    totals = aggregate(
        star.within(star.calendar).rows(SALES, "price_ticks"),
        ["customer_key"],
        last_order="max(order_date)",
        total_orders=TOTALS["total_orders"].sql,
        revenue=f"CAST(coalesce({TOTALS['revenue'].sql}, 0) AS decimal(38,2))",
    )
    totals = materialize(totals, "customer-values")
    latest = totals.selectExpr("max(last_order)").scalar()
    return totals.withColumn("recency_days", F.datediff(latest, "last_order")).select(
        "customer_key", *FEATURES
    )


def assign_value_segments(values: DataFrame, segments: int = 4) -> DataFrame:
    """Add a k-means ``segment`` to ``customer_values``, numbered from 1 by descending mean revenue.

    Features are logarithms scaled to unit spread, so that no single large customer forms a segment.
    """
    points = _standardise_features(values)
    distinct_points = points.select("features").distinct().limit(segments).count()
    if distinct_points < 2:
        return values.withColumn("segment", F.lit(1))

    clustered = _fit_kmeans(points, distinct_points).transform(points)
    sizes = aggregate(
        clustered,
        ["cluster"],
        mean_revenue="avg(revenue)",
        first_customer="min(customer_key)",
    )
    ranking = [
        row.cluster
        for row in sizes.orderBy(F.desc("mean_revenue"), "first_customer").take(
            segments
        )
    ]
    segment = F.array_position(F.lit(ranking), F.col("cluster")).cast("int")
    return clustered.select(*values.columns, segment.alias("segment"))


def _standardise_features(values: DataFrame) -> DataFrame:
    """Feature vectors, laid out by customer so that the seeded start of k-means is the same on any cluster."""
    logs = [f"ln(1 + greatest(double({feature}), 0))" for feature in FEATURES]
    customers, means, spreads = values.selectExpr(
        "count(*)",
        f"array({', '.join(f'coalesce(avg({log}), 0)' for log in logs)})",
        f"array({', '.join(f'IF(min({log}) < max({log}), stddev_pop({log}), NULL)' for log in logs)})",
    ).first()
    scaled = [
        (F.expr(log) - mean) / spread if spread else F.lit(0.0)
        for log, mean, spread in zip(logs, means, spreads)
    ]
    tasks = max(1, math.ceil(customers / CUSTOMERS_PER_TASK))
    laid_out = values.repartition(tasks, "customer_key").sortWithinPartitions(
        "customer_key"
    )
    return laid_out.withColumn("features", array_to_vector(F.array(*scaled)))


def _fit_kmeans(points: DataFrame, clusters: int) -> KMeansModel:
    """The first fit that converges and leaves no cluster empty. Each attempt has a new seed and twice the passes."""
    for attempt in range(ATTEMPTS):
        passes = FIRST_ITERATIONS << attempt
        kmeans = KMeans(
            k=clusters,
            predictionCol="cluster",
            tol=CONVERGENCE_TOLERANCE,
            maxIter=passes,
        )
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(points)
        if model.summary.numIter < passes and all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means did not settle on {clusters} segments in {ATTEMPTS} attempts"
    )
