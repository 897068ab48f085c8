"""Customer segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import is_valid_amount
from tallystar.operators.joins import skew_aware_join
from tallystar.plans.reports.customers import filter_attributable
from tallystar.sources.dataset import Dataset
from tallystar.sources.scratch import materialize

FEATURES = ("log_payments", "relative_size", "log_span")


def build_customer_features(payments: DataFrame) -> DataFrame:
    """Build log-scale features per token: payment count, amount relative to the currency mean, and activity span."""
    charges = filter_attributable(
        payments.filter("amount > 0").filter(is_valid_amount())
    )
    currency_means = materialize(
        charges.groupBy("currency_code").agg(F.expr("avg(ln(amount)) AS usual_size")),
        "usual-sizes",
    )
    per_currency = charges.groupBy("token_customer", "currency_code").agg(
        F.expr("count(*) AS payments"),
        F.expr("sum(ln(amount)) AS log_sum"),
        F.expr("min(paid_on) AS first_paid"),
        F.expr("max(paid_on) AS last_paid"),
    )
    return (
        skew_aware_join(per_currency, currency_means, ["currency_code"])
        .groupBy("token_customer")
        .agg(
            F.expr("ln(sum(payments)) AS log_payments"),
            F.expr(
                "sum(log_sum - payments * usual_size) / sum(payments) AS relative_size"
            ),
            F.expr("ln(1 + datediff(max(last_paid), min(first_paid))) AS log_span"),
        )
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on the standardized output of :func:`build_customer_features`.

    Segments are numbered from 1 in ascending order of payment frequency.
    """
    customers = materialize(
        build_customer_features(Dataset(spark, data_dir).payments), "customers"
    )
    stddevs = customers.agg(*map(F.stddev_pop, FEATURES)).first()
    if not any(stddevs):
        return customers.withColumn("segment", F.lit(1))
    scaled_features = ", ".join(
        f"{feature} / {stddev or 1}D" for feature, stddev in zip(FEATURES, stddevs)
    )
    vectorized = customers.withColumn(
        "features", array_to_vector(F.expr(f"array({scaled_features})"))
    )
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.005).fit(vectorized)
    centers = [tuple(center) for center in model.clusterCenters()]
    segment_ids = ", ".join(
        str(sorted(centers).index(center) + 1) for center in centers
    )
    return model.transform(vectorized).selectExpr(
        *customers.columns, f"array({segment_ids})[prediction] AS segment"
    )
