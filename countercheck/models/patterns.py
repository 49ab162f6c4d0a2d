"""Cluster KPIs with similar daily deviations, so that each failure pattern is investigated once."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countercheck.operators.series import get_finite_deviations
from countercheck.scale.scratch import materialize

# Deviation buckets: clearly overstated, matching, yellow, and the three red bands.
_PROFILE_RANGES = (
    "deviation < -0.1D",
    "deviation >= -0.1D AND deviation <= 0",
    "deviation > 0 AND deviation <= 0.1D",
    "deviation > 0.1D AND deviation <= 1",
    "deviation > 1 AND deviation <= 5",
    "deviation > 5",
)


def deviation_profiles(values: DataFrame, min_days: int = 14) -> DataFrame:
    """Return each KPI's `day_count` and `profile`, a normalised six-bucket deviation histogram."""
    fractions_sql = ", ".join(
        f"count_if({condition}) / count(*)" for condition in _PROFILE_RANGES
    )
    return (
        get_finite_deviations(values)
        .groupBy("kpi")
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr(f"array({fractions_sql}) AS profile"),
        )
        .filter(F.col("day_count") >= min_days)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each KPI a k-means `cluster_id`. Identical profiles are fitted as one weighted point."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.selectExpr("kpi", "day_count", "0 AS cluster_id")
    features = array_to_vector(F.col("profile"))
    points = profiles.groupBy("profile").count().withColumn("features", features)
    # The default block solver fails if there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, weightCol="count", solver="row").fit(
        points
    )
    predictions = model.transform(profiles.withColumn("features", features))
    return predictions.selectExpr("kpi", "day_count", "prediction AS cluster_id")
