"""Train a classifier on analysts' verdicts to predict which discrepancies are real defects."""

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countercheck.functions import facts, names
from countercheck.operators.frames import union_fact_tables, union_by_name
from countercheck.scale.scratch import materialize

_HOLDOUT_MODULUS = 5
# Feature hashing keeps the model size fixed regardless of the number of domains, metrics and markets.
_NUM_HASHED_FEATURES = 4096
_FEATURES = (*names.DIMENSIONS, "listed", "magnitude", "worst_size", "usual_size")
_DEFAULT_SCORE = 0.5


def latest_labels(verdicts: DataFrame) -> DataFrame:
    """Return each KPI's latest conclusive verdict as a `label`: 1 for a defect, 0 if accepted.

    `usage` is `held_out` for every fifth review id, for model evaluation, and `train` otherwise.
    """
    latest = (
        verdicts.filter("kpi IS NOT NULL AND verdict IN ('defect', 'accepted')")
        .groupBy("kpi")
        .agg(F.expr("max(struct(reviewed_at, review_id, verdict)) AS latest"))
    )
    return latest.selectExpr(
        "kpi",
        "if(latest.verdict = 'defect', 1D, 0D) AS label",
        f"if(latest.review_id % {_HOLDOUT_MODULUS} = 0, 'held_out', 'train') AS usage",
    )


def build_kpi_features(
    baseline: DataFrame, candidate: DataFrame, report_kpis: DataFrame
) -> DataFrame:
    """Build name dimension, report usage and deviation features for KPIs present in both systems.

    Deviations compare the two systems' mean facts per date, or over all dates if none is shared.
    The size columns are base-10 logarithms, and `magnitude` buckets the largest into a category.
    """
    fact_rows = union_fact_tables(baseline, candidate, finite=True)
    per_date = fact_rows.groupBy("kpi", "kpi_date").agg(
        F.expr("max(is_old) AS in_old"),
        F.expr("NOT min(is_old) AS in_new"),
        F.expr("avg(old) AS old"),
        F.expr("avg(new) AS new"),
    )
    overall_magnitude = _log_magnitude(facts.deviation("avg(old)", "avg(new)"))
    per_kpi = (
        union_by_name(
            per_date.withColumn("size", _log_magnitude(facts.deviation("old", "new"))),
            report_kpis.selectExpr("kpi", "true AS listed"),
        )
        .groupBy("kpi")
        .agg(
            F.expr("max(in_old) AND max(in_new) AS in_both"),
            F.expr("max(listed) IS NOT NULL AS listed"),
            F.coalesce(F.max("size"), overall_magnitude).alias("worst_size"),
            F.coalesce(F.avg("size"), overall_magnitude).alias("usual_size"),
        )
    )
    return (
        per_kpi.filter("in_both")
        .withColumn(
            "magnitude", F.expr("coalesce(string(floor(worst_size)), 'unknown')")
        )
        .withColumns(names.parse_dimensions("kpi"))
        .fillna(0.0, ["worst_size", "usual_size"])
        .select("kpi", *_FEATURES)
    )


def score_defects(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a logistic regression to the training labels and give every KPI a `defect_score`.

    If the training set does not contain both classes, every KPI gets the default score.
    """
    kpis = materialize(
        features.join(labels, "kpi", "left").fillna("unlabelled", ["usage"])
    )
    train_df = kpis.filter("usage = 'train'")
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return kpis.select("kpi", "usage", F.lit(_DEFAULT_SCORE).alias("defect_score"))

    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    model = LogisticRegression(regParam=0.02, maxIter=20, tol=1e-4).fit(
        hasher.transform(train_df)
    )
    return hasher.transform(kpis).select(
        "kpi", "usage", _probability_expr(model).alias("defect_score")
    )


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability for the sparse vector `features` as a native expression.

    `model.transform` would send the training summary to the executors, and with it the session,
    which cannot be serialised once any query in it has used an `Observation`.
    """
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = F.unwrap_udt("features")
    terms = F.zip_with(
        vector["indices"], vector["values"], lambda i, x: F.get(weights, i) * x
    )
    margin = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + F.exp(-margin))


def _log_magnitude(deviation: Column) -> Column:
    """Return log10 of the absolute deviation, clamped to [-3, 3], or null for a null deviation."""
    return F.when(
        deviation.isNotNull(), F.least(F.log10(F.abs(deviation) + 0.001), F.lit(3.0))
    )
