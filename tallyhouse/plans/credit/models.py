"""ML models for credit reports: risk score prediction and segmentation."""

from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    avg,
    broadcast,
    col,
    flatten,
    greatest,
    least,
    length,
    lit,
    rtrim,
    sqrt,
    stddev_pop,
    transform,
    translate,
    try_divide,
    when,
)

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.numbers import integer, coalesce_zero, signed_log
from tallyhouse.operators.lineage import checkpoint, checkpoint_with_metric
from tallyhouse.operators.parallel import run_concurrently
from tallyhouse.plans.credit.borrower import SCORE_FIELD, risk_score
from tallyhouse.plans.credit.portfolio import LATE_CODES, is_late
from tallyhouse.plans.credit.reports import usable_reports
from tallyhouse.plans.credit.trade_lines import HISTORY, HISTORY_FIELD, lines

LOWEST_SCORE, HIGHEST_SCORE = 300.0, 850.0

SCORE_FIGURES = (
    "OpenAccounts",
    "DelinquentAccounts",
    "DerogatoryAccounts",
    "NumberOfInquiries",
    "totalPublicRecords",
    "Utilization",
    "AgeOfCredit",
)
SEGMENT_FIGURES = (
    "TotalAccounts",
    "OpenAccounts",
    "DerogatoryAccounts",
    "NumberOfInquiries",
    "AgeOfCredit",
)


def predict_scores(uploads: DataFrame, train_before: datetime) -> DataFrame:
    """Train on reports uploaded before ``train_before`` and predict risk scores for the rest.

    Fits a single-pass ridge regression using only snapshot and trade line features. With no labeled training
    data, the prediction falls back to the midpoint of the score range.
    """
    is_training = col("uploaded_at") < timestamp_literal(train_before)
    label = when(
        is_training & col("risk_score").isNotNull(), _clamp_score(col("risk_score"))
    )
    report_features = usable_reports(
        uploads, [SCORE_FIELD, HISTORY_FIELD], SCORE_FIGURES
    ).select(
        "upload_id",
        "uploaded_at",
        risk_score().alias("risk_score"),
        _score_features().alias("features"),
    )
    reports, (min_label, max_label) = checkpoint_with_metric(
        report_features.withColumn("label", label),
        array(F.min("label"), F.max("label")),
    )
    reports_to_score = reports.filter(~is_training)
    if min_label == max_label:
        scored = reports_to_score.withColumn(
            "prediction", lit(min_label or (LOWEST_SCORE + HIGHEST_SCORE) / 2)
        )
    else:
        scored = (
            LinearRegression(solver="normal", regParam=1.0)
            .fit(reports.dropna(subset="label"))
            .transform(reports_to_score)
        )
    return scored.select(
        "upload_id",
        "risk_score",
        _clamp_score(col("prediction")).alias("predicted_score"),
    )


def segment_reports(
    uploads: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster reports that have all ``SEGMENT_FIGURES``, returning each one's segment and distance to its centroid.

    Features are standardised, and identical feature vectors are collapsed into one weighted point. K-means
    runs ``num_runs`` times with different seeds, and the model with the lowest training cost is used.
    """
    raw_features = usable_reports(uploads, snapshot_fields=SEGMENT_FIGURES).select(
        "upload_id",
        *(
            integer(col(f"snapshot.{name}")).cast("double").alias(name)
            for name in SEGMENT_FIGURES
        ),
    )
    complete_reports, stats = checkpoint_with_metric(
        raw_features.dropna(),
        array(*(array(avg(name), stddev_pop(name)) for name in SEGMENT_FIGURES)),
    )
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(SEGMENT_FIGURES, stats)
        if stddev
    ]
    if not z_scores:
        return complete_reports.select(
            "upload_id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    points = complete_reports.select("upload_id", array(*z_scores).alias("point"))
    features = array_to_vector("point")
    training_data = checkpoint(
        points.groupBy("point").count().withColumn("features", features)
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=30, tol=0.02, weightCol="count"
        ).fit(training_data)

    best_model = min(
        run_concurrently(uploads.sparkSession, fit, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    clustered = best_model.setPredictionCol("segment").transform(
        points.withColumn("features", features)
    )
    coordinates = [col("point")[axis] for axis in range(len(z_scores))]
    centroids = clustered.groupBy("segment").agg(
        array(*map(avg, coordinates)).alias("mean")
    )
    distance = sqrt(
        sum((value - col("mean")[axis]) ** 2 for axis, value in enumerate(coordinates))
    )
    return clustered.join(broadcast(centroids), "segment").select(
        "upload_id", "segment", distance.alias("distance")
    )


def _score_features() -> Column:
    """Build a vector of each feature's signed log, squared log and null flag; the log dampens data entry errors."""
    histories = lines(f"{HISTORY}/status")
    monthly_codes = array_join(histories, "")
    late_months = length(monthly_codes) - length(
        translate(monthly_codes, "".join(LATE_CODES), "")
    )
    raw_features = array(
        *(
            integer(rtrim(col(f"snapshot.{name}"), lit("%"))).cast("double")
            for name in SCORE_FIGURES
        ),
        array_size(histories),
        array_size(F.filter(histories, is_late)),
        100 * try_divide(late_months, length(monthly_codes)),
    )

    def expand_feature(feature: Column) -> Column:
        log_value = signed_log(coalesce_zero(feature))
        return array(log_value, log_value * log_value, feature.isNull().cast("double"))

    return array_to_vector(flatten(transform(raw_features, expand_feature)))


def _clamp_score(score: Column) -> Column:
    return least(greatest(score.cast("double"), lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
