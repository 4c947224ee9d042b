"""Predict at issue time which invoices will not be paid by their due date."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from tallyhouse.functions.dates import epoch_to_timestamp, timestamp_literal
from tallyhouse.functions.numbers import coalesce_zero, signed_log
from tallyhouse.operators.lineage import checkpoint_with_metric
from tallyhouse.plans.invoice.billing import UNKNOWN, filter_active_invoices

CATEGORICAL_FEATURES = (
    "channel",
    "currency_code",
    "net_term_days",
    "first_invoice",
    "recurring",
)
AMOUNT_FEATURES = ("sub_total", "total")
NUM_HASH_FEATURES = 256


def predict_late_payment(
    invoices: DataFrame, train_before: datetime, due_before: datetime
) -> DataFrame:
    """Train on invoices dated before ``train_before`` and score the remaining invoices.

    Only invoices due before ``due_before`` are included, since later outcomes are not yet known. Invoices with
    identical features and label are aggregated into one weighted example to keep the logistic regression input small.
    Feature hashing handles unseen channels and currencies without a vocabulary. If the training set is empty or
    contains only one class, every invoice gets the smoothed base rate.
    """
    issued_at = epoch_to_timestamp(col("invoice_date"))
    due_at = epoch_to_timestamp(col("due_date"))
    eligible_invoices = filter_active_invoices(invoices).filter(
        issued_at.isNotNull() & (due_at < timestamp_literal(due_before))
    )
    features_df = eligible_invoices.select(
        "id",
        coalesce(col("paid_at") > col("due_date"), lit(True)).alias("late"),
        (issued_at < timestamp_literal(train_before)).alias("is_history"),
        *(
            coalesce(col(name).cast("string"), lit(UNKNOWN)).alias(name)
            for name in CATEGORICAL_FEATURES
        ),
        *(
            F.round(signed_log(coalesce_zero(name)), 1).alias(name)
            for name in AMOUNT_FEATURES
        ),
    )
    training_df, (total_count, late_count) = checkpoint_with_metric(
        features_df.filter("is_history")
        .groupBy(
            *CATEGORICAL_FEATURES,
            *AMOUNT_FEATURES,
            col("late").cast("int").alias("label"),
        )
        .count(),
        array(
            coalesce_zero(F.sum("count")),
            coalesce_zero(F.sum(col("count") * col("label"))),
        ),
    )
    scoring_df = features_df.filter("NOT is_history")
    if late_count in (0, total_count):
        return scoring_df.select(
            "id",
            "late",
            lit((late_count + 1) / (total_count + 2)).alias("late_probability"),
        )

    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *AMOUNT_FEATURES],
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="count",
        regParam=0.01,
        tol=0.01,
        predictionCol="late_probability",
    )
    model = estimator.fit(hasher.transform(training_df))
    return model.transform(hasher.transform(scoring_df)).select(
        "id", "late", "late_probability"
    )
