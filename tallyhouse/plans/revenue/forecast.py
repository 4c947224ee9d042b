"""Daily revenue forecasting from calendar features."""

from collections.abc import Collection
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, greatest, lit, when

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.lineage import checkpoint_with_metric
from tallyhouse.plans.revenue.daily import HOUSE_RULES, RevenueRules, daily_totals

RIDGE_REG_PARAM = 0.01


def forecast_revenue(
    charges: DataFrame,
    start_date: date,
    end_date: date,
    one_offs: Collection[date] = (),
    rules: RevenueRules = HOUSE_RULES,
) -> DataFrame:
    """Return actual and expected revenue for each date from ``start_date`` to ``end_date``, inclusive.

    Fits a ridge regression on weekday, day of month and trend, training on the days with charges before
    ``start_date`` and excluding ``one_offs``. The model learns the monthly retry days from the data. Expected
    revenue is zero if there is no history.
    """
    revenue_date = col("revenue_date")
    is_training_day = (revenue_date < start_date) & ~revenue_date.isin(*one_offs)
    daily_df, scale = checkpoint_with_metric(
        daily_totals(charges, rules), avg(when(is_training_day, F.abs("revenue")))
    )
    actuals = (
        charges.sparkSession.range((end_date - start_date).days + 1, numPartitions=1)
        .select(date_add(lit(start_date), col("id").cast("int")).alias("revenue_date"))
        .join(daily_df, "revenue_date", "left")
        .select(revenue_date, coalesce_zero("revenue").alias("revenue"))
    )
    if not scale:
        return actuals.withColumn("expected", lit(0.0))

    train_df = daily_df.filter(is_training_day).withColumn(
        "label", col("revenue").cast("double") / float(scale)
    )
    model = LinearRegression(solver="normal", regParam=RIDGE_REG_PARAM).fit(
        _with_calendar_features(train_df, start_date)
    )
    expected = greatest(col("prediction") * float(scale), lit(0.0))
    return model.transform(_with_calendar_features(actuals, start_date)).select(
        revenue_date, "revenue", expected.alias("expected")
    )


def _with_calendar_features(df: DataFrame, reference_date: date) -> DataFrame:
    feature_exprs = {
        "trend": f"datediff(revenue_date, DATE '{reference_date}')",
        **{f"weekday_{n}": f"weekday(revenue_date) = {n}" for n in range(7)},
        **{f"day_{n}": f"day(revenue_date) = {n}" for n in range(1, 32)},
    }
    features_df = df.selectExpr(
        "*", *(f"double({expr}) AS {name}" for name, expr in feature_exprs.items())
    )
    return VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(features_df)
