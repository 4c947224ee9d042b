"""Decision threshold calibration from labelled scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

BINS_PER_UNIT = 100


def calibrate_thresholds(
    labelled: DataFrame,
    default: float,
    false_positive_cost: float = 1.0,
    min_examples: int = 5,
) -> DataFrame:
    """Return the ``threshold`` per ``group`` at which ``score >= threshold`` predicts ``label`` with minimum cost.

    A false negative costs 1. All rows are used, with scores bucketed into bins of width 0.01. Ties are broken by the
    threshold closest to ``default``. Groups with fewer than ``min_examples`` of either label are omitted.
    """
    histogram = (
        labelled.dropna(subset=["score", "label"])
        .groupBy("group", floor(col("score") * BINS_PER_UNIT).alias("bin"))
        .agg(
            count_if("label").alias("positives"),
            count_if(~col("label")).alias("negatives"),
        )
    )
    desc_window = Window.partitionBy("group").orderBy(desc("bin"))
    gain = F.sum(col("positives") - false_positive_cost * col("negatives")).over(
        desc_window
    )
    lower = (lead("bin").over(desc_window) + 1) / BINS_PER_UNIT
    upper = col("bin") / BINS_PER_UNIT
    candidates = histogram.withColumns(
        {"gain": gain, "cut": least(upper, greatest(lower, lit(default)))}
    )
    best_threshold = max_by("cut", struct("gain", -F.abs(col("cut") - default), "cut"))
    all_negative_threshold = greatest((F.max("bin") + 1) / BINS_PER_UNIT, lit(default))
    return (
        candidates.groupBy("group")
        .agg(
            when(F.max("gain") > 0, best_threshold)
            .otherwise(all_negative_threshold)
            .alias("threshold"),
            least(F.sum("positives"), F.sum("negatives")).alias("examples"),
        )
        .filter(col("examples") >= min_examples)
        .drop("examples")
    )
