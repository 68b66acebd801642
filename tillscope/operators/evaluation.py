"""Model evaluation metrics. Each function returns a single-row DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, var_pop, when

from tillscope.functions.money import total
from tillscope.operators.filters import drop_missing
from tillscope.operators.ranking import with_running_total

THRESHOLD = 0.5


def classification_metrics(
    scored_df: DataFrame, label_col: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, accuracy, `roc_auc` and `brier_score` from `probability`.

    ROC AUC is exact, with ties counting half. The positives at each distinct probability outrank
    all negatives below it, so a running total counts concordant pairs without materializing them.
    """
    probability = col("probability")
    positives = col("positives")
    negatives = col("negatives")
    class_counts_df = (
        drop_missing(scored_df, ["probability", label_col])
        .groupBy(probability)
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) != 1).alias("negatives"),
        )
    )
    predicted_positive = probability > threshold
    row_count = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * (col("total_before") + negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    correct_count = F.sum(when(predicted_positive, positives).otherwise(negatives))
    squared_error = F.sum(
        positives * (1 - probability) ** 2 + negatives * probability**2
    )
    return with_running_total(class_counts_df, "negatives", ["probability"]).agg(
        total(when(predicted_positive, positives)).alias("true_positives"),
        total(when(predicted_positive, negatives)).alias("false_positives"),
        total(when(~predicted_positive, negatives)).alias("true_negatives"),
        total(when(~predicted_positive, positives)).alias("false_negatives"),
        try_divide(correct_count, row_count).alias("accuracy"),
        try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
        try_divide(squared_error, row_count).alias("brier_score"),
    )


def regression_metrics(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute mean squared error, mean absolute error and R-squared."""
    actual: Column = col(label_col).cast("double")
    error = col(prediction_col) - actual
    return scored_df.agg(
        count(error).alias("row_count"),
        avg(error * error).alias("mean_squared_error"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        (1 - try_divide(avg(error * error), var_pop(actual))).alias("r_squared"),
    )
