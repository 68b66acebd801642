"""Label encoding, scaling, imputation defaults and distributions for churn features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tillscope.commands import job, report
from tillscope.operators.distributions import box_stats, histogram
from tillscope.operators.encoding import LabelEncoder, code_column
from tillscope.operators.filters import select_features
from tillscope.operators.profiling import feature_defaults, stack_columns
from tillscope.operators.scaling import Scaler
from tillscope.operators.sketches import approximate_quantiles
from tillscope.sources.catalog import CHURN_FEATURES
from tillscope.sources.tables import read_table

TEXT_FEATURES = ("occupation", "channel")
MODEL_FEATURES = ("recency", "frequency", "monetary_value", "tenure", *TEXT_FEATURES)
NUMERIC_FEATURES = ("recency", "frequency", "monetary_value", "tenure", "yearly_income")


def read_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all account snapshots from the input directory."""
    return read_table(spark, input_dir, CHURN_FEATURES)


def filter_labelled(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots with a non-null `churn` label."""
    return snapshots.filter(col("churn").isNotNull())


@report
def model_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each snapshot's features in the order the churn model expects."""
    return select_features(read_snapshots(spark, input_dir), ["row_id"], MODEL_FEATURES)


@job
def churn_label_encoding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a label encoder on the training set, save it and encode every row's text features."""
    snapshots = read_snapshots(spark, input_dir)
    encoder = LabelEncoder.fit(filter_labelled(snapshots), TEXT_FEATURES).save(
        spark, output_dir
    )
    return encoder.transform(snapshots).select(
        "row_id",
        *map(code_column, TEXT_FEATURES),
        encoder.has_unseen().alias("has_unseen"),
    )


@job
def churn_feature_scaling(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on the training set, save it and use it to standardise the unlabelled rows."""
    snapshots = read_snapshots(spark, input_dir)
    scaler = Scaler.fit(filter_labelled(snapshots), NUMERIC_FEATURES).save(
        spark, output_dir
    )
    batch = snapshots.filter(col("churn").isNull()).select("row_id", *NUMERIC_FEATURES)
    return scaler.transform(batch).drop(*NUMERIC_FEATURES)


@report
def churn_feature_defaults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute churn feature defaults from the training set to impute missing scenario values."""
    training = filter_labelled(read_snapshots(spark, input_dir))
    return feature_defaults(
        training, [*NUMERIC_FEATURES, *TEXT_FEATURES], order_by="row_id"
    )


@report
def approx_feature_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the training medians of the numeric churn features in one pass, without sorting."""
    feature_stats = (
        struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            *approximate_quantiles(name, {"median_estimate": 0.5}),
        )
        for name in NUMERIC_FEATURES
    )
    training = filter_labelled(read_snapshots(spark, input_dir))
    return training.agg(array(*feature_stats).alias("entries")).select(
        inline("entries")
    )


@report
def churn_feature_histograms(
    spark: SparkSession, input_dir: str, bins: int = 30
) -> DataFrame:
    """Compute training set histograms of recency and frequency, with separate bin edges."""
    training = filter_labelled(read_snapshots(spark, input_dir))
    unpivoted = stack_columns(training, ["recency", "frequency"], "bigint")
    return histogram(unpivoted, "value", bins, by="feature", shared_edges=False)


@report
def spend_by_churn_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics of spend to date, grouped by churn label."""
    return box_stats(read_snapshots(spark, input_dir), "monetary_value", by="churn")
