"""Value-based segmentation of shop customers.

Customers with no amounts or no dates have incomplete features and are not assigned a segment.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.commands import job, report
from tillscope.functions.dates import timestamp_literal
from tillscope.operators import segments
from tillscope.operators.customers import VALUE_FEATURES, customer_value
from tillscope.operators.distributions import box_stats, histogram
from tillscope.operators.filters import drop_missing
from tillscope.operators.sales import revenue_by
from tillscope.operators.scaling import Scaler, pca_projection, standardize
from tillscope.operators.segments import SegmentModel, fit_segments
from tillscope.plans.shop.lines import (
    STAR_TABLES,
    as_sales_lines,
    rename_to_customer_key,
    join_calendar,
)
from tillscope.plans.shop.value import (
    kpis_by_country,
    read_value_table,
    revenue_by_country,
    build_value_table,
)
from tillscope.sources.catalog import DIM_GEOGRAPHY
from tillscope.sources.outputs import publish
from tillscope.sources.tables import read_tables
from tillscope.sources.workspace import checkpointed

# Default model, used until one is trained. Scales and centroids follow the order of
# VALUE_FEATURES: revenue, order count, mean line amount, lifetime in days.
DEFAULT_SEGMENT_MODEL = SegmentModel(
    Scaler(
        VALUE_FEATURES, means=(0.0, 0.0, 0.0, 0.0), scales=(2300.0, 6.0, 240.0, 370.0)
    ),
    centres=(
        (300.0, 2.0, 65.0, 80.0),
        (1400.0, 8.0, 100.0, 840.0),
        (2300.0, 2.0, 740.0, 130.0),
        (12000.0, 27.0, 290.0, 1000.0),
    ),
)

PROFILE_MEANS = {
    "mean_revenue": "revenue",
    "mean_order_count": "order_count",
    "mean_line_amount": "avg_line_amount",
    "mean_lifetime_days": "lifetime_days",
}


@job
def value_segmentation_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Assign each shop customer to a segment using a saved model, and write the segment reports.

    If `model_dir` is not set, the default model is saved and reloaded.
    """
    model = (
        SegmentModel.load(spark, model_dir)
        if model_dir
        else DEFAULT_SEGMENT_MODEL.save(spark)
    )
    customers = checkpointed(model.assign(_read_features(spark, input_dir)))
    with publish(spark, output_dir) as outputs:
        written = outputs.write_all(
            segmented_customers=lambda: pca_projection(customers, model.scaler),
            kpis=lambda: kpis_by_country(customers),
            revenue_by_country=revenue_by_country(customers),
            segment_profile=lambda: segments.segment_profile(customers, PROFILE_MEANS),
            segment_revenue_box_stats=lambda: _revenue_box_stats(customers),
            segment_lifetime_histogram=lambda: _lifetime_histograms(customers, 20),
        )
    return written["segmented_customers"].select(*customers.columns)


@job
def value_segment_training(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, k: int = 4
) -> DataFrame:
    """Fit a scaler and k value segments, and save the model for the segmentation job."""
    customers = checkpointed(_read_features(spark, input_dir).drop("country"))
    scaler = Scaler.fit(customers, VALUE_FEATURES)
    fits = fit_segments(customers, "customer_key", scaler, [k], rank_by="revenue")
    return fits.models[k].save(spark, output_dir).assign(customers)


@job
def value_segment_refit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Refit the model on current customers and save it, preserving segment IDs.

    Returns each customer's old and new segment.
    """
    old_model = _model(spark, model_dir)
    customers = checkpointed(_read_features(spark, input_dir).drop("country"))
    new_model = old_model.refit(customers).save(spark, output_dir)
    return customers.select(
        "customer_key",
        old_model.segment().alias("old_segment"),
        new_model.segment().alias("new_segment"),
    )


@report
def value_segments(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each shop customer's features and value segment."""
    return _assign_segments(spark, input_dir, model_dir)


@report
def segment_sizes(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the count and share of shop customers in each value segment."""
    return segments.segment_sizes(_assign_segments(spark, input_dir, model_dir))


@report
def segment_revenue(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return total revenue per value segment."""
    return revenue_by(
        _assign_segments(spark, input_dir, model_dir), "segment", "segment", "revenue"
    )


@report
def segment_profile(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the size, share, revenue and feature means of each value segment."""
    return segments.segment_profile(
        _assign_segments(spark, input_dir, model_dir), PROFILE_MEANS
    )


@report
def segment_revenue_box_stats(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return box plot statistics for customer revenue per value segment."""
    return _revenue_box_stats(_assign_segments(spark, input_dir, model_dir))


@report
def segment_lifetime_histogram(
    spark: SparkSession, input_dir: str, model_dir: str | None = None, bins: int = 20
) -> DataFrame:
    """Return a histogram of customer lifetimes per value segment, with shared bin edges."""
    return _lifetime_histograms(_assign_segments(spark, input_dir, model_dir), bins)


@report
def segment_migration(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    since: date = date(2024, 1, 1),
) -> DataFrame:
    """Return value segment transitions since a given date; new customers have `from_segment` -1."""
    model = _model(spark, model_dir)
    sales, customers, dates, geography = read_tables(
        spark, input_dir, *STAR_TABLES, DIM_GEOGRAPHY
    )
    prior_sales = join_calendar(
        sales.filter(col("order_date") < timestamp_literal(since)), dates
    )
    prior_segments = model.assign(
        rename_to_customer_key(customer_value(as_sales_lines(prior_sales)))
    )
    current_segments = model.assign(
        _features(build_value_table(sales, customers, dates, geography))
    )
    return segments.segment_migration(prior_segments, current_segments, "customer_key")


@report
def value_pca_projection(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Project shop customers' scaled value features onto the first two principal components."""
    customers = checkpointed(_read_features(spark, input_dir).drop("country"))
    projected = pca_projection(customers, _model(spark, model_dir).scaler)
    return projected.select("customer_key", "pc1", "pc2")


@report
def standardized_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each shop customer's value features as z-scores over all customers."""
    customers = checkpointed(_read_features(spark, input_dir).drop("country"))
    return standardize(customers, VALUE_FEATURES).drop(*VALUE_FEATURES)


def _model(spark: SparkSession, model_dir: str | None) -> SegmentModel:
    return SegmentModel.load(spark, model_dir) if model_dir else DEFAULT_SEGMENT_MODEL


def _features(value_table: DataFrame) -> DataFrame:
    return drop_missing(value_table, VALUE_FEATURES).select(
        "customer_key", "country", *VALUE_FEATURES
    )


def _read_features(spark: SparkSession, input_dir: str) -> DataFrame:
    return _features(read_value_table(spark, input_dir))


def _assign_segments(
    spark: SparkSession, input_dir: str, model_dir: str | None
) -> DataFrame:
    return _model(spark, model_dir).assign(_read_features(spark, input_dir))


def _revenue_box_stats(customers: DataFrame) -> DataFrame:
    return box_stats(customers, "revenue", by="segment", count_name="customer_count")


def _lifetime_histograms(customers: DataFrame, bins: int) -> DataFrame:
    return histogram(
        customers, "lifetime_days", bins, by="segment", count_name="customer_count"
    )
