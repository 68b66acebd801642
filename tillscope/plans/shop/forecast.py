"""Spend forecasting for shop customers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tillscope.commands import job
from tillscope.operators.customers import (
    VALUE_FEATURES,
    customer_snapshots,
    latest_sale,
)
from tillscope.operators.evaluation import regression_metrics
from tillscope.operators.linear import fit_least_squares
from tillscope.plans.shop.lines import (
    STAR_TABLES,
    as_sales_lines,
    join_calendar,
    filter_known_customers,
)
from tillscope.sources.models import resolve_model_folder
from tillscope.sources.outputs import publish
from tillscope.sources.tables import read_tables

TODAY = 0


@job
def clv_prediction_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    horizon_days: int = 180,
) -> DataFrame:
    """Train and evaluate a future-spend regression model, and write a forecast per shop customer.

    The training cutoff is two horizons before the latest sale and the test cutoff is one horizon
    before that sale, so test labels do not leak into training. The model is saved to `model_dir`,
    which defaults to `model` under the output directory. Returns the scored test set.
    """
    train_days_back = 2 * horizon_days
    test_days_back = horizon_days
    tables = read_tables(spark, input_dir, *STAR_TABLES)
    snapshots = _build_snapshots(
        *tables, [train_days_back, test_days_back, TODAY], horizon_days
    )
    with publish(spark, output_dir) as outputs:
        features = outputs.write("features", snapshots)
        fitted_model = fit_least_squares(
            _as_of(features, train_days_back), VALUE_FEATURES, "actual_spend"
        )
        model = fitted_model.save(spark, resolve_model_folder(model_dir, output_dir))
        predicted_spend = greatest(model.score(), lit(0.0)).alias("predicted_spend")
        test_predictions = _as_of(features, test_days_back).select("*", predicted_spend)
        outputs.write_all(
            test_error=regression_metrics(
                test_predictions, "actual_spend", "predicted_spend"
            ),
            predicted_spend=_as_of(features, TODAY).select(
                "customer_key", predicted_spend
            ),
        )
    return test_predictions


def _build_snapshots(
    sales: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    days_back: list[int],
    horizon_days: int,
) -> DataFrame:
    """Build feature snapshots for known customers at each cutoff.

    The customer dimension is joined only after aggregation, never to individual sales lines.
    """

    def get_reference_time(visits: DataFrame) -> Column:
        last_sales = visits.groupBy("customer_id").agg(
            F.max("sold_at").alias("sold_at")
        )
        return latest_sale(filter_known_customers(last_sales, customers))

    lines = as_sales_lines(join_calendar(sales, dates))
    snapshots = customer_snapshots(lines, days_back, horizon_days, get_reference_time)
    label = when(col("days_back") != TODAY, col("future_spend")).alias("actual_spend")
    return filter_known_customers(snapshots, customers).select(
        "days_back", "cutoff", "customer_key", *VALUE_FEATURES, label
    )


def _as_of(features: DataFrame, days_back: int) -> DataFrame:
    return features.filter(col("days_back") == days_back).drop("days_back", "cutoff")
