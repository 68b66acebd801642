"""Retail RFM (recency, frequency, monetary) metrics, customer segmentation and historical CLV.

Two RFM definitions are supported. "By orders" counts invoices and nets out returns. "By lines"
counts cleaned lines and measures recency from the day after the latest cleaned line.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.commands import job, report
from tillscope.operators.customers import RFM_FEATURES, compute_net_spend, compute_rfm
from tillscope.operators.distributions import histogram
from tillscope.operators.sales import aggregate_visits, transactions_by
from tillscope.operators.scaling import Scaler, standardize
from tillscope.operators.segments import (
    ELBOW_KS,
    SegmentFits,
    fit_segments,
    segment_sizes,
)
from tillscope.parallel import run_concurrently
from tillscope.plans.retail.activity import active_customers, headline_figures
from tillscope.plans.retail.lines import (
    read_clean_lines,
    read_identified_lines,
    apply_value_filters,
)
from tillscope.sources.outputs import Outputs, publish
from tillscope.sources.workspace import stage_as_parquet

SEGMENT_COUNTS = range(2, 11)


def compute_rfm_by_orders(identified_lines: DataFrame) -> DataFrame:
    """Compute RFM using the distinct invoice count as frequency."""
    return compute_rfm(identified_lines).drop("tenure")


def compute_rfm_by_lines(clean_lines: DataFrame) -> DataFrame:
    """Compute RFM using the line count as frequency, with a minimum recency of 1."""
    return compute_rfm(clean_lines, count="lines", days_after_latest=1).drop("tenure")


def validate_segment_count(k: int | None) -> None:
    """Raise ValueError if k is set and outside the supported range."""
    if k is not None and k not in SEGMENT_COUNTS:
        raise ValueError(
            f"k must be from {SEGMENT_COUNTS[0]} to {SEGMENT_COUNTS[-1]}, not {k}"
        )


def write_segments(outputs: Outputs, customers: DataFrame, k: int | None) -> DataFrame:
    """Cluster customers by RFM and write the assignments, segment sizes and cost curve.

    If k is None, it is selected with the elbow method.
    """
    fits = _fit_rfm_segments(customers, k)
    selected_k = k or fits.elbow()
    segmented = fits.models[selected_k].assign(
        customers.withColumn("k", lit(selected_k)), "cluster"
    )
    cost_curve = fits.curve(outputs.spark)
    written = outputs.write_all(
        rfm_segments=segmented,
        segment_sizes=segment_sizes(segmented, "cluster"),
        cost_by_k=lambda: cost_curve.limit(0) if customers.isEmpty() else cost_curve,
    )
    return written["rfm_segments"]


@job
def rfm_segmentation_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    start: datetime | None = None,
    end: datetime | None = None,
    countries: Sequence[str] = (),
) -> DataFrame:
    """Write k RFM segments for all retail customers, along with the activity and CLV report.

    The time range and country filters apply only to the report; segmentation uses all lines.
    """
    validate_segment_count(k)
    visits = stage_as_parquet(
        aggregate_visits(
            read_identified_lines(spark, input_dir), "invoice_date", "country"
        )
    )
    with publish(spark, output_dir) as outputs:
        steps = [
            lambda: write_segments(outputs, compute_rfm_by_orders(visits), k),
            lambda: _write_activity(
                outputs, apply_value_filters(visits, start, end, countries)
            ),
        ]
        segmented, _ = run_concurrently(spark, steps)
    return segmented.drop("k")


@job
def rfm_elbow_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write line-based RFM segments, their sizes and the cost curve, using the elbow method."""
    customers = compute_rfm_by_lines(read_clean_lines(spark, input_dir))
    with publish(spark, output_dir) as outputs:
        return write_segments(outputs, customers, k=None)


@report
def rfm_by_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return recency, invoice count and net spend per retail customer, raw and as z-scores."""
    return standardize(
        compute_rfm_by_orders(read_identified_lines(spark, input_dir)), RFM_FEATURES
    )


@report
def rfm_by_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return recency, line count and gross spend per customer, excluding returns and free items."""
    return compute_rfm_by_lines(read_clean_lines(spark, input_dir))


@report
def rfm_segments(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """Return order-based RFM and cluster per customer, with clusters in ascending mean spend."""
    validate_segment_count(k)
    customers = compute_rfm_by_orders(read_identified_lines(spark, input_dir))
    return _fit_rfm_segments(customers, k).models[k].assign(customers, "cluster")


@report
def rfm_elbow_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the clustering cost of line-based RFM for k from 2 to 9, with the elbow flagged."""
    return _fit_rfm_segments(
        compute_rfm_by_lines(read_clean_lines(spark, input_dir)), k=None
    ).curve(spark)


@report
def historical_clv(
    spark: SparkSession,
    input_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    countries: Sequence[str] = (),
) -> DataFrame:
    """Return net spend per retail customer, optionally filtered by time range and country."""
    return compute_net_spend(
        apply_value_filters(
            read_identified_lines(spark, input_dir), start, end, countries
        )
    )


@report
def clv_histogram(spark: SparkSession, input_dir: str, bins: int = 30) -> DataFrame:
    """Return a histogram of net lifetime spend per retail customer."""
    return _spend_histogram(
        compute_net_spend(read_identified_lines(spark, input_dir)), bins
    )


def _write_activity(outputs: Outputs, lines: DataFrame) -> None:
    outputs.write_all(
        kpis=headline_figures(lines),
        transactions_by_country=lambda: transactions_by(lines, "country"),
        monthly_active_customers=active_customers(lines),
        clv_histogram=lambda: _spend_histogram(
            outputs.write("clv", compute_net_spend(lines)), 30
        ),
    )


def _fit_rfm_segments(customers: DataFrame, k: int | None) -> SegmentFits:
    scaler = Scaler.fit(customers, RFM_FEATURES)
    return fit_segments(
        customers, "customer_id", scaler, [k] if k else ELBOW_KS, "monetary"
    )


def _spend_histogram(spend: DataFrame, bins: int) -> DataFrame:
    return histogram(spend, "clv", bins, count_name="customer_count")
