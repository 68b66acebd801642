"""Report presets: examples of the general reports with predefined filters.

They are not commands, and nothing else depends on them. Copy one to define your own preset.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans.menu.lines import menu_lines
from tillscope.plans.menu.sales import menu_drilldown_job
from tillscope.plans.retail.cohorts import cohort_retention
from tillscope.plans.retail.lines import clean_lines, identified_lines
from tillscope.plans.retail.rfm import historical_clv

VALUE_PERIOD = (datetime(2023, 1, 1), datetime(2023, 12, 1))
VALUE_COUNTRIES = ("Eldmark", "Côte Vermeil", "São Brelo")
CAMPAIGN_DAYS = (date(2023, 1, 1), date(2024, 6, 28))
CAMPAIGN_PRODUCTS = (
    "MOONFERN MUG OCHRE",
    "MOONFERN MUG TEAL",
    "WOOLCOMET DOOR HOOK OCHRE",
)
CAMPAIGN_COUNTRIES = ("Eldmark", "Norvessa", "Côte Vermeil")
FEATURED_DAYS = (date(2024, 3, 1), date(2024, 8, 30))
FEATURED_CATEGORY = "Garden"
FEATURED_WEEKDAY = "Friday"


def campaign_product_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return clean retail lines for the campaign products and countries, with no date filter."""
    return clean_lines(
        spark, input_dir, products=CAMPAIGN_PRODUCTS, countries=CAMPAIGN_COUNTRIES
    )


def campaign_day_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all clean retail lines in the campaign date range, including the entire last day."""
    return clean_lines(spark, input_dir, *CAMPAIGN_DAYS)


def campaign_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly cohort retention for the campaign products, countries and date range."""
    return cohort_retention(
        spark, input_dir, "month", *CAMPAIGN_DAYS, CAMPAIGN_PRODUCTS, CAMPAIGN_COUNTRIES
    )


def value_period_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return identified retail lines in the CLV report period, which ends at an exact timestamp."""
    return identified_lines(spark, input_dir, *VALUE_PERIOD)


def value_period_clv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return net spend per retail customer for the CLV report period and countries."""
    return historical_clv(spark, input_dir, *VALUE_PERIOD, VALUE_COUNTRIES)


def featured_category_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return menu order lines for the featured category."""
    return menu_lines(spark, input_dir, category=FEATURED_CATEGORY)


def featured_weekday_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return menu order lines for the featured weekday."""
    return menu_lines(spark, input_dir, weekday=FEATURED_WEEKDAY)


def featured_drilldown(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the menu sales report for the featured date range, category and weekday."""
    return menu_drilldown_job(
        spark,
        input_dir,
        output_dir,
        *FEATURED_DAYS,
        FEATURED_CATEGORY,
        FEATURED_WEEKDAY
    )
