"""Tests for job outputs and the handling of reruns, filters, exports and invalid inputs."""

from datetime import date, datetime

import pytest

from tests.helpers import assert_matches_sql, rows
from tillscope.errors import InputError, ModelError
from tillscope.plans.churn.scoring import churn_scoring_job
from tillscope.plans.menu import orders_sql
from tillscope.plans.menu.sales import menu_drilldown_job, menu_sales_job
from tillscope.plans.retail.cohorts import retail_cohort_job
from tillscope.plans.retail.rfm import (
    historical_clv,
    rfm_by_orders,
    rfm_segmentation_job,
)
from tillscope.plans.shop import profitability_sql
from tillscope.plans.shop.lines import SNOWFLAKE_TABLES
from tillscope.plans.shop.profitability import profitability_job
from tillscope.plans.shop.segments import value_segmentation_job
from tillscope.plans.shop.value import customer_value_job
from tillscope.sources.delimited import write_delimited
from tillscope.sources.tables import export_path, read_table

MENU_OUTPUTS = {
    "size_mix": orders_sql.MENU_SIZE_MIX,
    "order_totals": orders_sql.PRICE_SENSITIVITY,
    "order_size_histogram": orders_sql.ORDER_SIZE_HISTOGRAM,
    "spend_segments": None,
    "sales_report": None,
}


def test_rerun_with_region_filter_overwrites_outputs(spark, awkward_dir, outputs):
    customer_value_job(spark, awkward_dir, outputs.folder)
    region_df = customer_value_job(
        spark, awkward_dir, outputs.folder, region="Norvessa"
    )
    assert set(rows(outputs.read("customer_value"), "country")) == {("Norvessa",)}
    assert rows(outputs.read("kpis"), "customer_count") == [(region_df.count(),)] * 2


def test_filters_apply_to_clv_report_but_not_segments(spark, sample_dir, outputs):
    filters = {"start": datetime(2024, 1, 1), "countries": ["Eldmark"]}
    segmented = rfm_segmentation_job(spark, sample_dir, outputs.folder, k=2, **filters)
    assert segmented.count() == rfm_by_orders(spark, sample_dir).count()
    assert rows(outputs.read("segment_sizes"), "cluster") == [(0,), (1,)]
    assert rows(outputs.read("clv")) == rows(
        historical_clv(spark, sample_dir, **filters)
    )


def test_empty_menu_selection_returns_zero_totals(spark, sample_dir, outputs):
    report = menu_drilldown_job(spark, sample_dir, outputs.folder, category="Dessert")
    assert rows(report.filter("section != 'weekday'")) == [("total", "all", 0, 0, 0)]
    assert (
        rows(report.filter("section = 'weekday'").drop("label"))
        == [("weekday", None, 0, 0)] * 7
    )
    assert outputs.read("spend_segments").isEmpty()
    assert not outputs.read("categories").isEmpty()


def test_job_reads_delimited_exports(spark, sample_dir, tmp_path):
    for table in SNOWFLAKE_TABLES:
        path = export_path(str(tmp_path), table)
        write_delimited(read_table(spark, sample_dir, table), path, table.dialect)
    report = profitability_job(spark, str(tmp_path))
    assert_matches_sql(report, sample_dir, profitability_sql.PROFITABILITY_JOB)


def test_job_with_invalid_inputs_writes_no_output(spark, sample_dir, tmp_path, outputs):
    with pytest.raises(InputError, match="internet_sales is not in"):
        customer_value_job(spark, str(tmp_path / "absent"), outputs.folder)
    with pytest.raises(ModelError, match="No segment model"):
        value_segmentation_job(
            spark, sample_dir, outputs.folder, str(tmp_path / "absent")
        )
    with pytest.raises(ValueError, match="from 2 to 10"):
        rfm_segmentation_job(spark, sample_dir, outputs.folder, k=11)
    assert not list(tmp_path.iterdir())
