"""Tests for the load jobs and upload validation, using small synthetic files."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.helpers import rows
from tillscope.errors import InputError
from tillscope.plans.churn.scenarios import (
    account_scenario_scoring,
    churn_scenario_scoring,
)
from tillscope.plans.churn.scoring import churn_scoring_job
from tillscope.plans.churn.uploads import churn_upload_check
from tillscope.plans.menu.lines import menu_lines_load
from tillscope.plans.menu.sales import sales_by_category
from tillscope.plans.retail.cohorts import cohort_refresh
from tillscope.plans.retail.load import retail_lines_load
from tillscope.plans.shop.load import internet_sales_load
from tillscope.plans.shop.value import customer_value
from tillscope.sources import editions
from tillscope.sources.catalog import INTERNET_SALES, RETAIL_LINES, TABLES
from tillscope.sources.tables import MULTILINE_EXPORTS_KEY, read_table

SALES_HEADER = "\t".join(INTERNET_SALES.columns) + "\n"
SALE_ROW = "SO1\t1\t1\t5\t20240310\t2024-03-10 02:30:00\t9.5\t\t0.5\t2024-03-11\n"
INVALID_DATE_ROW = "SO2\t1\t1\t5\t20240310\tunknown\t1.0\t1.0\t0.0\t2024-03-11\n"
UNKNOWN_CUSTOMER_ROW = "SO3\t1\t9\t5\t20240311\t2024-03-11\t2.0\t1.0\t0.0\t2024-03-12\n"

RETAIL_CSV = """InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1,"CAFÉ, 7"" \\",3,1/31/2024 23:00,0.1,007,NA
2, MUG ,1,3/10/2024 2:05,2.5,007,
3,MUG,-1,3/10/2024 2:05,,,Côte
4,MUG,,3/10/2024 2:05,0,7,Côte
5,"",1,3/10/2024 2:05,0,7,Côte
6,MUG,1,yesterday,2.5,7,Côte
"""

UPLOAD_CSV = """channel,note,occupation,tenure,monetary_value,frequency,recency,row_id
web,"fine, really",Care,100,25.5,2,10,1
kiosk,,,100,25.5,2,10,2
app,,Care,NaN,lots,2,,3
"""


@pytest.fixture
def exports(tmp_path):
    def write_exports(files: dict[str, str], encoding: str = "utf-8") -> str:
        for name, text in files.items():
            path = tmp_path / "exports" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode(encoding))
        return str(tmp_path / "exports")

    return write_exports


@pytest.fixture
def shop_exports(exports) -> str:
    customers_tsv = (
        'CustomerKey\tGeographyKey\tFirstName\tLastName\n1\t2\tNA\t" a\t""b""\nc"\n'
    )
    return exports(
        {
            "dim_customer.tsv": customers_tsv,
            "internet_sales.tsv/first.tsv": SALES_HEADER
            + SALE_ROW
            + INVALID_DATE_ROW
            + UNKNOWN_CUSTOMER_ROW,
            "internet_sales.tsv/second.tsv": SALES_HEADER
            + INVALID_DATE_ROW
            + SALE_ROW
            + "SO4\t1\n",
        }
    )


def test_sales_load_keeps_duplicates_and_is_idempotent(spark, shop_exports, outputs):
    for _ in range(2):
        loaded = internet_sales_load(spark, shop_exports, outputs.folder)
    matched = ("SO1", datetime(2024, 3, 10, 2, 30), None, "NA", ' a\t"b"\nc')
    columns = (
        "sales_order_number",
        "order_date",
        "total_product_cost",
        "first_name",
        "last_name",
    )
    assert rows(loaded, *columns) == [
        matched,
        matched,
        ("SO3", datetime(2024, 3, 11), 1, None, None),
    ]

    quarantine = rows(outputs.read("internet_sales_quarantine"), "file", "raw_text")
    assert [(file.rsplit("/", 1)[1], text) for file, text in quarantine] == [
        ("first.tsv", INVALID_DATE_ROW.strip()),
        ("second.tsv", INVALID_DATE_ROW.strip()),
        ("second.tsv", "SO4\t1"),
    ]


@pytest.mark.parametrize("batch", ["a_wrong.tsv", "z_wrong.tsv"])
def test_invalid_header_in_any_batch_fails_load_and_preserves_previous_output(
    spark, shop_exports, exports, outputs, batch
):
    internet_sales_load(spark, shop_exports, outputs.folder)
    exports(
        {
            f"internet_sales.tsv/{batch}": SALES_HEADER.replace("tax_amt", "freight")
            + SALE_ROW
        }
    )
    with pytest.raises(InputError, match="tax_amt"):
        internet_sales_load(spark, shop_exports, outputs.folder)
    assert read_table(spark, outputs.folder, INTERNET_SALES).count() == 3


def test_retail_load_partitions_by_month_and_quarantines_invalid_rows(
    spark, exports, outputs
):
    export_dir = exports({"retail_lines.csv": RETAIL_CSV}, "latin-1")
    for _ in range(2):
        loaded = retail_lines_load(spark, export_dir, outputs.folder)
    assert rows(loaded.drop("quantity", "invoice_date", "unit_price")) == [
        ("1", 'CAFÉ, 7" \\', "007", "NA", 0.3, "ok"),
        ("2", " MUG ", "007", None, 2.5, "ok"),
        ("3", "MUG", None, "Côte", None, "no_customer"),
        ("4", "MUG", "7", "Côte", None, "bad_quantity"),
        ("5", None, "7", "Côte", 0, "bad_price"),
        ("6", "MUG", "7", "Côte", 2.5, "unreadable"),
    ]
    partition_dirs = Path(editions.current(spark, outputs.folder)).glob(
        "clean_lines.parquet/*=*"
    )
    assert sorted(path.name[-10:] for path in partition_dirs) == [
        "2024-01-01",
        "2024-03-01",
    ]
    raw_texts = rows(outputs.read("quarantine"), "raw_text")
    assert raw_texts == [("6,MUG,1,yesterday,2.5,7,Côte",)] + [(None,)] * 3


def test_shop_reports_read_load_output(spark, shop_exports, exports, outputs):
    exports({"dim_date.tsv": "DateKey\tFullDateAlternateKey\n20240310\t2024-03-10\n"})
    internet_sales_load(spark, shop_exports, outputs.folder)
    assert rows(customer_value(spark, outputs.folder), "customer_key", "revenue") == [
        (1, 19)
    ]


def test_cohort_refresh_requires_load_date_only_when_filtering_on_it(
    spark, exports, outputs
):
    export_dir = exports(
        {"retail_lines.csv": RETAIL_CSV.replace("yesterday", "4/1/2024 9:00")},
        "latin-1",
    )
    cohorts = cohort_refresh(spark, export_dir, outputs.folder, batch_id=1)
    january = date(2024, 1, 1)
    april = date(2024, 4, 1)
    assert rows(cohorts, "cohort_month", "cohort_index") == [
        (january, 0),
        (january, 2),
        (april, 0),
    ]
    with pytest.raises(InputError, match="load_date"):
        cohort_refresh(spark, export_dir, outputs.folder, batch_id=2, first_load=april)


def test_export_is_splittable_when_multiline_is_disabled(spark, exports):
    header, line = RETAIL_CSV.splitlines(keepends=True)[:2]
    export_dir = exports({"retail_lines.csv": header + line * 1000}, "latin-1")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    assert read_table(session, export_dir, RETAIL_LINES).rdd.getNumPartitions() == 1
    session.conf.set(MULTILINE_EXPORTS_KEY, "false")
    df = read_table(session, export_dir, RETAIL_LINES)
    assert df.rdd.getNumPartitions() > 1 and df.count() == 1000


def test_menu_load_uses_per_table_encoding(spark, exports, outputs):
    exports(
        {"pizza_types.csv": 'pizza_type_id,name,category\né,"Crème, brûlée",Süß\n'},
        "latin-1",
    )
    export_dir = exports(
        {
            "pizzas.csv": "pizza_id,pizza_type_id,size,price\nΩ,é,S,10.1\n",
            "pizza_orders.csv": "order_id,date,time\n1,2024-01-06,18:05:00\n2,2024-01-06,noon\n",
            "pizza_order_details.csv": "order_id,pizza_id,quantity\n1,Ω,3\n2,,1\n",
        }
    )
    day = date(2024, 1, 6)
    assert rows(menu_lines_load(spark, export_dir, outputs.folder)) == [
        (
            1,
            "Ω",
            3,
            "S",
            10.1,
            "Crème, brûlée",
            "Süß",
            day,
            datetime(2024, 1, 6, 18, 5),
            30.3,
        ),
        (2, None, 1, None, None, None, None, day, None, None),
    ]
    assert rows(outputs.read("unreadable_times")) == [(2, day, "noon")]


def test_upload_check_reports_all_validation_errors(
    spark, awkward_dir, exports, outputs
):
    upload = exports({"batch.csv": UPLOAD_CSV})
    assert rows(churn_upload_check(spark, awkward_dir, upload, outputs.folder)) == [
        (2, "channel", "unseen", "kiosk"),
        (2, "occupation", "missing", None),
        (3, "monetary_value", "unreadable", "lots"),
        (3, "recency", "missing", None),
        (3, "tenure", "unreadable", "NaN"),
    ]
    assert rows(outputs.read("sound_rows")) == [(1, 10, 2, 25.5, 100, "Care", "web")]


def test_upload_scoring_scores_valid_rows_and_quarantines_invalid_rows(
    spark, awkward_dir, exports, outputs
):
    upload = exports({"batch.csv": UPLOAD_CSV})
    scored = churn_scoring_job(spark, awkward_dir, outputs.folder, upload=upload)
    assert rows(scored, "row_id", "prediction_text") == [(1, "No")]
    assert rows(outputs.read("quarantine"), "row_id", "reason") == [
        (2, "missing occupation, unseen channel"),
        (3, "missing recency, unreadable monetary_value, unreadable tenure"),
    ]
    assert outputs.read("churn_rate_by_month").isEmpty()


def test_row_id_is_required_for_upload_check_but_not_scoring(
    spark, awkward_dir, exports
):
    upload = exports({"batch.csv": UPLOAD_CSV.replace("row_id", "ticket")})
    assert churn_scoring_job(spark, awkward_dir, upload=upload).count() == 1
    with pytest.raises(InputError, match="row_id"):
        churn_upload_check(spark, awkward_dir, upload)


def test_upload_check_error_names_missing_feature_column(spark, awkward_dir, exports):
    upload = exports({"batch.csv": UPLOAD_CSV.replace("tenure", "age")})
    with pytest.raises(InputError, match=r"lacks the column\(s\) tenure;"):
        churn_upload_check(spark, awkward_dir, upload)


def test_upload_header_matching_ignores_case_and_underscores(
    spark, awkward_dir, exports
):
    renamed_csv = UPLOAD_CSV.replace("recency", "Recency").replace(
        "monetary_value", "MonetaryValue"
    )
    scored = churn_scoring_job(
        spark, awkward_dir, upload=exports({"batch.csv": renamed_csv})
    )
    assert rows(scored, "row_id") == [(1,)]


def test_malformed_id_is_reported_and_quarantined(spark, awkward_dir, exports, outputs):
    header, valid_row = UPLOAD_CSV.splitlines()[:2]
    upload = exports(
        {
            "batch.csv": f"{header},account_id\n{valid_row},A-17\n{valid_row}0,\n{valid_row}1,8\n"
        }
    )
    validation_errors = churn_upload_check(spark, awkward_dir, upload)
    assert rows(validation_errors) == [(1, "account_id", "unreadable", "A-17")]
    scored = churn_scoring_job(spark, awkward_dir, outputs.folder, upload=upload)
    assert rows(scored, "row_id", "account_id") == [(10, None), (11, 8)]
    assert rows(outputs.read("quarantine"), "row_id", "reason") == [
        (1, "unreadable account_id")
    ]


def test_missing_values_in_scenario_file_are_imputed(spark, awkward_dir, exports):
    scenarios_csv = "row_id,Recency,channel\n1,5,web\n2,900,\n3,,kiosk\n4,soon,web\n"
    path = exports({"scenarios.csv": scenarios_csv})
    scored = account_scenario_scoring(spark, awkward_dir, scenarios=path)
    recent, lapsed, unseen, malformed = rows(
        scored, "row_id", "in_range", "probability"
    )
    assert recent[2] < lapsed[2]
    assert unseen[1:] == malformed[1:] == (False, None)
    assert scored.filter(
        "tenure IS NULL OR occupation IS NULL OR channel IS NULL"
    ).isEmpty()
    retail_scored = churn_scenario_scoring(spark, awkward_dir, scenarios=path)
    with_recency = retail_scored.filter("row_id != 3")
    assert rows(with_recency, "recency", "tenure") == [(5, 90), (900, 90), (None, 90)]
