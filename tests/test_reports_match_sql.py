"""Tests that every report and job with a reference SQL query matches its result in DuckDB."""

import importlib
import importlib.util
import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.helpers import assert_matches_sql, assert_same_table, physical_plan, run_sql
from tillscope.cli import discover_commands
from tillscope.parallel import run_concurrently
from tillscope.plans import presets

COMMANDS = {name: command.function for name, command in discover_commands().items()} | {
    name: function
    for name, function in inspect.getmembers(presets, inspect.isfunction)
    if function.__module__ == presets.__name__
}
DATA_DIR_FIXTURES = ("awkward_dir", "empty_dir", "sample_dir")


def get_reference_sql(name: str) -> str | None:
    """Return the SQL constant named after the command from its sibling `_sql` module, or None."""
    module_name = f"{COMMANDS[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return None


def runs_on_a_folder(name: str) -> bool:
    """Return whether a command needs only a table directory. Load jobs need export files."""
    params = list(inspect.signature(COMMANDS[name]).parameters.values())[2:]
    return not name.endswith("_load") and all(p.default is not p.empty for p in params)


COMMANDS_WITH_SQL = sorted(name for name in COMMANDS if get_reference_sql(name))

# One report for each join or sort strategy that is specific to large tables.
COMMANDS_WITH_SHUFFLE = [
    "cohort_assignment",
    "internet_cohort_job",
    "join_loss_audit",
    "menu_lines",
    "segment_revenue_box_stats",
    "churn_model_evaluation",
]


@pytest.fixture(scope="module")
def results(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected test cases concurrently, since each is too small to use all cores."""
    data_dirs = {
        dataset: request.getfixturevalue(dataset) for dataset in DATA_DIR_FIXTURES
    }

    def run_command(name: str, dataset: str) -> tuple[DataFrame, pa.Table]:
        df = COMMANDS[name](spark, data_dirs[dataset])
        return df, df.toArrow()

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_command, *case) for case in cases}


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_result_matches_sql(request, results, name, tables):
    df, actual = results[name, tables].result()
    assert_same_table(
        actual, run_sql(request.getfixturevalue(tables), get_reference_sql(name))
    )
    plan = physical_plan(df)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", COMMANDS_WITH_SHUFFLE)
def test_result_matches_sql_without_broadcasts(spark, as_if_large, awkward_dir, name):
    assert_matches_sql(
        COMMANDS[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name", sorted(filter(runs_on_a_folder, set(COMMANDS) - set(COMMANDS_WITH_SQL)))
)
def test_commands_without_sql_handle_empty_tables(spark, empty_dir, awkward_dir, name):
    empty_result, populated_result = run_concurrently(
        spark,
        [partial(COMMANDS[name], spark, path) for path in (empty_dir, awkward_dir)],
    )
    assert empty_result.dtypes == populated_result.dtypes[: len(empty_result.dtypes)]
    assert len(empty_result.collect()) <= len(populated_result.collect()) > 0
