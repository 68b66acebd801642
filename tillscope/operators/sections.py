"""Single-pass aggregation of the same measures by several dimensions, using grouping sets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, grouping, lit, when

from tillscope.functions.columns import ColumnOrName, as_column

TOTAL_SECTION = "total"
TOTAL_LABEL = "all"


@dataclass(frozen=True)
class Section:
    """A grouping dimension: rows are grouped by `key`, and `label` formats each key as text.

    The keys in `always` appear in the output even if they are absent from the input.
    """

    name: str
    key: ColumnOrName
    label: Callable[[str], Column] = as_column
    always: Sequence[object] = ()

    @property
    def column(self) -> str:
        return f"_{self.name}"


def append_placeholder_row(df: DataFrame, *keys: Column) -> DataFrame:
    """Append a row that is null except for the given keys, guaranteeing that its group exists."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(*keys)
    return df.unionByName(placeholder, allowMissingColumns=True)


def aggregate_by_section(
    df: DataFrame,
    sections: Sequence[Section],
    measures: Sequence[Column],
    total: bool = True,
) -> DataFrame:
    """Aggregate the measures into one row per `section` and `label`.

    A row with a null key is excluded from that section only. The grand total, labelled 'all', is
    returned even for empty input. Required groups come from placeholder rows that are null in every
    input column, so measures must ignore nulls: count a column, not '*'.
    """
    keyed = df.withColumns(
        {section.column: as_column(section.key) for section in sections}
    )
    if total:
        keyed = append_placeholder_row(keyed)
    for section in sections:
        if section.always:
            required_keys = explode(lit(list(section.always))).alias(section.column)
            keyed = append_placeholder_row(keyed, required_keys)

    key_columns = [section.column for section in sections]
    grouping_sets = [[column] for column in key_columns] + ([[]] if total else [])
    section_names = [
        when(grouping(section.column) == 0, section.name) for section in sections
    ]
    metrics = keyed.groupingSets(grouping_sets, *key_columns).agg(
        coalesce(*section_names, lit(TOTAL_SECTION)).alias("section"), *measures
    )
    label = coalesce(
        when(col("section") == TOTAL_SECTION, TOTAL_LABEL),
        *(section.label(section.column).cast("string") for section in sections),
    )
    measure_cols = metrics.columns[-len(measures) :]
    return metrics.select("section", label.alias("label"), *measure_cols).filter(
        "label IS NOT NULL"
    )
