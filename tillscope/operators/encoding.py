"""Label encoding for categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillscope.functions.columns import as_column
from tillscope.operators.joins import lookup_join
from tillscope.operators.profiling import distinct_values
from tillscope.operators.ranking import with_position
from tillscope.sources.models import Parameters, StoredModel
from tillscope.sources.outputs import Outputs
from tillscope.sources.workspace import stage_as_parquet


@dataclass(frozen=True)
class LabelEncoder(StoredModel):
    """Map each categorical feature's training values to zero-based codes in code-point order.

    The mapping is a lookup table of `feature`, `value` and `code` applied by a join, so there is
    no limit on cardinality. An encoder without features has no lookup table.
    """

    kind: ClassVar[str] = "label code"
    features: tuple[str, ...] = ()
    codes: DataFrame | None = None

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Self:
        """Fit the encoder on the non-null training values."""
        if not features:
            return cls()
        categories_df = distinct_values(train_df, features)
        codes_df = with_position(categories_df, ["value"], "code", by=["feature"])
        return cls(tuple(features), stage_as_parquet(codes_df))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `<feature>_code` column per feature; null and unseen values encode as null."""
        encoded_df = df
        for name in self.features:
            codes_df = self.codes.filter(col("feature") == name).select(
                col("value").alias(name),
                col("code").cast("int").alias(code_column(name)),
            )
            encoded_df = lookup_join(
                encoded_df.drop(code_column(name)), codes_df, name, "left"
            )
        output_cols = dict.fromkeys([*df.columns, *map(code_column, self.features)])
        return encoded_df.select(*map(as_column, output_cols))

    def has_unseen(self) -> Column:
        """Match transformed rows in which any feature has a category unseen in training."""
        return reduce(or_, map(is_unseen, self.features), lit(False))

    def parameters(self) -> Parameters:
        return {"features": self.features}

    def write_parts(self, outputs: Outputs) -> None:
        if self.features:
            outputs.write("codes", self.codes)

    @classmethod
    def restore(cls, params: Parameters, outputs: Outputs) -> Self:
        return cls(
            tuple(params["features"]),
            outputs.read("codes") if params["features"] else None,
        )


def code_column(feature: str) -> str:
    """Return the name of a feature's encoded column."""
    return f"{feature}_code"


def is_unseen(feature: str) -> Column:
    """Match transformed rows in which the feature is non-null but has no code."""
    return col(feature).isNotNull() & col(code_column(feature)).isNull()
