"""Churn model training, persistence, scoring and reporting."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import ClassVar, Literal, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    struct,
    transform,
    when,
)

from tillscope.errors import require_columns
from tillscope.functions.columns import ColumnOrName, as_column
from tillscope.functions.dates import month_bucket
from tillscope.operators.encoding import LabelEncoder, code_column, is_unseen
from tillscope.operators.evaluation import THRESHOLD
from tillscope.operators.filters import drop_missing
from tillscope.operators.linear import LinearModel, fit_logistic
from tillscope.operators.profiling import stack_columns
from tillscope.operators.ranking import top_n
from tillscope.operators.trees import BoostedTrees, fit_boosted_trees
from tillscope.sources.models import Parameters, StoredModel
from tillscope.sources.outputs import Outputs

Algorithm = Literal["logistic", "boosted_trees"]

LEARNERS = {"logistic": fit_logistic, "boosted_trees": fit_boosted_trees}
CLASSIFIERS = {
    classifier.kind: classifier for classifier in (LinearModel, BoostedTrees)
}


@dataclass(frozen=True)
class ChurnModel(StoredModel):
    """A churn classifier with its ordered features and a label encoder for the categorical ones."""

    kind: ClassVar[str] = "churn"
    features: tuple[str, ...]
    classifier: LinearModel | BoostedTrees
    encoder: LabelEncoder = field(default_factory=LabelEncoder)

    @property
    def text_features(self) -> tuple[str, ...]:
        return self.encoder.features

    def encode(self, df: DataFrame) -> DataFrame:
        """Label-encode categorical features, raising an error that names any missing column."""
        require_columns(df.columns, self.features, "The batch")
        return self.encoder.transform(df)

    def can_score(self, encoded_df: DataFrame) -> Column:
        """Match rows with no null features, unseen categories or numeric parse failures."""
        parse_checks = (
            col(name).isNotNull() | col(text_column(name)).isNull()
            for name in self._other_numbers(encoded_df)
        )
        return reduce(and_, parse_checks, self.classifier.scaler.is_complete())

    def problems(self, encoded_df: DataFrame) -> Column:
        """Return a row's validation errors as an array of (`feature`, `problem`, `bad_value`).

        A null feature is 'missing', and a category absent from training is 'unseen'. If the raw
        string of a numeric column is retained (see `text_column`), a parse failure is 'unreadable'.
        That is the only error reported for non-feature numeric columns, such as IDs.
        """

        def build_error_struct(name: str) -> Column:
            if name in self.text_features:
                raw_value = col(name)
                error_type = when(is_unseen(name), "unseen")
            else:
                raw_value = col(
                    text_column(name)
                    if text_column(name) in encoded_df.columns
                    else name
                )
                error_type = when(col(name).isNull(), "unreadable")
            null_error = "missing" if name in self.features else None
            return struct(
                lit(name).alias("feature"),
                when(raw_value.isNull(), null_error)
                .otherwise(error_type)
                .alias("problem"),
                raw_value.cast("string").alias("bad_value"),
            )

        errors = array(
            *map(build_error_struct, [*self.features, *self._other_numbers(encoded_df)])
        )
        return F.filter(errors, lambda error: error["problem"].isNotNull())

    def score(
        self,
        df: DataFrame,
        threshold: float = THRESHOLD,
        unseen_as_average: bool = False,
    ) -> DataFrame:
        """Score valid rows, adding `probability`, `prediction` and `prediction_text`.

        Rows with a null feature or unseen category are excluded (see `rejected`). With
        `unseen_as_average`, unseen categories are imputed with the mean training code instead.
        """
        encoded_df = self.encode(df)
        if unseen_as_average:
            means = dict(
                zip(self.classifier.scaler.features, self.classifier.scaler.means)
            )
            code_cols = map(code_column, self.text_features)
            encoded_df = encoded_df.withColumns(
                {c: coalesce(c, lit(means[c])) for c in code_cols}
            )
        scored_df = self.classifier.with_probability(
            encoded_df.filter(self.can_score(encoded_df))
        )
        return with_prediction(scored_df, threshold).drop(
            *map(code_column, self.text_features), *map(text_column, df.columns)
        )

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that `score` excludes, with a rejection `reason`."""
        encoded_df = self.encode(df)
        reasons = transform(
            self.problems(encoded_df),
            lambda error: concat_ws(" ", error.problem, error.feature),
        )
        return encoded_df.filter(~self.can_score(encoded_df)).select(
            *map(as_column, df.columns), array_join(reasons, ", ").alias("reason")
        )

    def parameters(self) -> Parameters:
        return {
            "features": self.features,
            "classifier": {
                "kind": self.classifier.kind,
                **self.classifier.parameters(),
            },
            "encoder": self.encoder.parameters(),
        }

    def write_parts(self, outputs: Outputs) -> None:
        self.classifier.write_parts(outputs)
        self.encoder.write_parts(outputs)

    @classmethod
    def restore(cls, params: Parameters, outputs: Outputs) -> Self:
        return cls(
            tuple(params["features"]),
            CLASSIFIERS[params["classifier"]["kind"]].restore(
                params["classifier"], outputs
            ),
            LabelEncoder.restore(params["encoder"], outputs),
        )

    def _other_numbers(self, df: DataFrame) -> list[str]:
        non_feature_cols = (name for name in df.columns if name not in self.features)
        return [name for name in non_feature_cols if text_column(name) in df.columns]


def text_column(name: str) -> str:
    """Return the name of the optional column holding a numeric column's raw string value."""
    return f"{name}_as_given"


def with_prediction(df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add prediction columns, set to 1 and 'Yes' if `probability` is strictly above `threshold`."""
    is_positive = col("probability") > threshold
    return df.withColumns(
        {
            "prediction": is_positive.cast("int"),
            "prediction_text": when(is_positive, "Yes").when(~is_positive, "No"),
        }
    )


def fit_encoder(
    train_df: DataFrame, features: Sequence[str]
) -> tuple[LabelEncoder, list[str]]:
    """Fit a label encoder on the string features and return it with all model input columns."""
    string_cols = [name for name in features if dict(train_df.dtypes)[name] == "string"]
    input_cols = [
        code_column(name) if name in string_cols else name for name in features
    ]
    return LabelEncoder.fit(train_df, string_cols), input_cols


def train_churn_model(
    train_df: DataFrame,
    features: Sequence[str],
    algorithm: Algorithm = "logistic",
    label_col: str = "churn",
) -> ChurnModel:
    """Fit the encoder, scaler and classifier on rows with no missing label or features.

    With fewer than two classes, fall back to a constant model that predicts the smoothed base rate.
    """
    complete_df = drop_missing(train_df, [*features, label_col])
    encoder, input_cols = fit_encoder(complete_df, features)
    num_churned, num_retained = complete_df.agg(
        *(count_if(col(label_col) == y) for y in (1, 0))
    ).collect()[0]
    if num_churned and num_retained:
        classifier = LEARNERS[algorithm](
            encoder.transform(complete_df), input_cols, label_col
        )
    else:
        classifier = LinearModel.constant(
            input_cols, math.log((num_churned + 1) / (num_retained + 1))
        )
    return ChurnModel(tuple(features), classifier, encoder)


def compute_feature_importance(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Rank a trained model's features by `importance`, their normalized absolute `weight`.

    Logistic weights are per standard deviation, and their sign gives the direction of the effect.
    """
    weights = dict(zip(model.features, model.classifier.weights))
    l1_norm = sum(map(abs, weights.values())) or 1.0
    ranked_features = sorted(weights, key=lambda name: (-abs(weights[name]), name))
    data = {
        "place": range(1, len(ranked_features) + 1),
        "feature": ranked_features,
        "importance": [abs(weights[name]) / l1_norm for name in ranked_features],
        "weight": [weights[name] for name in ranked_features],
    }
    schema = "place int, feature string, importance double, weight double"
    return spark.createDataFrame(pa.table(data), schema).coalesce(1)


def score_scenarios(
    scenarios_df: DataFrame,
    model: ChurnModel,
    defaults: Mapping[str, object],
    ranges: Mapping[str, tuple[float, float]],
) -> DataFrame:
    """Fill nulls with defaults and score the what-if scenarios that are `in_range`.

    A missing column is treated as all null. Unseen categories and unparseable values count as out
    of range. All scenarios are returned; those out of range have a null probability and
    prediction.
    """

    def fill_with_default(name: str) -> Column:
        if name not in scenarios_df.columns:
            return lit(defaults[name])
        raw_col = (
            text_column(name) if text_column(name) in scenarios_df.columns else name
        )
        return when(col(raw_col).isNull(), lit(defaults[name])).otherwise(col(name))

    encoded_df = model.encode(
        scenarios_df.withColumns({name: fill_with_default(name) for name in defaults})
    )
    range_checks = (
        col(name).between(low, high) for name, (low, high) in ranges.items()
    )
    in_range = coalesce(
        reduce(and_, range_checks, model.can_score(encoded_df)), lit(False)
    )
    scored_df = model.classifier.with_probability(encoded_df)
    output_exprs = {
        "in_range": in_range,
        "probability": when(in_range, col("probability")),
    }
    return with_prediction(scored_df.withColumns(output_exprs))


def churn_counts() -> list[Column]:
    """Return the `row_count` and predicted `churner_count` aggregates for scored rows."""
    return [count("*").alias("row_count"), F.sum("prediction").alias("churner_count")]


def churn_rate_by_month(scored_df: DataFrame, date_col: ColumnOrName) -> DataFrame:
    """Compute the predicted churn rate of scored rows per `order_month`."""
    return (
        drop_missing(
            scored_df.withColumn("order_month", month_bucket(date_col)), ["order_month"]
        )
        .groupBy("order_month")
        .agg(*churn_counts())
        .withColumn("churn_rate", col("churner_count") / col("row_count"))
    )


def churn_by_category(scored_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count scored rows and predicted churners per `feature` and `feature_value`."""
    return (
        stack_columns(scored_df, features, "string", keep=["prediction"])
        .groupBy("feature", col("value").alias("feature_value"))
        .agg(*churn_counts())
    )


def get_top_value_at_risk(
    scored_df: DataFrame, value_col: str, key_col: str, n: int
) -> DataFrame:
    """Return the top n predicted churners by `value_at_risk` (probability times positive value)."""
    churners_df = scored_df.filter((col("prediction") == 1) & (col(value_col) > 0))
    at_risk_df = churners_df.withColumn(
        "value_at_risk", col("probability") * col(value_col)
    )
    return top_n(at_risk_df, [desc("value_at_risk"), key_col], n)
