"""Gradient-boosted trees, for churn that no weighted sum of the features explains."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from tillscope.operators.scaling import Scaler
from tillscope.sources import files
from tillscope.sources.models import Parameters, StoredModel
from tillscope.sources.outputs import Outputs
from tillscope.sources.workspace import checkpointed

_WORKING_COLUMNS = {"featuresCol": "_features", "predictionCol": "_prediction"}


@dataclass(frozen=True)
class BoostedTrees(StoredModel):
    """An MLlib GBT classification model bundled with its feature scaler."""

    kind: ClassVar[str] = "boosted trees"
    scaler: Scaler
    trees: GBTClassificationModel

    @property
    def weights(self) -> tuple[float, ...]:
        """Feature importances, as each feature's share of the total split gain."""
        return tuple(self.trees.featureImportances.toArray().tolist())

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the `probability` of label 1, which is null if any feature is null."""
        # MLlib cannot skip rows, so impute missing features with the mean and null out those scores.
        scored = self.trees.transform(df.withColumn("_features", self.scaler.vector()))
        probability = when(self.scaler.is_complete(), vector_to_array("probability")[1])
        return scored.withColumn("probability", probability).drop(
            self.trees.getRawPredictionCol(), *_WORKING_COLUMNS.values()
        )

    def parameters(self) -> Parameters:
        return {"scaler": self.scaler.parameters()}

    def write_parts(self, outputs: Outputs) -> None:
        self.trees.write().session(outputs.spark).save(
            files.join_path(outputs.folder, "trees")
        )

    @classmethod
    def restore(cls, params: Parameters, outputs: Outputs) -> Self:
        reader = GBTClassificationModel.read().session(outputs.spark)
        trees = reader.load(files.join_path(outputs.folder, "trees"))
        return cls(Scaler.restore(params["scaler"], outputs), trees)


def fit_boosted_trees(
    training: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 20,
    depth: int = 3,
    seed: int = 42,
) -> BoostedTrees:
    """Fit a GBT classifier for a 0/1 label on null-free rows. Takes one pass per tree level."""
    scaler = Scaler.fit(training, features)
    examples = checkpointed(training.select(scaler.vector().alias("_features"), label))
    estimator = GBTClassifier(
        labelCol=label,
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.2,
        seed=seed,
        **_WORKING_COLUMNS
    )
    return BoostedTrees(scaler, estimator.fit(examples))
