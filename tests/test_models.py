"""Tests for churn and spend models: scoring, degenerate training sets and holdout performance."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.brute_force import area_under_curve, matrix
from tests.helpers import assert_matches_sql, rows
from tillscope.errors import InputError, ModelError
from tillscope.operators import churn
from tillscope.operators.churn import ChurnModel
from tillscope.operators.customers import VALUE_FEATURES
from tillscope.operators.evaluation import classification_metrics, regression_metrics
from tillscope.operators.linear import fit_least_squares
from tillscope.plans.churn import scenarios, scoring
from tillscope.plans.churn.features import read_snapshots
from tillscope.plans.churn.model import churn_model_comparison, churn_model_training
from tillscope.plans.retail import churn as retail_churn
from tillscope.plans.shop.forecast import clv_prediction_job
from tillscope.plans.shop.forecast_sql import TEST_FEATURES

EXAMPLES_SCHEMA = "recency int, noise int, channel string, churn int"


@pytest.fixture(scope="module", params=churn.LEARNERS)
def model(request, frame) -> ChurnModel:
    """Churn model trained on data where recency is the only predictive feature."""
    rng = np.random.default_rng(0)
    examples = [
        (
            recency,
            int(rng.integers(9)),
            "app" if recency % 2 else "web",
            int(rng.random() < prob),
        )
        for recency, prob in enumerate(np.linspace(0, 1, 400))
    ]
    features = ["recency", "noise", "channel"]
    return churn.train_churn_model(
        frame(examples, EXAMPLES_SCHEMA).coalesce(1), features, request.param
    )


def assert_beats_the_baselines(scored) -> None:
    probability, recency, label = matrix(scored, "probability", "recency", "churn").T
    assert len(label) >= 500
    assert np.all((probability >= 0) & (probability <= 1))
    assert (
        area_under_curve(probability, label) >= area_under_curve(recency, label) - 0.02
    )
    assert np.mean((probability - label) ** 2) < label.var()


def test_churn_threshold_is_exclusive(frame):
    df = frame([(0.49,), (0.5,), (0.51,), (None,)], "probability double")
    flagged = churn.with_prediction(df)
    assert rows(flagged) == [
        (0.49, 0, "No"),
        (0.5, 0, "No"),
        (0.51, 1, "Yes"),
        (None, None, None),
    ]


def test_rows_are_scored_or_rejected_with_reasons(frame, model):
    batch = frame(
        [(5, 1, "web", 0), (390, 1, "app", 0), (None, 1, "Web", 0)], EXAMPLES_SCHEMA
    )
    assert rows(model.score(batch), "recency", "prediction") == [(5, 0), (390, 1)]
    assert rows(model.rejected(batch), "reason") == [
        ("missing recency, unseen channel",)
    ]
    with pytest.raises(InputError, match="lacks the column.* noise"):
        model.score(batch.drop("noise"))


def test_unseen_category_can_be_scored_as_average(frame, model):
    batch = frame(
        [(200, 1, channel, 0) for channel in ("app", "kiosk", "web")], EXAMPLES_SCHEMA
    )
    app, kiosk, web = rows(
        model.score(batch, unseen_as_average=True), "channel", "probability"
    )
    assert min(app[1], web[1]) <= kiosk[1] <= max(app[1], web[1])


def test_reloaded_model_produces_identical_scores(spark, frame, model, tmp_path):
    batch = frame(
        [(recency, 3, "app", 0) for recency in range(0, 400, 37)], EXAMPLES_SCHEMA
    )
    model.save(spark, str(tmp_path))
    assert rows(ChurnModel.load(spark, str(tmp_path)).score(batch)) == rows(
        model.score(batch)
    )


def test_feature_importance_uses_saved_model(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    importance = retail_churn.churn_feature_importance(
        spark, "no tables", model_dir=str(tmp_path)
    )
    assert rows(importance) == rows(churn.compute_feature_importance(spark, model))


def test_predictive_feature_has_highest_importance(spark, model):
    top, *others = rows(churn.compute_feature_importance(spark, model))
    # Later trees fit the residuals, which are noise, inflating the other features' importance.
    min_importance = {"linear": 0.7, "boosted trees": 0.5}[model.classifier.kind]
    assert top[:2] == (1, "recency") and top[2] > min_importance and top[3] > 0
    assert top[2] + sum(row[2] for row in others) == pytest.approx(1)


def test_score_scenarios_fills_defaults_and_validates_ranges(frame, model):
    df = frame(
        [(None, 1, "web", 0), (400, 1, None, 0), (401, 1, "web", 0)], EXAMPLES_SCHEMA
    )
    defaults = {"recency": 7, "channel": "app"}
    ranges = {"recency": (0, 400)}
    scored = churn.score_scenarios(df, model, defaults, ranges)
    assert rows(scored, "recency", "channel", "in_range", "prediction") == [
        (7, "web", True, 0),
        (400, "app", True, 1),
        (401, "web", False, None),
    ]


@pytest.mark.parametrize(
    ("examples", "low", "high"),
    [
        ([], 0.5, 0.5),
        ([(1, 1), (2, 1)], 0.7, 0.8),
        ([(1, 0), (2, 0)], 0.2, 0.3),
        ([(5, 0), (5, 1)], 0.49, 0.51),
        ([(1, 0), (2, 1)], 0.99, 1.0),
    ],
    ids=["no rows", "all churn", "none churn", "constant feature", "separable"],
)
def test_degenerate_training_sets_produce_valid_probabilities(
    frame, examples, low, high
):
    fitted = churn.train_churn_model(frame(examples, "x int, churn int"), ["x"])
    ((probability,),) = rows(fitted.score(frame([(2,)], "x int")), "probability")
    assert low <= probability <= high


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([(x, x * x, 3 + 2 * x - x * x) for x in range(9)], 3),
        ([(x, 2 * x, 1 + x) for x in range(9)], 11),
        ([(1, 2, 7), (3, 1, 7)], 7),
        ([(1, 1, 2), (1, 1, 4)], 3),
        ([], 0),
    ],
    ids=["planted", "collinear", "constant label", "constant features", "no rows"],
)
def test_least_squares(frame, examples, expected):
    fitted = fit_least_squares(frame(examples, "a int, b int, y int"), ["a", "b"], "y")
    ((predicted,),) = rows(frame([(10, 20)], "a int, b int").select(fitted.score()))
    assert predicted == pytest.approx(expected, abs=1e-4)


def test_classification_metrics_match_brute_force(as_if_large, frame):
    rng = np.random.default_rng(1)
    scores = rng.random(600).round(2)
    labels = (rng.random(600) < scores).astype(int)
    examples = [*zip(scores.tolist(), labels.tolist()), (None, 1), (0.9, None)]
    metrics = classification_metrics(
        frame(examples, "probability double, y int"), "y"
    ).first()
    assert metrics.roc_auc == pytest.approx(area_under_curve(scores, labels))
    assert metrics.brier_score == pytest.approx(np.mean((scores - labels) ** 2))
    assert metrics.accuracy == pytest.approx(np.mean((scores > 0.5) == labels))
    assert metrics.true_positives == np.sum((scores > 0.5) & (labels == 1))
    assert sum(metrics[:4]) == 600


def test_classification_metrics_handle_single_class_and_empty_input(frame):
    single_class = frame([(0.9, 1)], "probability double, y int")
    assert rows(classification_metrics(single_class, "y"), "accuracy", "roc_auc") == [
        (1, None)
    ]
    assert rows(classification_metrics(single_class.limit(0), "y")) == [
        (0,) * 4 + (None,) * 3
    ]


def test_regression_metrics(frame):
    df = frame([(0, 1.0), (4, 3.0)], "actual int, predicted double")
    assert rows(regression_metrics(df, "actual", "predicted")) == [(2, 1, 1, 0.75)]


def test_batch_model_generalizes_to_holdout_accounts(spark, larger_sample_dir, outputs):
    result = churn_model_training(spark, larger_sample_dir, outputs.folder)
    folds = dict(accounts := rows(result.select("account_id", "fold").distinct()))
    assert len(folds) == len(accounts)
    assert 0.15 <= list(folds.values()).count("test") / len(folds) <= 0.25
    recency_df = read_snapshots(spark, larger_sample_dir).select("row_id", "recency")
    assert_beats_the_baselines(
        result.filter("fold = 'test'").join(recency_df, "row_id")
    )

    rescored = scoring.churn_scores(spark, larger_sample_dir, f"{outputs.folder}/model")
    score_columns = ("row_id", "probability")
    assert set(rows(result, *score_columns)) <= set(rows(rescored, *score_columns))
    assert outputs.read("test_metrics").first().roc_auc > 0.5


def test_boosted_trees_learn_nonlinear_boundary(frame):
    examples = [(x, int(abs(x - 50) > 25)) for x in range(100)]
    train_df = frame(examples, "x int, churn int").coalesce(1)
    scored = churn.train_churn_model(train_df, ["x"], "boosted_trees").score(train_df)
    assert rows(scored.filter("x IN (5, 50, 95)"), "x", "prediction") == [
        (5, 1),
        (50, 0),
        (95, 1),
    ]


def test_model_comparison_uses_same_test_set(spark, larger_sample_dir):
    trees, logistic = sorted(churn_model_comparison(spark, larger_sample_dir).collect())
    assert (trees.algorithm, logistic.algorithm) == ("boosted_trees", "logistic")
    assert sum(trees[1:5]) == sum(logistic[1:5]) >= 500
    assert min(trees.roc_auc, logistic.roc_auc) > 0.75


def test_holdout_accounts_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    result = churn_model_training(spark, awkward_dir)
    assert result.filter("probability IS NULL").count() == 0
    is_holdout = col("row_id").isin(
        [row_id for row_id, in rows(result.filter("fold = 'test'"), "row_id")]
    )
    overrides = {"recency": lit(10**6), "churn": 1 - col("churn"), "channel": lit("!")}
    perturbed = read_snapshots(spark, awkward_dir).withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    perturbed.write.parquet(str(tmp_path / "churn_features.parquet"))
    retrained = churn_model_training(spark, str(tmp_path))
    assert rows(retrained.filter("fold = 'train'")) == rows(
        result.filter("fold = 'train'")
    )
    assert retrained.filter("probability BETWEEN 0 AND 1").count() == result.count()


def test_retail_model_generalizes_to_later_period(spark, larger_sample_dir, outputs):
    test_df = retail_churn.retail_churn_training(
        spark, larger_sample_dir, outputs.folder
    )
    assert_beats_the_baselines(test_df)
    examples = retail_churn.retail_churn_training_set(
        spark, larger_sample_dir, cutoffs=1
    )
    assert rows(test_df.drop("probability")) == rows(examples.drop("cutoff"))

    saved_model = ChurnModel.load(spark, f"{outputs.folder}/model")
    ranking = rows(retail_churn.churn_feature_importance(spark, larger_sample_dir))
    assert [rank for rank, *_ in ranking] == [1, 2, 3, 4]
    assert {name: weight for _, name, _, weight in ranking} == pytest.approx(
        dict(zip(saved_model.features, saved_model.classifier.weights))
    )


@pytest.mark.parametrize("algorithm", churn.LEARNERS)
def test_retail_model_trained_on_edge_case_data_scores_scenarios(
    spark, awkward_dir, outputs, algorithm
):
    model_dir = outputs.folder
    test_df = retail_churn.retail_churn_training(
        spark, awkward_dir, None, model_dir, algorithm
    )
    assert all(0 <= probability <= 1 for (probability,) in rows(test_df, "probability"))
    scored = scenarios.churn_scenario_scoring(spark, awkward_dir, model_dir)
    outcomes = scored.select("in_range", col("probability").between(0, 1)).distinct()
    assert rows(outcomes) == [(False, None), (True, True)]


def test_spend_forecast_matches_numpy_least_squares(spark, larger_sample_dir, outputs):
    test_df = clv_prediction_job(spark, larger_sample_dir, outputs.folder)
    assert_matches_sql(
        test_df.drop("predicted_spend"), larger_sample_dir, TEST_FEATURES
    )
    features = outputs.read("features").withColumn("one", lit(1))
    train_matrix = matrix(
        features.filter("days_back = 360"), "one", *VALUE_FEATURES, "actual_spend"
    )
    weights = np.linalg.lstsq(train_matrix[:, :-1], train_matrix[:, -1])[0]

    test_matrix = matrix(test_df, *VALUE_FEATURES, "actual_spend", "predicted_spend")
    ols_pred, (actual, predicted) = (
        weights[0] + test_matrix[:, :4] @ weights[1:],
        test_matrix[:, 4:].T,
    )
    np.testing.assert_allclose(predicted, np.maximum(ols_pred, 0), atol=1e-6)
    assert np.mean((predicted - actual) ** 2) < actual.var()
    assert outputs.read("test_error").first().row_count == len(test_matrix)
    assert (
        outputs.read("predicted_spend").count()
        == features.filter("days_back = 0").count()
    )


def test_spend_forecast_handles_edge_case_data(spark, awkward_dir):
    test_df = clv_prediction_job(spark, awkward_dir)
    assert_matches_sql(test_df.drop("predicted_spend"), awkward_dir, TEST_FEATURES)
    assert all(
        0 <= spend < float("inf") for (spend,) in rows(test_df, "predicted_spend")
    )


def test_scenario_scoring_raises_on_missing_model(spark, sample_dir, tmp_path):
    with pytest.raises(ModelError, match="No churn model"):
        scenarios.churn_scenario_scoring(spark, sample_dir, model_dir=str(tmp_path))
