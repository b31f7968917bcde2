"""Model selection: compare candidate models on held-out data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, isnull, row_number

from labelgrove.features import Features
from labelgrove.functions.impurity import CRITERIA, Impurity
from labelgrove.functions.numeric import safe_divide
from labelgrove.functions.sql import array_sql
from labelgrove.operators.evaluation import confusion_counts, with_metrics
from labelgrove.operators.logistic.descent import Schedule, fit_by_gradient_descent
from labelgrove.operators.logistic.predict import predict_with_weights
from labelgrove.operators.patterns import Patterns
from labelgrove.operators.tree.explain import gain_by_feature
from labelgrove.operators.tree.grow import grow_trees
from labelgrove.operators.tree.predict import predict_with_trees
from labelgrove.plans.lineage import local_table, materialize

# The default grid of learning rates and pass counts, in tie-breaking order.
SCHEDULE_GRID = tuple(
    Schedule(rate, passes) for rate in (0.01, 0.1, 0.5) for passes in (51, 101)
)


@dataclass(frozen=True)
class Trial:
    """Candidate models fitted on each training sample and evaluated on the held-out sample with the same index.

    ``scores`` has one row per ``model_id``, with its ``sample`` index, 1-based ``grid_position``, hyperparameters and
    held-out metrics. ``pooled_accuracy`` is the candidate's accuracy over all samples; ``selected`` flags the
    candidate with the highest pooled accuracy, with ties broken by the lowest grid position.
    """

    models: DataFrame
    scores: DataFrame

    def winner(self) -> tuple[int, DataFrame]:
        """Return the selected ``grid_position`` and its model fitted on the first sample."""
        best = self.scores.filter("selected AND sample = 0").first()
        return best.grid_position, self.models.filter(col("model_id") == best.model_id)


def try_trees(
    train: Patterns, held_out: Patterns, criteria: Mapping[str, Impurity] = CRITERIA
) -> Trial:
    """Fit and evaluate an unpruned tree per criterion. Scores include ``criterion``, ``n_leaves`` and ``depth``."""
    nodes = grow_trees(train, list(criteria.values()))
    predictions = predict_with_trees(
        held_out.per_model(len(criteria)), nodes, train.features
    )
    tree_stats = nodes.groupBy("model_id").agg(
        count_if(isnull("feature")).alias("n_leaves"), F.max("depth").alias("depth")
    )
    scores = _scores(predictions, len(train.samples), len(criteria)).join(
        tree_stats, "model_id"
    )
    param_grid = [{"criterion": name} for name in criteria]
    return Trial(
        nodes,
        materialize(_with_hyperparameters(scores, param_grid, "criterion string")),
    )


def try_schedules(
    train: Patterns, held_out: Patterns, schedules: Sequence[Schedule] = SCHEDULE_GRID
) -> Trial:
    """Fit a logistic model per schedule by full-batch gradient descent. Scores include ``rate`` and ``passes``."""
    return evaluate_logistic_models(
        fit_by_gradient_descent(train, schedules), held_out, schedules
    )


def evaluate_logistic_models(
    weights: DataFrame, held_out: Patterns, schedules: Sequence[Schedule | None]
) -> Trial:
    """Evaluate one fitted logistic model per schedule. A None schedule denotes a model fitted to convergence."""
    predictions = predict_with_weights(
        held_out.per_model(len(schedules)), weights, held_out.features
    )
    scores = _scores(predictions, len(held_out.samples), len(schedules))
    param_grid = [schedule._asdict() if schedule else {} for schedule in schedules]
    return Trial(
        weights,
        materialize(
            _with_hyperparameters(scores, param_grid, "rate double, passes int")
        ),
    )


def _scores(predictions: DataFrame, n_samples: int, n_candidates: int) -> DataFrame:
    model_ids = local_table(
        predictions.sparkSession,
        [(index,) for index in range(n_samples * n_candidates)],
        "model_id bigint",
    )
    metrics = with_metrics(
        confusion_counts(predictions, ["model_id"], model_ids)
    ).selectExpr(
        "*",
        f"int(model_id div {n_candidates}) AS sample",
        f"int(model_id % {n_candidates}) + 1 AS grid_position",
    )
    # The window input is small: one row per model.
    candidate_window = Window.partitionBy("grid_position")
    pooled_accuracy = safe_divide(
        F.sum(expr("tp + tn")).over(candidate_window), F.sum("n").over(candidate_window)
    )
    rank = F.rank().over(Window.orderBy(desc("pooled_accuracy"), "grid_position"))
    return (
        metrics.coalesce(1)
        .withColumn("pooled_accuracy", pooled_accuracy)
        .withColumn("selected", rank == 1)
    )


def _with_hyperparameters(
    scores: DataFrame, param_grid: list[dict], schema: str
) -> DataFrame:
    with_params = scores.selectExpr(
        "*",
        f"{array_sql(param_grid, f'struct<{schema}>')}[grid_position - 1] AS settings",
    )
    return with_params.select(*scores.columns, "settings.*")


def feature_importance(
    nodes: DataFrame, weights: DataFrame, features: Features
) -> DataFrame:
    """Rank every feature by its gain in one fitted tree and by its maximum absolute weight in one logistic model."""
    features_df = local_table(
        nodes.sparkSession,
        enumerate(features.names),
        "feature_index int, feature string",
    )
    max_weights = weights.groupBy("feature").agg(
        F.max(F.abs("weight")).alias("max_weight")
    )
    importances = (
        features_df.join(gain_by_feature(nodes), "feature", "left")
        .join(max_weights, "feature", "left")
        .fillna(0)
    )
    # The window input is small: one row per feature.
    tree_rank, logistic_rank = (
        row_number().over(Window.orderBy(F.round(name, 9).desc(), "feature_index"))
        for name in ("tree_gain", "max_weight")
    )
    ranked = importances.withColumns(
        {"tree_rank": tree_rank, "logistic_rank": logistic_rank}
    )
    return ranked.select(
        "feature", "n_tests", "tree_gain", "tree_rank", "max_weight", "logistic_rank"
    )
