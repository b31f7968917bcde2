"""End-to-end classification pipeline for a labelled table: profile, split, tune, evaluate, explain and compare."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, struct, when

from labelgrove.errors import InputError
from labelgrove.features import CATEGORICAL_COL, NUMERIC_COL, Features
from labelgrove.functions.impurity import CRITERIA, Impurity
from labelgrove.functions.metrics import CONFUSION_CELLS, METRICS
from labelgrove.functions.sql import column
from labelgrove.operators import profile
from labelgrove.operators.evaluation import (
    confusion_counts,
    confusion_matrix,
    compare_f1,
    with_metrics,
)
from labelgrove.operators.logistic.descent import Schedule
from labelgrove.operators.logistic.explain import rank_weights, weight_rankings
from labelgrove.operators.logistic.solver import fit_to_convergence
from labelgrove.operators.logistic.stochastic import fit_by_sgd
from labelgrove.operators.measures import all_finite, describe_measures
from labelgrove.operators.patterns import Patterns
from labelgrove.operators.prepare import encode_target
from labelgrove.operators.scoring import (
    PREDICTION_COLUMNS,
    unpivot_predictions,
    predict_with_both,
)
from labelgrove.operators.selection import (
    SCHEDULE_GRID,
    Trial,
    try_schedules,
    try_trees,
    evaluate_logistic_models,
)
from labelgrove.operators.splits import (
    DEFAULT_SEED,
    SPLITS,
    split_sizes,
    stratified_split,
)
from labelgrove.operators.tree.explain import BRANCH_CAPTIONS, format_tree
from labelgrove.operators.tree.nodes import ROOT_ID
from labelgrove.plans.concurrency import run_concurrently
from labelgrove.plans.lineage import local_table
from labelgrove.sources.outputs import Outputs
from labelgrove.sources.tables import read_files

TRAINERS = ("descent", "stochastic", "converged")


@dataclass(frozen=True)
class Dataset:
    """Column roles of a labelled table and the display names used in reports."""

    id_column: str
    target: str
    positive: str
    features: Features
    class_names: Mapping[int, str] = field(
        default_factory=lambda: {0: "negative", 1: "positive"}
    )
    branch_captions: tuple[str, str] = BRANCH_CAPTIONS

    def __post_init__(self) -> None:
        conflicts = {"label", "split"} & {
            name.lower() for name in (self.id_column, *self.features.names)
        }
        if conflicts:
            raise InputError(
                f"rename the column {min(conflicts)}: a study adds a column of that name"
            )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Return the rows with a non-null target, adding a 0/1 ``label`` column."""
        return encode_target(df, self.target, self.positive)

    def unlabelled(self, df: DataFrame) -> DataFrame:
        return df.filter(column(self.target).isNull())


class TuningResult(NamedTuple):
    """Validation scores for all candidates, plus the best model as persisted."""

    scores: DataFrame
    grid_position: int
    model: DataFrame


@dataclass
class Study:
    """Pipeline stages of a study. Each stage runs lazily, at most once, and writes its tables to ``outputs``.

    The logistic ``trainer`` is one of ``TRAINERS``: full-batch or stochastic gradient descent over ``schedules``, or a
    single fit to convergence. Rows with a missing or infinite numeric feature are used to train and tune the tree, but
    are quarantined from the logistic stages and the test set, so both models are evaluated on the same rows.
    """

    rows: DataFrame
    dataset: Dataset
    outputs: Outputs
    criteria: Mapping[str, Impurity] = field(default_factory=CRITERIA.copy)
    schedules: Sequence[Schedule] = SCHEDULE_GRID
    seed: int = DEFAULT_SEED
    trainer: str = "descent"

    def __post_init__(self) -> None:
        if self.trainer not in TRAINERS:
            raise InputError(f"the trainer must be one of {', '.join(TRAINERS)}")

    def run(self) -> DataFrame:
        """Run every stage and return the summary, which is written last."""
        self.usable.only("train").require_rows()
        run_concurrently(
            self.outputs.spark,
            lambda: self.tree_listing,
            lambda: self.ranked_weights,
            lambda: self.profile,
            self._account,
        )
        return self.summary

    @cached_property
    def profile(self) -> DataFrame:
        """Categorical feature statistics over all rows; also writes shape, class distribution and frequencies."""
        df = self.rows
        features = self.dataset.features
        target = self.dataset.target
        n_positive = count_if(column(target).cast("string") == self.dataset.positive)
        numeric_outputs = (
            {"measure_profile": describe_measures(df, features)}
            if features.numeric
            else {}
        )
        written = self.outputs.write_all(
            category_frequencies=profile.rank_categories(
                profile.category_counts(df, features, n_positive=n_positive)
            ),
            class_distribution=profile.class_distribution(df, target),
            shape=profile.dataset_shape(df, features),
            **numeric_outputs,
        )
        summary = profile.summarize_categories(
            written["category_frequencies"], features
        )
        profile_df = summary.join(profile.null_counts(df, features), "feature")
        return self.outputs.write(
            "feature_profile",
            profile_df.select(
                "feature", "position", "n", "n_null", "n_unique", "top", "freq"
            ),
        )

    @cached_property
    def split_rows(self) -> DataFrame:
        """The labelled rows with their stratified ``split`` assignment."""
        return stratified_split(
            self.dataset.labelled(self.rows), self.dataset.id_column, self.seed
        )

    @cached_property
    def patterns(self) -> Patterns:
        """The split rows aggregated into patterns; downstream stages read these instead of the source table."""
        return Patterns.of(
            self.split_rows,
            self.dataset.features,
            sample_column="split",
            samples=SPLITS,
        )

    @cached_property
    def usable(self) -> Patterns:
        """The patterns whose numeric features are all finite."""
        return self.patterns.with_finite_measures()

    @cached_property
    def tree(self) -> TuningResult:
        trial = try_trees(
            self.patterns.only("train"), self.patterns.only("validation"), self.criteria
        )
        return self._keep("tree", trial)

    @cached_property
    def logistic_trial(self) -> Trial:
        """All logistic candidates with their validation scores."""
        train = self.usable.only("train")
        validation = self.usable.only("validation")
        features = self.dataset.features
        if self.trainer == "converged":
            return evaluate_logistic_models(
                fit_to_convergence(train).drop("n"), validation, [None]
            )
        if self.trainer == "stochastic":
            train_df = self.split_rows.filter(
                (col("split") == "train") & all_finite(features)
            )
            weights = fit_by_sgd(
                train_df,
                features,
                self.dataset.id_column,
                self.schedules,
                patterns=train,
            )
            return evaluate_logistic_models(weights, validation, self.schedules)
        return try_schedules(train, validation, self.schedules)

    @cached_property
    def logistic(self) -> TuningResult:
        return self._keep("logistic", self.logistic_trial)

    def tune_both(self) -> tuple[TuningResult, TuningResult]:
        """Tune the tree and logistic models concurrently and return both results."""
        self.usable.only("train").require_rows()
        return tuple(
            run_concurrently(
                self.outputs.spark, lambda: self.tree, lambda: self.logistic
            )
        )

    @cached_property
    def test_metrics(self) -> DataFrame:
        """Confusion counts and metrics of both selected models on the usable rows of the test split."""
        tree, logistic = self.tune_both()
        test_df = self.usable.only("test").per_model()
        scored_df = unpivot_predictions(
            predict_with_both(
                test_df, tree.model, logistic.model, self.dataset.features
            )
        )
        evaluation_df = with_metrics(confusion_counts(scored_df, ["model"]))
        metrics = self.outputs.write(
            "test_metrics", evaluation_df.select("model", *CONFUSION_CELLS, *METRICS)
        )
        by_metric = metrics.unpivot("model", METRICS, "metric", "value").groupBy(
            "metric"
        )
        self.outputs.write_all(
            metric_comparison=by_metric.pivot("model", ["tree", "logistic"]).max(
                "value"
            ),
            confusion_matrices=confusion_matrix(metrics, ["model"]),
        )
        return metrics

    @cached_property
    def tree_listing(self) -> DataFrame:
        """The selected tree, one row per line; also written as text with a heading that names the split criterion."""
        criterion = list(self.criteria)[self.tree.grid_position - 1]
        lines = format_tree(
            self.tree.model, self.dataset.class_names, self.dataset.branch_captions
        )
        listing_df = self.outputs.write(
            "tree_listing",
            lines.select(
                "line_no", lit(criterion).alias("criterion"), "node_id", "line_text"
            ),
        )
        text_df = listing_df.select("line_no", "line_text")
        heading_df = local_table(
            self.outputs.spark,
            [(0, f"Decision tree, split by {criterion}")],
            text_df.schema,
        )
        self.outputs.write_text("tree_listing_text", heading_df.union(text_df))
        return listing_df

    @cached_property
    def ranked_weights(self) -> DataFrame:
        return self.outputs.write(
            "ranked_weights", weight_rankings(self.logistic.model)
        )

    @cached_property
    def summary(self) -> DataFrame:
        """One row per model, with the F1 verdict, the tree's root feature and the three highest-weighted categories."""
        metrics = self.test_metrics
        root = self.tree.model.filter(col("node_id") == ROOT_ID).first()
        top_weights = sorted(rank_weights(self.logistic.model, "highest", 3).collect())
        is_tree = col("model") == "tree"
        summary = metrics.select(
            "model",
            when(is_tree, self.tree.grid_position)
            .otherwise(self.logistic.grid_position)
            .alias("grid_position"),
            expr(" + ".join(CONFUSION_CELLS)).alias("n_test"),
            "accuracy",
            "f1",
            lit(compare_f1(metrics).first().verdict).alias("verdict"),
            lit(root.feature).cast("string").alias("root_feature"),
            lit(", ".join(row.name for row in top_weights)).alias("top_positive"),
        )
        return self.outputs.write("summary", summary)

    def _account(self) -> None:
        """Write audit tables that reconcile all input rows, with used and excluded row counts per stage."""
        features = self.dataset.features
        numeric_outputs = (
            {"quarantine": self.split_rows.filter(~all_finite(features))}
            if features.numeric
            else {}
        )
        written = self.outputs.write_all(
            split_sizes=split_sizes(self.split_rows),
            unlabelled=self.dataset.unlabelled(self.rows),
            **numeric_outputs,
        )
        sizes, usable = (
            dict(zip(SPLITS, part.totals.sum(axis=1).tolist()))
            for part in (self.patterns, self.usable)
        )
        stage_counts = [("split", sum(sizes.values()), written["unlabelled"].count())]
        for split in ("train", "validation"):
            stage_counts.append((f"tree_{split}", sizes[split], 0))
            stage_counts.append(
                (f"logistic_{split}", usable[split], sizes[split] - usable[split])
            )
        stage_counts.append(("test", usable["test"], sizes["test"] - usable["test"]))
        schema = "stage string, n_used bigint, n_set_aside bigint"
        self.outputs.write(
            "row_counts", local_table(self.outputs.spark, stage_counts, schema)
        )

    def _keep(self, kind: str, trial: Trial) -> TuningResult:
        grid_position, model = trial.winner()
        model = model.withColumn("model_id", lit(0).cast("bigint"))
        scores, model = self.outputs.write_all(
            **{f"{kind}_scores": trial.scores, f"{kind}_model": model}
        ).values()
        return TuningResult(scores, grid_position, model)


def classify(df: DataFrame, features: Features, study_dir: str) -> DataFrame:
    """Score new rows with the two models saved in a study's output directory, without retraining."""
    tree, logistic = (
        read_files(df.sparkSession, f"{study_dir}/{kind}_model")
        for kind in ("tree", "logistic")
    )
    # Nest the input columns in a struct so that columns added during scoring cannot overwrite them.
    packed_df = features.pack(df.withColumn("_given", struct("*"))).select(
        "_given", CATEGORICAL_COL, NUMERIC_COL
    )
    return predict_with_both(packed_df, tree, logistic, features).select(
        "_given.*", *PREDICTION_COLUMNS
    )
