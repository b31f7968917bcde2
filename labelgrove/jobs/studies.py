"""Jobs that train models on the labelled specimens and evaluate them on held-out data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labelgrove.functions.impurity import entropy
from labelgrove.functions.sql import constant_array
from labelgrove.jobs import catalog
from labelgrove.jobs.catalog import (
    FEATURES,
    FUNGI,
    MIXED_FEATURES,
    CATEGORICAL_COLUMNS,
    create_specimen_study,
)
from labelgrove.jobs.registry import job
from labelgrove.operators import selection
from labelgrove.operators.evaluation import compare_f1
from labelgrove.operators.logistic.descent import (
    DEFAULT_SCHEDULE,
    fit_by_gradient_descent,
)
from labelgrove.operators.measures import all_finite
from labelgrove.operators.patterns import Patterns
from labelgrove.operators.scoring import PREDICTION_COLUMNS
from labelgrove.operators.splits import stratified_folds
from labelgrove.operators.tree.explain import depth_curve
from labelgrove.operators.tree.grow import grow_trees
from labelgrove.operators.tree.predict import predict_with_trees
from labelgrove.plans.concurrency import run_concurrently
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.limits import distinct_keys
from labelgrove.plans.lineage import local_table, stage
from labelgrove.sources.outputs import Outputs
from labelgrove.study import Study, classify


@job
def classification_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study and write all reports: profile, split, then tune, test, explain and compare both models."""
    return create_specimen_study(spark, data_dir, output_dir).run()


@job
def stochastic_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trainer: str = "stochastic",
) -> DataFrame:
    """Run the full study with the given logistic trainer; return each candidate's weights and the F1 comparison."""
    study = create_specimen_study(spark, data_dir, output_dir, trainer)
    study.run()
    f1_comparison = compare_f1(study.test_metrics).first()
    return lookup_join(
        study.logistic_trial.models, study.logistic.scores, ["model_id"]
    ).select(
        *("grid_position", "feature", "category", "rate", "passes", "weight"),
        col("accuracy").alias("validation_accuracy"),
        "selected",
        *[
            lit(f1_comparison[name]).alias(name)
            for name in ("logistic_f1", "tree_f1", "verdict")
        ],
    )


@job
def study_any_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study on the measured specimens and return both models' predictions for every row.

    The input has categorical features, numeric features and missing values. Use ``study_file`` to run the same study
    on any other table.
    """
    specimens_df = stage(catalog.read_measured_specimens(spark, data_dir))
    outputs = Outputs.at(spark, output_dir)
    study = Study(
        specimens_df,
        replace(FUNGI, features=MIXED_FEATURES),
        outputs,
        trainer="converged",
    )
    verdict = study.run().first().verdict
    combined_df = study.split_rows.unionByName(
        FUNGI.unlabelled(specimens_df), allowMissingColumns=True
    )
    return classify(combined_df, MIXED_FEATURES, outputs.folder).select(
        *("specimen_id", "label", "split"),
        all_finite(MIXED_FEATURES).alias("usable"),
        lit(list(study.criteria)[study.tree.grid_position - 1]).alias("criterion"),
        *PREDICTION_COLUMNS,
        lit(verdict).alias("verdict"),
    )


@job
def tune_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an entropy tree and a Gini tree; write the one with the best validation accuracy as ``tree_model``."""
    scores_df = create_specimen_study(spark, data_dir, output_dir).tree.scores
    return scores_df.select(
        "grid_position", "criterion", "n_leaves", "depth", "accuracy", "selected"
    )


@job
def tune_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search learning rate and pass count by validation accuracy; write the best model as ``logistic_model``."""
    scores_df = create_specimen_study(spark, data_dir, output_dir).logistic.scores
    return scores_df.select("grid_position", "rate", "passes", "accuracy", "selected")


@job
def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the tuned tree and the tuned logistic model on the test split; write metrics and confusion matrices."""
    return create_specimen_study(spark, data_dir, output_dir).test_metrics


@job
def export_tree_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the tuned tree as an indented listing for expert review, both as text and as a table of lines."""
    return create_specimen_study(spark, data_dir, output_dir).tree_listing


@job
def weight_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tuned logistic model's top categories by weight: for poisonous, for edible, and overall."""
    return create_specimen_study(spark, data_dir, output_dir).ranked_weights


@job
def classify_new_sightings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Tune and save both models, then score the sightings with the saved models and write ``predictions``.

    If ``models_dir`` is given, skip training and load the models from that output directory of an earlier run or study.
    """
    sightings_df = catalog.read_distinct_sightings(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    if models_dir is None:
        create_specimen_study(spark, data_dir, outputs.folder).tune_both()
    predictions_df = classify(sightings_df, FEATURES, models_dir or outputs.folder)
    return outputs.write(
        "predictions", predictions_df.select("sighting_id", *PREDICTION_COLUMNS)
    )


@job
def tree_depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation accuracy at each maximum depth to show where the tree starts to overfit."""
    patterns = create_specimen_study(spark, data_dir, None).patterns
    nodes = grow_trees(patterns.only("train"))
    return depth_curve(
        nodes,
        predict_with_trees(patterns.only("validation").per_model(), nodes, FEATURES),
    )


@job
def cross_validate_tree(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Select the split criterion by cross-validation, fitting the trees for all folds and criteria together."""
    return _compute_fold_scores(
        selection.try_trees(*_build_fold_patterns(spark, data_dir, folds)),
        "criterion",
        "fold",
    )


@job
def cross_validate_logistic(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Select the learning rate and pass count by cross-validation, sharing scans across all folds and candidates."""
    trial = selection.try_schedules(*_build_fold_patterns(spark, data_dir, folds))
    return _compute_fold_scores(trial, "grid_position", "fold", "rate", "passes")


def _build_fold_patterns(
    spark: SparkSession, data_dir: str, folds: int
) -> tuple[Patterns, Patterns]:
    labelled_df = catalog.read_labelled_specimens(spark, data_dir).select(
        "specimen_id", "label", *CATEGORICAL_COLUMNS
    )
    folds_df = stratified_folds(labelled_df, "specimen_id", folds)
    patterns = Patterns.of(
        folds_df, FEATURES, sample_column="fold", samples=range(folds)
    )
    return patterns.leaving_out(*range(folds)), patterns


def _compute_fold_scores(trial: selection.Trial, *keys: str) -> DataFrame:
    scores_df = trial.scores.withColumnsRenamed(
        {"sample": "fold", "pooled_accuracy": "cv_accuracy"}
    )
    return scores_df.select(*keys, "n", "accuracy", "recall", "cv_accuracy", "selected")


@job
def region_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how both models generalize to unseen regions using leave-one-region-out cross-validation."""
    specimens_df = catalog.with_region(
        catalog.read_labelled_specimens(spark, data_dir), data_dir
    )
    all_regions = distinct_keys(specimens_df, "region_name")
    patterns = Patterns.of(
        specimens_df,
        FEATURES,
        sample_column="region_name",
        samples=[*all_regions, None],
    )
    regions = [
        name
        for name, counts in zip(all_regions, patterns.totals)
        if counts.sum() < patterns.totals.sum()
    ]
    if not regions:
        schema = "region_name string, model string, n bigint, accuracy double, recall double, f1 double"
        return local_table(spark, [], schema)

    train = patterns.leaving_out(*regions)
    holdout = patterns.only(*regions)
    tree_trial, logistic_trial = run_concurrently(
        spark,
        lambda: selection.try_trees(train, holdout, {"entropy": entropy}),
        lambda: selection.try_schedules(train, holdout, [DEFAULT_SCHEDULE]),
    )

    def get_region_scores(model_name: str, trial: selection.Trial) -> DataFrame:
        region = constant_array(regions, "string")[col("sample")].alias("region_name")
        return trial.scores.select(
            region, lit(model_name).alias("model"), "n", "accuracy", "recall", "f1"
        )

    return get_region_scores("tree", tree_trial).union(
        get_region_scores("logistic", logistic_trial)
    )


@job
def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature importance rankings of a decision tree and a logistic model."""
    patterns = Patterns.of(catalog.read_labelled_specimens(spark, data_dir), FEATURES)
    tree, logistic = run_concurrently(
        spark, lambda: grow_trees(patterns), lambda: fit_by_gradient_descent(patterns)
    )
    return selection.feature_importance(tree, logistic, FEATURES)
