"""Decision tree jobs: scoring candidate splits, fitting trees, and applying, explaining and pruning saved trees."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from labelgrove.features import Features
from labelgrove.functions.impurity import (
    ClassCounts,
    Impurity,
    ColumnOrArray,
    balanced_sum,
    arithmetic,
    entropy,
    gini,
)
from labelgrove.jobs import catalog
from labelgrove.jobs.catalog import (
    CLASS_NAMES,
    FEATURES,
    FUNGI,
    MISSING,
    MIXED_FEATURES,
    NUMERIC_FEATURES,
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
)
from labelgrove.jobs.registry import job
from labelgrove.operators.measures import snap_to_quantiles
from labelgrove.operators.patterns import Patterns, with_label_counts
from labelgrove.operators.prepare import decode_labels
from labelgrove.operators.tree import gains
from labelgrove.operators.tree.explain import leaf_rules
from labelgrove.operators.tree.grow import grow_trees
from labelgrove.operators.tree.many_classes import fit_many_class_tree
from labelgrove.operators.tree.nodes import splits_from_nodes
from labelgrove.operators.tree.predict import with_first_seen_labels, predict_with_trees
from labelgrove.operators.tree.prune import prune_trees
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import materialize, stage
from labelgrove.sources.outputs import Outputs

# Moving 1/4096 of the rows to the other side of a split changes its entropy gain by less than 0.004 bits.
_THRESHOLD_BINS = 4096


def round_gain(gain: Column) -> Column:
    """Round a gain to 9 decimals for reporting, avoiding negative zero caused by floating-point error."""
    return F.abs(F.round(gain, 9))


@job
def split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy gain and Gini gain of every ``feature == category`` split."""
    labelled_df = with_label_counts(catalog.read_labelled_specimens(spark, data_dir))
    return gains.with_overall_split_sizes(
        gains.category_tests(labelled_df, FEATURES), labelled_df
    ).select(
        FEATURES.name_of().alias("feature"),
        "category",
        "n_true",
        "n_false",
        round_gain(gains.split_gain(entropy)).alias("entropy_gain"),
        round_gain(gains.split_gain(gini)).alias("gini_gain"),
    )


@job
def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split that best separates poisonous from edible specimens at each site."""
    splits_df = gains.category_tests(
        with_label_counts(catalog.read_labelled_specimens(spark, data_dir)),
        FEATURES,
        ["site_id"],
    )
    return gains.best_rules(splits_df, FEATURES, ["site_id"], entropy).withColumn(
        "gain", round_gain(col("gain"))
    )


@job
def threshold_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct value of each numeric feature as a split threshold, and flag the best per feature."""
    splits_df = materialize(
        _score_thresholds(_read_labelled_measurements(spark, data_dir))
    )
    best_df = gains.select_best_splits(splits_df, ["feature_index"]).selectExpr(
        "feature_index", "threshold AS best"
    )
    return lookup_join(splits_df, best_df, ["feature_index"], known_small=True).select(
        NUMERIC_FEATURES.name_of().alias("measure"),
        "threshold",
        "n_true",
        "n_false",
        round_gain(col("gain")).alias("gain"),
        expr("threshold <=> best AS is_best"),
    )


@job
def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric feature's best threshold using quantiles; the reported counts and gain are exact."""
    binned_df = snap_to_quantiles(
        _read_labelled_measurements(spark, data_dir), NUMERIC_FEATURES, _THRESHOLD_BINS
    )
    splits_df = _score_thresholds(stage(binned_df))
    best_df = splits_df.groupBy("feature_index").agg(
        expr("min(struct(-gain, threshold, n_true, n_false, gain)) AS best")
    )
    return best_df.select(
        NUMERIC_FEATURES.name_of().alias("measure"),
        expr("best.n_true + best.n_false AS n"),
        "best.threshold",
        "best.n_true",
        round_gain(col("best.gain")).alias("gain"),
    )


def _read_labelled_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label_counts(
        stage(
            FUNGI.labelled(catalog.read_measured_specimens(spark, data_dir)).select(
                "label", *NUMERIC_COLUMNS
            )
        )
    )


def _score_thresholds(df: DataFrame) -> DataFrame:
    splits_df = gains.threshold_splits(
        df, NUMERIC_FEATURES, gains.value_buckets(df, NUMERIC_FEATURES)
    )
    return gains.with_overall_split_sizes(splits_df, df).withColumn(
        "gain", gains.split_gain(entropy)
    )


@job
def tree_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a full-depth tree on the categorical features using information gain; write it as ``tree_model``."""
    return tree_fit_custom_score(spark, data_dir, output_dir, entropy)


@arithmetic
def root_impurity(classes: ClassCounts) -> ColumnOrArray:
    """Sum ``sqrt(p * (1 - p))`` over the class proportions. This is more sensitive to rare classes than entropy."""
    return balanced_sum((p * (1 - p)) ** 0.5 for p in classes.shares)


@job
def tree_fit_custom_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    impurity: Impurity = root_impurity,
) -> DataFrame:
    """Fit a full-depth tree using a custom impurity function; write it as ``tree_model``."""
    nodes = grow_trees(
        Patterns.of(catalog.read_labelled_specimens(spark, data_dir), FEATURES),
        [impurity],
    )
    return _save_tree(nodes, output_dir).drop("threshold")


@job
def tree_fit_first_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``tree_fit``, but an impure leaf predicts its first specimen's label instead of the majority class."""
    labelled_df = catalog.read_labelled_specimens(spark, data_dir)
    nodes = with_first_seen_labels(
        labelled_df,
        grow_trees(Patterns.of(labelled_df, FEATURES)),
        FEATURES,
        "specimen_id",
    )
    return _save_tree(nodes, output_dir).drop("threshold")


@job
def tree_fit_mixed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 6,
) -> DataFrame:
    """Fit a Gini tree on categorical and numeric features, evaluating every threshold; write it as ``tree_model``."""
    return _save_tree(
        _fit_mixed_feature_tree(
            FUNGI.labelled(catalog.read_measured_specimens(spark, data_dir)), max_depth
        ),
        output_dir,
    )


@job
def approx_tree_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 6,
    bins: int = 128,
) -> DataFrame:
    """Like ``tree_fit_mixed``, but use quantile thresholds to bound the shuffle size at each tree level."""
    labelled_df = stage(
        FUNGI.labelled(catalog.read_measured_specimens(spark, data_dir))
    )
    patterns = Patterns.of(
        snap_to_quantiles(labelled_df, MIXED_FEATURES, bins),
        MIXED_FEATURES,
        binned=True,
    )
    return _save_tree(grow_trees(patterns, [gini], max_depth), output_dir)


@job
def tree_predict_mixed(
    spark: SparkSession, data_dir: str, max_depth: int = 6
) -> DataFrame:
    """Fit the same tree as ``tree_fit_mixed`` and classify every measured specimen, labelled or not."""
    specimens_df = catalog.read_measured_specimens(spark, data_dir)
    nodes = _fit_mixed_feature_tree(FUNGI.labelled(specimens_df), max_depth)
    return predict_with_trees(specimens_df, nodes, MIXED_FEATURES).select(
        "specimen_id", "leaf_id", "prediction"
    )


def _fit_mixed_feature_tree(labelled_df: DataFrame, max_depth: int) -> DataFrame:
    return grow_trees(Patterns.of(labelled_df, MIXED_FEATURES), [gini], max_depth)


def _save_tree(nodes: DataFrame, output_dir: str | None) -> DataFrame:
    saved_df = Outputs.at(nodes.sparkSession, output_dir).write("tree_model", nodes)
    return saved_df.selectExpr(
        "node_id",
        "depth",
        "feature",
        "category",
        "threshold",
        "n",
        "counts[1] AS n_positive",
        "prediction",
    )


@job
def tree_fit_multiclass(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "habitat",
    max_depth: int = 6,
) -> DataFrame:
    """Fit a tree that predicts one feature from the others; write ``tree_model`` and per-node ``class_counts``."""
    predictors = Features(
        tuple(name for name in CATEGORICAL_COLUMNS if name != target), missing=MISSING
    )
    tree = fit_many_class_tree(
        catalog.SPECIMENS.read(spark, data_dir), predictors, target, max_depth
    )
    saved_tables = Outputs.at(spark, output_dir).write_all(
        tree_model=tree.nodes, class_counts=tree.class_counts
    )
    return saved_tables["tree_model"].drop("model_id", "threshold", "gain")


@job
def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify new sightings with each saved tree, returning the prediction and its leaf ID."""
    sightings_df = catalog.read_distinct_sightings(spark, data_dir)
    predictions_df = predict_with_trees(
        sightings_df, catalog.saved_trees(spark, data_dir), FEATURES
    )
    class_name = decode_labels("prediction", CLASS_NAMES).alias("class_name")
    return predictions_df.select(
        "model_id", "sighting_id", "leaf_id", "prediction", class_name
    )


@job
def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List one rule per leaf of each saved tree, with counts of labelled specimens matched and correctly classified."""
    return leaf_rules(*_load_trees_and_predictions(spark, data_dir)).selectExpr(
        "model_id",
        "leaf_id",
        "int(position) AS position",
        "rule",
        "root_feature",
        "prediction",
        "n",
        "n_correct",
    )


@job
def tree_prune(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prune the saved trees on the labelled specimens; write ``pruned_trees`` with the ``saved_trees`` schema."""
    pruned_df = materialize(prune_trees(*_load_trees_and_predictions(spark, data_dir)))
    Outputs.at(spark, output_dir).write("pruned_trees", splits_from_nodes(pruned_df))
    return pruned_df.filter("feature IS NULL").selectExpr(
        "model_id", "node_id AS leaf_id", "prediction", "n", "n_errors"
    )


def _load_trees_and_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    nodes = materialize(catalog.saved_trees(spark, data_dir))
    return nodes, predict_with_trees(
        with_label_counts(catalog.read_labelled_specimens(spark, data_dir)),
        nodes,
        FEATURES,
    )
