"""Jobs that evaluate models saved by earlier studies against current data."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from labelgrove.functions.metrics import CONFUSION_CELLS, METRICS
from labelgrove.jobs import catalog
from labelgrove.jobs.catalog import FEATURES
from labelgrove.jobs.registry import job
from labelgrove.jobs.trees import tree_rules
from labelgrove.operators import evaluation
from labelgrove.operators.logistic.predict import predict_with_weights
from labelgrove.operators.patterns import with_label_counts
from labelgrove.operators.scoring import unpivot_predictions, predict_with_both
from labelgrove.operators.tree.predict import predict_with_trees
from labelgrove.sources.outputs import Outputs

_MODEL_KEYS = ("model", "model_id")


def _union_by_model_type(
    tree_df: DataFrame, logistic_df: DataFrame, *columns: str
) -> DataFrame:
    return tree_df.selectExpr("'tree' AS model", *columns).union(
        logistic_df.selectExpr("'logistic'", *columns)
    )


def _predict_with_all_models(
    labelled_df: DataFrame, data_dir: str, *keep_cols: str
) -> DataFrame:
    spark = labelled_df.sparkSession
    df = with_label_counts(labelled_df)
    tree_df = predict_with_trees(df, catalog.saved_trees(spark, data_dir), FEATURES)
    logistic_df = predict_with_weights(
        df, catalog.saved_weights(spark, data_dir), FEATURES
    )
    return _union_by_model_type(
        tree_df, logistic_df, "model_id", *keep_cols, "counts", "prediction"
    )


def _predict_with_model_pairs(df: DataFrame, data_dir: str) -> DataFrame:
    spark = df.sparkSession
    nodes = catalog.saved_trees(spark, data_dir)
    weights = catalog.saved_weights(spark, data_dir)
    return predict_with_both(df, nodes, weights, FEATURES)


def _predict_probabilities(labelled_df: DataFrame, data_dir: str) -> DataFrame:
    weights = catalog.saved_weights(labelled_df.sparkSession, data_dir)
    return predict_with_weights(with_label_counts(labelled_df), weights, FEATURES)


def _read_logistic_model_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.saved_weights(spark, data_dir).select("model_id").distinct()


@job
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for every saved model, including cells with a zero count."""
    predictions = _predict_with_all_models(
        catalog.read_labelled_specimens(spark, data_dir), data_dir
    )
    models = _union_by_model_type(
        catalog.SAVED_TREES.read(spark, data_dir),
        catalog.saved_weights(spark, data_dir),
        "model_id",
    )
    return evaluation.confusion_matrix(
        evaluation.confusion_counts(predictions, _MODEL_KEYS, models), _MODEL_KEYS
    )


@job
def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per saved model and region, with poisonous as the positive class."""
    specimens = catalog.with_region(
        catalog.read_labelled_specimens(spark, data_dir), data_dir
    )
    predictions = _predict_with_all_models(specimens, data_dir, "region_name")
    counts = evaluation.confusion_counts(predictions, [*_MODEL_KEYS, "region_name"])
    return evaluation.with_metrics(counts).select(
        *_MODEL_KEYS, "region_name", "n", *METRICS
    )


@job
def write_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the saved models' ``rules`` and regional ``metrics`` tables, and return the written metrics."""
    results = {
        "rules": tree_rules(spark, data_dir),
        "metrics": binary_metrics(spark, data_dir),
    }
    return Outputs.at(spark, output_dir).write_all(**results)["metrics"]


@job
def model_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's tree and logistic model by F1 per site, and report the better model or a tie."""
    predictions = _predict_with_model_pairs(
        with_label_counts(catalog.read_labelled_specimens(spark, data_dir)), data_dir
    )
    counts = evaluation.confusion_counts(
        unpivot_predictions(predictions), [*_MODEL_KEYS, "site_id"]
    )
    return evaluation.compare_f1(
        evaluation.with_metrics(counts), ["model_id", "site_id"]
    )


@job
def false_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find poisonous specimens misclassified as edible by a study's tree, its logistic model or both."""
    predictions = _predict_with_model_pairs(
        catalog.read_labelled_specimens(spark, data_dir).filter("label = 1"), data_dir
    )
    missed_by = "CASE WHEN tree_prediction = 1 THEN 'logistic' WHEN logistic_prediction = 1 THEN 'tree' ELSE 'both' END"
    return predictions.filter(
        "tree_prediction = 0 OR logistic_prediction = 0"
    ).selectExpr(
        "model_id",
        "specimen_id",
        "site_id",
        f"{missed_by} AS missed_by",
        "leaf_id",
        "probability",
    )


@job
def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tree leaves where a study's tree and logistic model disagree on new sightings."""
    predictions = _predict_with_model_pairs(
        catalog.read_distinct_sightings(spark, data_dir), data_dir
    )
    models_disagree = col("tree_prediction") != col("logistic_prediction")
    return (
        predictions.groupBy("model_id", "leaf_id", "tree_prediction")
        .agg(
            count("*").alias("n"),
            count_if(models_disagree).alias("n_disagree"),
            avg("probability").alias("mean_probability"),
            F.min(when(models_disagree, col("sighting_id"))).alias("first_sighting_id"),
        )
        .filter("n_disagree > 0")
    )


@job
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per saved logistic model at every threshold from 1% to 99%."""
    predictions = _predict_probabilities(
        catalog.read_labelled_specimens(spark, data_dir), data_dir
    )
    threshold_metrics = evaluation.threshold_sweep(
        predictions, _read_logistic_model_ids(spark, data_dir)
    )
    return threshold_metrics.select(
        "model_id", "threshold_pct", *CONFUSION_CELLS, "precision", "recall", "f1"
    )


@job
def threshold_for_recall(
    spark: SparkSession, data_dir: str, recall: Fraction = Fraction(99, 100)
) -> DataFrame:
    """Find the highest threshold that meets the target validation recall, and evaluate it on the test split."""
    holdout_df = catalog.read_specimens_with_split(spark, data_dir).filter(
        "split != 'train'"
    )
    return evaluation.threshold_for_recall(
        _predict_probabilities(holdout_df, data_dir), recall
    )


@job
def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved logistic model's predicted probabilities with the observed rate of poisonous specimens."""
    return evaluation.calibration(
        _predict_probabilities(
            catalog.read_labelled_specimens(spark, data_dir), data_dir
        )
    )


@job
def probability_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics for each saved logistic model: log loss, Brier score and ROC AUC."""
    predictions = _predict_probabilities(
        catalog.read_labelled_specimens(spark, data_dir), data_dir
    )
    return evaluation.probability_quality(
        predictions, _read_logistic_model_ids(spark, data_dir)
    )
