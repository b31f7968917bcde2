"""Logistic regression jobs: training, prediction and model explanation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, isnotnull, lit, size

from labelgrove.features import Features
from labelgrove.functions.numeric import is_finite
from labelgrove.jobs import catalog
from labelgrove.jobs.catalog import (
    CLASS_NAMES,
    EMBEDDINGS,
    FEATURES,
    FUNGI,
    MIXED_FEATURES,
)
from labelgrove.jobs.registry import job
from labelgrove.operators import prepare
from labelgrove.operators.logistic.descent import Schedule, fit_by_gradient_descent
from labelgrove.operators.logistic.explain import (
    mean_gradient,
    rank_weights,
    top_contributions,
)
from labelgrove.operators.logistic.grouped import fit_per_group
from labelgrove.operators.logistic.predict import predict_with_weights
from labelgrove.operators.logistic.solver import fit_to_convergence
from labelgrove.operators.logistic.stochastic import fit_by_sgd
from labelgrove.operators.measures import all_finite
from labelgrove.operators.patterns import Patterns
from labelgrove.operators.scoring import select_latest_model
from labelgrove.plans.lineage import stage
from labelgrove.sources.outputs import Outputs


def _read_specimen_patterns(spark: SparkSession, data_dir: str) -> Patterns:
    return Patterns.of(catalog.read_labelled_specimens(spark, data_dir), FEATURES)


def _save_model(weights: DataFrame, outputs: Outputs) -> DataFrame:
    return outputs.write("logistic_model", weights).drop("model_id")


@job
def logistic_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.1,
    passes: int = 101,
) -> DataFrame:
    """Fit on the categorical features by full-batch gradient descent from zero weights; write ``logistic_model``."""
    weights = fit_by_gradient_descent(
        _read_specimen_patterns(spark, data_dir), [Schedule(rate, passes)]
    )
    return _save_model(weights, Outputs.at(spark, output_dir))


@job
def logistic_fit_stochastic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.1,
    passes: int = 101,
) -> DataFrame:
    """Fit by SGD from small random weights, which needs far fewer passes than full-batch; write ``logistic_model``."""
    weights = fit_by_sgd(
        catalog.read_labelled_specimens(spark, data_dir),
        FEATURES,
        "specimen_id",
        [Schedule(rate, passes)],
    )
    return _save_model(weights, Outputs.at(spark, output_dir))


@job
def logistic_fit_converged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit without regularisation until the loss converges; write ``logistic_model``."""
    return _save_model(
        fit_to_convergence(_read_specimen_patterns(spark, data_dir)),
        Outputs.at(spark, output_dir),
    )


@job
def logistic_fit_penalised(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.0005,
) -> DataFrame:
    """Fit with L2 regularisation, which keeps the weights bounded and unique; write ``logistic_model``."""
    return _save_model(
        fit_to_convergence(_read_specimen_patterns(spark, data_dir), penalty),
        Outputs.at(spark, output_dir),
    )


@job
def logistic_fit_mixed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on numeric and categorical features; write ``logistic_model`` and send invalid rows to ``quarantine``."""
    outputs = Outputs.at(spark, output_dir)
    labelled = stage(FUNGI.labelled(catalog.read_measured_specimens(spark, data_dir)))
    valid_df, invalid_df = prepare.split_by_condition(
        labelled, all_finite(MIXED_FEATURES)
    )
    outputs.write("quarantine", invalid_df)
    return _save_model(
        fit_to_convergence(Patterns.of(valid_df, MIXED_FEATURES)), outputs
    )


@job
def logistic_fit_dense(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, length: int = 64
) -> DataFrame:
    """Fit on ``embeddings`` by gradient descent, one-vs-rest for the maximum label; position -1 is the intercept."""
    outputs = Outputs.at(spark, output_dir)
    is_valid = (
        (size("embedding") == length)
        & forall("embedding", is_finite)
        & isnotnull("label")
    )
    valid_df, invalid_df = prepare.split_by_condition(
        EMBEDDINGS.read(spark, data_dir), is_valid.eqNullSafe(True)
    )
    outputs.write("quarantine", invalid_df)

    features = Features(numeric=tuple(map(str, range(length))))
    labelled = prepare.encode_target(
        valid_df, "label", prepare.positive_class(valid_df, "label")
    )
    flattened = labelled.selectExpr(
        "label",
        *[f"get(embedding, {index}) AS `{index}`" for index in features.numeric],
    )
    weights = _save_model(
        fit_by_gradient_descent(Patterns.of(flattened, features)), outputs
    )
    return weights.select(
        coalesce(features.index_of(), lit(-1)).alias("position"), "weight"
    )


@job
def logistic_fit_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model on each site's specimens, regardless of site size."""
    site_specimens = catalog.read_labelled_specimens(spark, data_dir).filter(
        "site_id IS NOT NULL"
    )
    return fit_per_group(site_specimens, FEATURES, "site_id").withColumn(
        "weight", F.round("weight", 9)
    )


@job
def logistic_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's logit and probability of being poisonous for every specimen, labelled or not."""
    model = select_latest_model(catalog.saved_weights(spark, data_dir))
    scored = predict_with_weights(
        catalog.SPECIMENS.read(spark, data_dir), model, FEATURES
    )
    return scored.select("specimen_id", "z", "probability")


@job
def logistic_predict(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict each new sighting's class and probability of being poisonous with every saved model."""
    sightings = catalog.read_distinct_sightings(spark, data_dir)
    scored = predict_with_weights(
        sightings, catalog.saved_weights(spark, data_dir), FEATURES, threshold
    )
    class_name = prepare.decode_labels("prediction", CLASS_NAMES).alias("class_name")
    return scored.select(
        "model_id", "sighting_id", "probability", "prediction", class_name
    )


@job
def prediction_reasons(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the top contributing categories for each sighting that the latest model classifies as poisonous."""
    model = select_latest_model(catalog.saved_weights(spark, data_dir))
    scored = predict_with_weights(
        catalog.read_distinct_sightings(spark, data_dir), model, FEATURES
    )
    contributions = top_contributions(
        scored.filter("prediction = 1"), model, FEATURES, top
    )
    return contributions.select("sighting_id", "rank", "name", "weight", "probability")


@job
def logistic_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's mean log-loss gradient over the labelled specimens, to find poorly fitted weights."""
    gradients = mean_gradient(
        _read_specimen_patterns(spark, data_dir), catalog.saved_weights(spark, data_dir)
    )
    return gradients.selectExpr(
        "model_id", "feature", "category", "n", "round(gradient, 12) AS gradient"
    )


@job
def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit as ``logistic_fit`` does, and list every category's name and weight, ranked by ascending weight."""
    return rank_weights(
        fit_by_gradient_descent(_read_specimen_patterns(spark, data_dir)), "ascending"
    ).drop("ranking")


@job
def top_signed_weights(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Fit as ``logistic_fit`` does, and list the highest (poisonous) and lowest (edible) category weights."""
    model = fit_by_gradient_descent(_read_specimen_patterns(spark, data_dir))
    top_weights = rank_weights(model, "highest", top).union(
        rank_weights(model, "lowest", top)
    )
    return top_weights.withColumnRenamed("ranking", "direction")


@job
def top_absolute_weights(
    spark: SparkSession, data_dir: str, top: int = 15
) -> DataFrame:
    """Fit as ``logistic_fit`` does, and list the categories with the largest absolute weights."""
    return rank_weights(
        fit_by_gradient_descent(_read_specimen_patterns(spark, data_dir)),
        "magnitude",
        top,
    ).drop("ranking")
