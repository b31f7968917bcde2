"""Score rows with the logistic models stored in a weight table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from labelgrove.errors import NoModelError
from labelgrove.features import ALL_NUMERIC_FINITE, NUMERIC_COL, Features
from labelgrove.functions.numeric import sigmoid
from labelgrove.functions.sql import array_sql, sum_sql
from labelgrove.operators.encoding import look_up_categories
from labelgrove.operators.logistic.design import INTERCEPT, TERM_KEY
from labelgrove.operators.patterns import replicate_per_model
from labelgrove.plans.codegen import with_barrier_column
from labelgrove.plans.limits import DISTINCT_KEYS, collect_at_most


def predict_with_weights(
    rows: DataFrame, weights: DataFrame, features: Features, threshold: float = 0.5
) -> DataFrame:
    """Add the logit ``z``, ``probability`` and ``prediction`` (1 if the probability is strictly above ``threshold``).

    Without a ``model_id`` column, rows are replicated for every model. Categories without a weight contribute 0. Each
    category is looked up once for all models; for small models the plan is a simple projection. Supports streaming.
    All three columns are null if and only if a numeric feature is null, NaN or infinite; filter out those rows before
    evaluation.
    """
    numeric_terms = (INTERCEPT, *features.numeric)
    max_rows = DISTINCT_KEYS.of(rows.sparkSession) * len(numeric_terms)
    weight_rows = collect_at_most(
        weights.filter(col("feature").isin(*numeric_terms)),
        max_rows,
        "intercepts and weights of measures",
    )
    numeric_weights = {(row.model_id, row.feature): row.weight for row in weight_rows}
    model_ids = sorted(
        model_id for model_id, feature in numeric_weights if feature == INTERCEPT
    )
    if not model_ids:
        raise NoModelError("there is no logistic model to predict with")

    def build_weight_sql(feature: str) -> str:
        return (
            array_sql(
                (
                    numeric_weights.get((model_id, feature), 0.0)
                    for model_id in model_ids
                ),
                "double",
            )
            + "[_slot]"
        )

    pivot_sql = ", ".join(
        f"sum(IF(model_id = {model_id}, weight, 0))" for model_id in model_ids
    )
    weight_lookup = weights.groupBy(*TERM_KEY).agg(
        expr(f"array({pivot_sql}) AS weights")
    )
    logit_terms = [
        build_weight_sql(INTERCEPT),
        *(
            f"{build_weight_sql(name)} * {NUMERIC_COL}[{index}]"
            for index, name in enumerate(features.numeric)
        ),
        *(
            f"coalesce(get(get(_weights, {index}), _slot), 0)"
            for index in range(len(features.categorical))
        ),
    ]
    replicated = replicate_per_model(
        look_up_categories(rows, features, weight_lookup, "weights", "_weights"),
        model_ids,
    )
    logit_sql = (
        f"IF({ALL_NUMERIC_FINITE}, {sum_sql(logit_terms)}, NULL)"
        if features.numeric
        else sum_sql(logit_terms)
    )
    return (
        with_barrier_column(replicated, "z", logit_sql)
        .withColumn("probability", sigmoid(col("z")))
        .withColumn("prediction", (col("probability") > threshold).cast("int"))
        .drop("_weights", "_slot")
    )
