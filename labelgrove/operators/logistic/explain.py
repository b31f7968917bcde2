"""Logistic model diagnostics: weight rankings, per-row feature contributions and gradients."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, expr, lit, row_number

from labelgrove.features import CATEGORICAL_COL, Features
from labelgrove.functions.sql import array_sql, string_literal_sql
from labelgrove.operators.encoding import look_up_categories
from labelgrove.operators.logistic.design import INTERCEPT, TERM_KEY
from labelgrove.operators.logistic.predict import predict_with_weights
from labelgrove.operators.patterns import Patterns
from labelgrove.plans.codegen import without_whole_stage_codegen
from labelgrove.plans.ranks import with_row_number

# Sort expression for each ranking. Weights are rounded to 12 decimals, and ties are broken by ascending name.
RANKINGS = {
    "ascending": "round(weight, 12)",
    "lowest": "round(weight, 12)",
    "highest": "-round(weight, 12)",
    "magnitude": "-abs(round(weight, 12))",
}
# Number of weights reported for each ranking; None means no limit.
REPORT_LENGTHS = {"ascending": None, "highest": 5, "lowest": 5, "magnitude": 15}


def rank_weights(model: DataFrame, ranking: str, top_n: int | None = None) -> DataFrame:
    """Rank one model's non-intercept weights, returning ``ranking``, ``rank``, ``name`` and ``weight``."""
    terms = model.filter(col("feature") != INTERCEPT).withColumn(
        "name", concat_ws("_", *TERM_KEY)
    )
    terms = terms.withColumn("key", expr(RANKINGS[ranking]))
    order = ["key", "name", "feature"]
    if top_n is None:
        ranked = with_row_number(terms, "rank", order)
    else:
        ranked = (
            terms.orderBy(*order)
            .limit(top_n)
            .withColumn("rank", row_number().over(Window.orderBy(*order)))
        )
    return ranked.select(
        lit(ranking).alias("ranking"), col("rank").cast("int"), "name", "weight"
    )


def weight_rankings(model: DataFrame) -> DataFrame:
    """Return the union of all rankings in ``REPORT_LENGTHS``."""
    return reduce(
        DataFrame.union,
        (
            rank_weights(model, ranking, top_n)
            for ranking, top_n in REPORT_LENGTHS.items()
        ),
    )


def top_contributions(
    df: DataFrame, model: DataFrame, features: Features, top_n: int = 3
) -> DataFrame:
    """Explode each row into its ``top_n`` highest category weights in one model: ``rank``, ``name``, ``weight``."""
    # Categories without a weight sort last and are filtered out below.
    structs_sql = ", ".join(
        f"struct(coalesce(-get(_own, {index}), double('inf')),"
        f" concat({string_literal_sql(name + '_')}, get({CATEGORICAL_COL}, {index})))"
        for index, name in enumerate(features.categorical)
    )
    return (
        look_up_categories(df, features, model, "weight", "_own")
        .withColumn(
            "_reasons",
            without_whole_stage_codegen(
                expr(f"slice(sort_array(array({structs_sql})), 1, {top_n})")
            ),
        )
        .selectExpr("*", "posexplode_outer(_reasons) AS (_place, _reason)")
        .selectExpr(
            "*", "_place + 1 AS rank", "_reason.col2 AS name", "-_reason.col1 AS weight"
        )
        .filter("weight > double('-inf')")
        .drop("_own", "_reasons", "_place", "_reason")
    )


def mean_gradient(patterns: Patterns, weights: DataFrame) -> DataFrame:
    """Add the matching row count ``n`` and the mean log-loss ``gradient`` to each intercept and category weight."""
    features = patterns.features
    scored = predict_with_weights(
        patterns.per_model().drop("model_id"), weights, features
    )
    names_sql = array_sql((INTERCEPT, *features.categorical), "string")
    gradients = (
        scored.selectExpr("*", "counts[0] + counts[1] AS n")
        .selectExpr(
            "model_id",
            "n",
            "n * probability - counts[1] AS residual",
            f"posexplode_outer(array_prepend({CATEGORICAL_COL}, '')) AS (term, category)",
        )
        .groupBy("model_id", "term", "category")
        .agg(
            expr("sum(n) AS n"),
            expr(f"sum(residual) / {max(patterns.totals.sum(), 1)} AS gradient"),
        )
        .selectExpr(
            "model_id", f"{names_sql}[term] AS feature", "category", "n", "gradient"
        )
    )
    return weights.join(gradients, ["model_id", *TERM_KEY], "left").fillna(
        0, ["n", "gradient"]
    )
