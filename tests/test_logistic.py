import math
import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from labelgrove import Features
from labelgrove.errors import (
    InputError,
    NoModelError,
    NotConvergedError,
    NoTrainingRowsError,
)
from labelgrove.jobs import catalog
from labelgrove.operators.evaluation import confusion_counts
from labelgrove.operators.logistic import descent, stochastic
from labelgrove.operators.logistic.blocks import Block
from labelgrove.operators.logistic.descent import (
    Schedule,
    resume_gradient_descent,
    fit_by_gradient_descent,
)
from labelgrove.operators.logistic.design import (
    WEIGHT_SCHEMA,
    change_adder,
    store_blocks,
)
from labelgrove.operators.logistic.explain import rank_weights
from labelgrove.operators.logistic.grouped import fit_per_group
from labelgrove.operators.logistic.predict import predict_with_weights
from labelgrove.operators.logistic.solver import fit_to_convergence
from labelgrove.operators.logistic.stacks import BlockStack
from labelgrove.operators.logistic.stochastic import fit_by_sgd
from labelgrove.operators.patterns import Patterns, with_label_counts
from labelgrove.plans import limits, lineage
from labelgrove.sources.outputs import Outputs
from labelgrove.study import Dataset, Study
from tests import brute_force as direct
from tests.helpers import as_tuples, assert_same_rows, physical_plan

TINY_FEATURES = Features(("color", "size"))
MIXED_FEATURES = Features(("kind", "remark"), ("x",))


@pytest.fixture(scope="module")
def sample():
    """Sample data skewed by site, with one dominant remark category and many rare ones."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "id": range(600),
            "site": rng.choice(5, 600, p=[0.6, 0.3, 0.05, 0.045, 0.005]),
            "kind": rng.choice(["a", "b", "c", ""], 600),
            "remark": [
                f"rare {key // 40}" if key % 20 == 0 else "a" for key in range(600)
            ],
            "x": rng.normal(size=600).round(2),
        }
    )
    return pdf.assign(
        label=(rng.logistic(size=600) < 2 * pdf.x + 3 * (pdf.kind == "a") - 1).astype(
            int
        )
    )


@pytest.fixture(scope="module")
def rows(table, sample):
    return table(
        sample.itertuples(index=False),
        "id int, site int, kind string, remark string, x double, label int",
    )


def fitted(pdf, *schedule):
    return direct.fit(
        pdf, MIXED_FEATURES.categorical, MIXED_FEATURES.numeric, *schedule
    )


def weights_of(model):
    return {(row.feature, row.category): row.weight for row in model.collect()}


def test_single_gradient_descent_pass_from_zero_weights(tiny):
    model = fit_by_gradient_descent(
        Patterns.of(tiny, TINY_FEATURES), [Schedule(0.1, 1)]
    ).orderBy("feature", "category")
    expected = [0.01875, -0.0125, 0, -0.00625, 0, 0.00625, -0.00625]
    assert [row.weight for row in model.collect()] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("settings", "passes"),
    [
        ({}, 40),
        ({limits.BROADCAST_BYTES: 800}, 3),
        ({limits.BROADCAST_BYTES: 64, limits.INLINE_ROWS: 2}, 3),
    ],
    ids=["sums-fetched", "summed-by-spark", "weights-in-a-table"],
)
def test_all_gradient_descent_strategies_give_same_weights(
    rows, sample, configure, settings, passes
):
    configure(settings)
    schedules = [Schedule(0.5, passes), Schedule(0.1, 2), Schedule(0.5, 1)]
    patterns = Patterns.of(
        rows, MIXED_FEATURES, sample_column="site", samples=range(5)
    ).leaving_out(0, 1)
    actual = {
        row[:3]: row.weight
        for row in fit_by_gradient_descent(patterns, schedules).collect()
    }
    expected = dict.fromkeys(actual, 0.0) | {
        (3 * site + index, *term): weight
        for site in (0, 1)
        for index, schedule in enumerate(schedules)
        for term, weight in fitted(sample[sample.site != site], *schedule).items()
    }
    assert actual == pytest.approx(expected, abs=1e-12)


def test_gradient_descent_recovers_from_cache_eviction(
    spark, rows, sample, monkeypatch
):
    def cache_clearing_adder(*args):
        sum_updates = change_adder(*args)
        return lambda weights: spark.catalog.clearCache() or sum_updates(weights)

    monkeypatch.setattr(descent, "change_adder", cache_clearing_adder)
    model = fit_by_gradient_descent(
        Patterns.of(rows, MIXED_FEATURES), [Schedule(0.5, 4)]
    )
    assert weights_of(model) == pytest.approx(fitted(sample, 0.5, 4), abs=1e-12)


def test_numeric_feature_blocks_are_built_without_shuffle(rows, monkeypatch):
    def capture_plan(store):
        return lambda table: plans.append(physical_plan(table)) or store(table)

    plans = []
    monkeypatch.setattr(
        "labelgrove.operators.patterns.stage", capture_plan(lineage.stage)
    )
    monkeypatch.setattr(
        "labelgrove.operators.logistic.design.store_blocks", capture_plan(store_blocks)
    )
    fit_by_gradient_descent(
        Patterns.of(rows, Features(numeric=("x",))), [Schedule(0.1, 1)]
    )
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_block_with_numeric_features_bit_packs_categories():
    rng, n_rows = np.random.default_rng(1), 5000
    categories = (
        3 + 6 * np.arange(20) + rng.choice(6, (n_rows, 20), p=[0.199] * 5 + [0.005])
    )
    numeric_values = rng.normal(size=(n_rows, 2))
    labels = rng.integers(2, size=(n_rows, 1))
    positions = np.column_stack([np.tile(range(3), (n_rows, 1)), categories])
    serialized = Block.of(
        positions, numeric_values, np.full((n_rows, 1), 1 / n_rows), labels / n_rows
    ).to_bytes()
    assert len(serialized) < 40 * n_rows

    design = np.zeros((n_rows, 123))
    weights = rng.normal(size=(123, 1))
    np.put_along_axis(design, positions, 1, axis=1)
    design[:, 1:3] = numeric_values
    block = Block.from_bytes(serialized)
    z = design @ weights
    gradient, loss = block.gradient_and_loss(weights[block.positions])
    assert gradient == pytest.approx(
        (design.T @ (1 / (1 + np.exp(-z)) - labels))[block.positions] / n_rows,
        abs=1e-12,
    )
    assert loss == pytest.approx(np.mean(np.logaddexp(0, z) - labels * z), abs=1e-12)


@pytest.mark.parametrize(
    "group_rows", [1000, 100], ids=["all-in-tasks", "two-spread-out"]
)
def test_fit_per_group_trains_each_group_independently(
    rows, sample, configure, group_rows
):
    configure({limits.GROUP_ROWS: group_rows})
    expected = [
        (site, *term, weight)
        for site, pdf in sample.groupby("site")
        for term, weight in fitted(pdf).items()
    ]
    assert_same_rows(
        fit_per_group(rows, MIXED_FEATURES, "site"), expected, tolerance=1e-12
    )


@pytest.mark.parametrize(
    "most_bytes", [2**20, 2**16], ids=["sums-fetched", "summed-by-spark"]
)
def test_large_group_pass_collects_only_terms_present_in_each_group(
    spark, configure, monkeypatch, most_bytes
):
    def spy_collect(rdd, collect=RDD.collect):
        result_sizes.append(len(pickle.dumps(results := collect(rdd))))
        return results

    result_sizes = []
    monkeypatch.setattr(RDD, "collect", spy_collect)
    configure({limits.GROUP_ROWS: 5, limits.BROADCAST_BYTES: most_bytes})
    df = spark.range(600).selectExpr(
        "id % 30 AS site", "string(id % 150) AS remark", "int(id % 7 = 0) AS label"
    )
    weights = fit_per_group(
        df, Features(("remark",)), "site", Schedule(0.1, 2)
    ).collect()
    assert len(result_sizes) == 2 and max(result_sizes) < 20 * len(weights)
    models = {
        site: direct.fit(pdf, ["remark"], [], 0.1, 2)
        for site, pdf in df.toPandas().groupby("site")
    }
    assert_same_rows(
        weights,
        [
            (site, *term, weight)
            for site in models
            for term, weight in models[site].items()
        ],
    )


def test_resumed_training_keeps_vocabulary_frozen(rows, sample, table):
    initial = {("intercept", ""): 0.5, ("kind", "a"): -1000.0, ("kind", "b"): 1000.0}
    initial |= {("kind", "gone"): 2.0, ("no such feature", "a"): 3.0}
    model = table(
        [(7, *term, weight) for term, weight in initial.items()], WEIGHT_SCHEMA
    )
    refitted = resume_gradient_descent(
        Patterns.of(rows, MIXED_FEATURES), model, Schedule(0.1, 9)
    )
    assert weights_of(refitted) == pytest.approx(
        direct.gradient_descent(sample, initial, 0.1, 9), abs=1e-11
    )
    assert (
        weights_of(
            resume_gradient_descent(
                Patterns.of(rows.limit(0), MIXED_FEATURES), model, Schedule(0.1, 9)
            )
        )
        == initial
    )


@pytest.mark.parametrize("penalty", [0.0, 0.01])
def test_solver_minimizes_objective(rows, sample, penalty):
    weights = weights_of(fit_to_convergence(Patterns.of(rows, MIXED_FEATURES), penalty))
    assert (
        direct.objective(sample, weights, penalty)
        <= direct.minimum_objective(sample, list(weights), penalty) + 1e-4
    )


@pytest.mark.parametrize("penalty", [0.0, 0.01])
def test_solver_with_distributed_weights_matches_in_memory(
    rows, sample, configure, penalty
):
    patterns = Patterns.of(
        rows, MIXED_FEATURES if penalty else Features(("kind",), ("x",))
    )
    in_memory = weights_of(fit_to_convergence(patterns, penalty, tolerance=1e-3))
    configure({limits.BROADCAST_BYTES: 2000})
    weights = weights_of(fit_to_convergence(patterns, penalty, tolerance=1e-3))
    assert weights == pytest.approx(in_memory, abs=1e-9)
    assert (
        direct.objective(sample, weights, penalty)
        <= direct.minimum_objective(sample, list(weights), penalty) + 1e-4
    )


def test_solver_fits_same_specimen_model_above_and_below_broadcast_limit(
    spark, data_dir, configure
):
    patterns = Patterns.of(
        catalog.read_labelled_specimens(spark, data_dir), catalog.FEATURES
    )
    in_memory = weights_of(fit_to_convergence(patterns, 0.01, tolerance=1e-3))
    configure({limits.BROADCAST_BYTES: 16 * len(in_memory)})
    assert weights_of(
        fit_to_convergence(patterns, 0.01, tolerance=1e-3)
    ) == pytest.approx(in_memory, abs=1e-8)


def test_solver_raises_if_not_converged_within_max_iterations(rows):
    with pytest.raises(NotConvergedError, match="still falling after 2"):
        fit_to_convergence(Patterns.of(rows, MIXED_FEATURES), max_iterations=2)


@pytest.mark.parametrize("kept", ["true", "label = 0"], ids=["separable", "one-class"])
def test_solver_returns_finite_weights_for_separable_or_single_class_data(tiny, kept):
    weights = weights_of(
        fit_to_convergence(Patterns.of(tiny.where(kept), TINY_FEATURES))
    )
    assert all(map(math.isfinite, weights.values()))
    assert (
        direct.objective(tiny.where(kept).fillna("missing").toPandas(), weights) < 1e-4
    )


def test_sgd_holdout_loss_is_close_to_true_model(rows, sample):
    holdout_pdf = sample[sample.id >= 400]
    weights = weights_of(fit_by_sgd(rows.where("id < 400"), MIXED_FEATURES, "id"))
    true_weights = {("intercept", ""): -1, ("x", ""): 2, ("kind", "a"): 3}
    assert (
        direct.objective(holdout_pdf, weights)
        < direct.objective(holdout_pdf, true_weights) + 0.03
    )


def test_sgd_is_independent_of_config_and_other_schedules(rows, configure):
    def fit(df, *other_schedules):
        models = fit_by_sgd(
            df,
            MIXED_FEATURES,
            "id",
            [Schedule(0.5, 3), *other_schedules],
            block_size=100,
        )
        return weights_of(models.where("model_id = 0"))

    expected = fit(rows)
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    assert fit(
        rows.repartition(16), Schedule(0.1, 5), Schedule(0.5, 4)
    ) == pytest.approx(expected, abs=1e-12)
    configure({limits.BROADCAST_BYTES: 64})
    assert fit(rows) == pytest.approx(expected, abs=1e-12)


def reference_block_sgd(df, initial, n_blocks, batch_size, learning_rate, passes):
    pdf = (
        df.selectExpr("*", "xxhash64(12345, id) AS turn").toPandas().sort_values("turn")
    )
    numeric = {"intercept": np.ones(len(pdf)), "x": pdf.x}
    design = np.column_stack(
        [
            numeric[name] if name in numeric else pdf[name] == value
            for name, value in initial
        ]
    )
    blocks = [
        np.flatnonzero(pdf.turn % n_blocks == block_id) for block_id in range(n_blocks)
    ]
    labels = pdf.label.to_numpy()
    weights = np.array(list(initial.values()))
    for _ in range(passes):
        block_weights = np.tile(weights, (n_blocks, 1))
        for local_weights, block in zip(block_weights, blocks):
            for batch in np.split(block, range(batch_size, len(block), batch_size)):
                residuals = (
                    1 / (1 + np.exp(-design[batch] @ local_weights)) - labels[batch]
                )
                local_weights -= (
                    learning_rate / math.sqrt(batch_size) * residuals @ design[batch]
                )
        weights = np.average(
            block_weights,
            axis=0,
            weights=[design[block].any(axis=0) for block in blocks],
        )
    return dict(zip(initial, weights))


@pytest.fixture
def stored_stacks(monkeypatch):
    """Record the number of block stacks stored by each SGD fit."""

    def spy_store_blocks(packed):
        counts.append((stored := store_blocks(packed)).count())
        return stored

    counts = []
    monkeypatch.setattr(stochastic, "store_blocks", spy_store_blocks)
    return counts


def test_stacked_blocks_match_independently_trained_blocks(
    rows, sample, table, stored_stacks
):
    initial = fitted(sample, 0.1, 1)
    model = table(
        [(0, *term, weight) for term, weight in initial.items()], WEIGHT_SCHEMA
    )
    weights = weights_of(
        fit_by_sgd(
            rows,
            MIXED_FEATURES,
            "id",
            [Schedule(0.5, 3)],
            model,
            batch_size=3,
            block_size=8,
        )
    )
    assert weights == pytest.approx(
        reference_block_sgd(rows, initial, 75, 3, 0.5, 3), abs=1e-12
    )
    assert stored_stacks == [2]


def test_sgd_grid_candidates_share_one_stack(rows, sample, table, stored_stacks):
    initial = fitted(sample, 0.1, 1)
    grid = [Schedule(rate, passes) for rate in (0.01, 0.1, 0.5) for passes in (2, 3)]
    model = table(
        [(0, *term, weight) for term, weight in initial.items()], WEIGHT_SCHEMA
    )
    actual = {
        row[:3]: row.weight
        for row in fit_by_sgd(
            rows, MIXED_FEATURES, "id", grid, model, block_size=60
        ).collect()
    }
    expected = {
        (index, *term): weight
        for index, schedule in enumerate(grid)
        for term, weight in reference_block_sgd(
            rows, initial, 10, 16, *schedule
        ).items()
    }
    assert actual == pytest.approx(expected, abs=1e-12)
    assert stored_stacks == [1]


def test_sgd_shuffles_narrow_rows_into_bounded_partition_count(spark, monkeypatch):
    def spy_repartition(
        input_df, n_partitions, key, repartition=type(spark.range(0)).repartitionById
    ):
        shuffles.append(
            (
                n_partitions,
                [dtype for _, dtype in input_df.dtypes if dtype.startswith("array")],
            )
        )
        return repartition(input_df, n_partitions, key)

    shuffles = []
    df = spark.range(14_000).selectExpr(
        "id", "string(id % 3) AS kind", "int(id % 3 = 0) AS label"
    )
    monkeypatch.setattr(type(df), "repartitionById", spy_repartition)
    weights = weights_of(
        fit_by_sgd(df, Features(("kind",)), "id", [Schedule(8, 1)], block_size=1)
    )
    assert shuffles == [
        (
            8 * spark.sparkContext.defaultParallelism,
            ["array<smallint>", "array<double>"],
        )
    ]
    assert weights["kind", "0"] > 0 > weights["kind", "1"]


def test_block_stack_bit_packs_frequent_categories():
    rng, n_rows = np.random.default_rng(1), 5000
    categories = (
        1 + 4 * np.arange(20) + rng.choice(4, (n_rows, 20), p=[0.333] * 3 + [0.001])
    )
    positions = np.column_stack([np.zeros(n_rows, int), categories])
    blocks = np.array_split(np.arange(n_rows), 7)
    stack = BlockStack.of(
        blocks, positions, np.empty((n_rows, 0)), rng.integers(2, size=n_rows) * 1.0, 16
    )
    assert len(stack.to_bytes()) < 12 * n_rows


@pytest.mark.parametrize(
    "batch_size", [1, 2**14], ids=["single-rows", "batches-of-mostly-filling"]
)
def test_stacked_blocks_match_reference_at_extreme_batch_sizes(
    rows, sample, table, batch_size
):
    initial = fitted(sample, 0.1, 1)
    model = table(
        [(0, *term, weight) for term, weight in initial.items()], WEIGHT_SCHEMA
    )
    weights = weights_of(
        fit_by_sgd(
            rows,
            MIXED_FEATURES,
            "id",
            [Schedule(0.5, 2)],
            model,
            batch_size,
            block_size=200,
        )
    )
    assert weights == pytest.approx(
        reference_block_sgd(rows, initial, 3, batch_size, 0.5, 2), abs=1e-12
    )


def test_pickled_stacks_are_cached_and_recover_from_eviction(rows, monkeypatch):
    def cache_clearing_adder(*args):
        sum_updates = change_adder(*args)
        pickled_rdd = args[-1]

        def sum_and_unpersist(weights):
            was_cached.append(pickled_rdd.is_cached)
            sums = sum_updates(weights)
            pickled_rdd.unpersist(blocking=True)
            return sums

        return sum_and_unpersist

    was_cached = []
    expected = weights_of(fit_by_sgd(rows, MIXED_FEATURES, "id", [Schedule(0.5, 2)]))
    monkeypatch.setattr(descent, "change_adder", cache_clearing_adder)
    assert weights_of(
        fit_by_sgd(rows, MIXED_FEATURES, "id", [Schedule(0.5, 2)])
    ) == pytest.approx(expected, abs=1e-12)
    assert was_cached == [True, False]


def test_sgd_study_trains_on_valid_rows_without_staging_them(
    spark, rows, tmp_path, monkeypatch
):
    def spy_parquet(writer, path, write=DataFrameWriter.parquet):
        written_paths.append(path)
        write(writer, path)

    written_paths = []
    grid = [Schedule(0.1, 2), Schedule(0.5, 1)]
    df_with_nulls = rows.selectExpr(
        "id", "kind", "remark", "IF(id < 80, NULL, x) AS x", "label AS target"
    )
    dataset = Dataset("id", "target", "1", MIXED_FEATURES)
    outputs = Outputs.at(spark, str(tmp_path))
    study = Study(df_with_nulls, dataset, outputs, schedules=grid, trainer="stochastic")
    study.usable.only("train").require_rows()
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    models = study.logistic_trial.models
    assert not written_paths
    train_df = study.split_rows.where("split = 'train' AND x IS NOT NULL")
    assert_same_rows(
        models, fit_by_sgd(train_df, MIXED_FEATURES, "id", grid), tolerance=1e-12
    )


def test_scoring_uses_strict_threshold_and_handles_extreme_weights(table, either_size):
    weights = [
        (4, "intercept", "", 0.0),
        (4, "color", "a", 1000.0),
        (4, "color", "b", -1000.0),
        (4, "size", "s", 1.0),
    ]
    expected = [
        ("a", "s", 1.0, 1),
        ("b", "s", 0.0, 0),
        ("z", "z", 0.5, 0),
        (None, "s", 1 / (1 + math.exp(-1)), 1),
    ]
    input_df = table([row[:2] for row in expected], "color string, size string")
    scored_df = predict_with_weights(
        input_df, table(weights, WEIGHT_SCHEMA), TINY_FEATURES
    )
    assert_same_rows(
        scored_df.select("color", "size", "probability", "prediction"), expected
    )


def test_scoring_uses_numeric_features_without_shuffle_join_or_python_udf(
    rows, sample, table
):
    weights = fitted(sample)
    scored_df = predict_with_weights(
        rows,
        table([(0, *term, weights[term]) for term in weights], WEIGHT_SCHEMA),
        MIXED_FEATURES,
    )
    assert_same_rows(
        scored_df.select("id", "probability"),
        enumerate(direct.probabilities(sample, weights)),
    )
    assert not any(
        node in physical_plan(scored_df) for node in ("Exchange", "Join", "Python")
    )


def test_invalid_numeric_value_gives_null_prediction_and_fails_evaluation(table):
    model = table([(0, "intercept", "", 0.0), (0, "x", "", 1.0)], WEIGHT_SCHEMA)
    input_df = with_label_counts(
        table([(x, 1) for x in (1.0, None, math.nan, math.inf)], "x double, label int")
    )
    scored_df = predict_with_weights(input_df, model, Features(numeric=("x",)))
    assert [row.prediction for row in scored_df.collect()] == [1, None, None, None]
    with pytest.raises(PySparkException, match="no prediction"):
        confusion_counts(scored_df, []).collect()


def test_nearly_equal_weights_rank_by_name(table):
    model = [
        (0, "intercept", "", 9.0),
        (0, "f", "b", 1 + 1e-14),
        (0, "f", "a", -1.0),
        (0, "f", "c", 0.5),
    ]
    ranked_df = rank_weights(table(model, WEIGHT_SCHEMA), "magnitude", 2)
    assert as_tuples(ranked_df.select("rank", "name")) == [(1, "f_a"), (2, "f_b")]


def test_invalid_input_raises_specific_errors(rows, table):
    with pytest.raises(NoTrainingRowsError):
        fit_by_gradient_descent(Patterns.of(rows.limit(0), MIXED_FEATURES))
    with pytest.raises(InputError, match="finite"):
        fit_by_gradient_descent(
            Patterns.of(
                rows.selectExpr("kind", "remark", "nullif(id, 3) AS x", "label"),
                MIXED_FEATURES,
            )
        )
    with pytest.raises(NoModelError):
        predict_with_weights(rows, table([], WEIGHT_SCHEMA), MIXED_FEATURES)
