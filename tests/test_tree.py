import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import greatest

from labelgrove import Features
from labelgrove.errors import NoModelError, NoTrainingRowsError
from labelgrove.features import CATEGORICAL_COL, NUMERIC_COL
from labelgrove.functions.impurity import entropy, gini
from labelgrove.operators.patterns import Patterns, with_label_counts
from labelgrove.operators.tree import grow, subtrees
from labelgrove.operators.tree import nodes as node_tables
from labelgrove.operators.tree.explain import leaf_rules, format_tree
from labelgrove.operators.tree.gains import array_gains, category_tests
from labelgrove.operators.tree.grow import fit_tree, grow_trees
from labelgrove.operators.tree.many_classes import fit_many_class_tree
from labelgrove.operators.tree.predict import with_first_seen_labels, predict_with_trees
from labelgrove.operators.tree.prune import prune_trees
from labelgrove.plans import limits
from tests import brute_force as direct
from tests.helpers import as_tuples, assert_same_rows, physical_plan

TINY_FEATURES = Features(("color", "size"))
NOISY_FEATURES = Features(("a", "b"), ("x",))
SPLITS_SCHEMA = "model_id bigint, node_id string, feature string, category string, class_if_true int, class_if_false int"


@pytest.fixture(scope="module")
def noisy():
    """Return a randomly labeled dataset that produces deep trees with many tied splits."""
    rng = np.random.default_rng(5)
    return pd.DataFrame(
        {
            "a": rng.choice(["", "A", "a", "ｈ", "\U0001f7e4"], 90),
            "b": rng.choice(["it's", "\\", "z"], 90),
            "x": rng.choice([math.nan, math.inf, -math.inf, *range(-3, 30)], 90),
            "fold": rng.integers(3, size=90),
            "label": rng.integers(2, size=90),
        }
    )


@pytest.fixture(scope="module")
def noisy_rows(table, noisy):
    return table(
        noisy.itertuples(index=False),
        "a string, b string, x double, fold int, label int",
    )


@pytest.fixture(scope="module")
def tiny_tree(tiny):
    return fit_tree(tiny, TINY_FEATURES)


def test_split_ties_break_by_feature_order_then_smallest_category(tiny_tree):
    expected = [
        ("r", "color", "a", 0.548795, 8, 0),
        ("r0", None, None, None, 3, 1),
        ("r1", "color", "c", 0.321928, 5, 0),
        ("r10", "size", "l", 1.0, 2, 0),
        ("r100", None, None, None, 1, 1),
        ("r101", None, None, None, 1, 0),
        ("r11", None, None, None, 3, 0),
    ]
    assert_same_rows(
        tiny_tree.select("node_id", "feature", "category", "gain", "n", "prediction"),
        expected,
        1e-6,
    )


def test_growth_stops_when_no_split_has_positive_gain(table):
    df = table(
        [("a", "s", 0), ("a", "l", 1), ("b", "s", 1), ("b", "l", 0)],
        "color string, size string, label int",
    )
    tree = fit_tree(df, TINY_FEATURES)
    assert as_tuples(tree.select("node_id", "feature", "counts", "prediction")) == [
        ("r", None, [2, 2], 0)
    ]
    rules_df = leaf_rules(
        tree, predict_with_trees(with_label_counts(df), tree, TINY_FEATURES)
    )
    assert as_tuples(
        rules_df.select("leaf_id", "rule", "root_feature", "n", "n_correct")
    ) == [("r", "", None, 4, 2)]


def test_impure_leaf_can_predict_first_seen_label_instead_of_majority(table):
    df = table(
        [(3, "a", "s", 1), (1, "a", "s", 0), (2, "a", "s", 1)],
        "id int, color string, size string, label int",
    )
    tree = fit_tree(df, TINY_FEATURES)
    assert (
        tree.first().prediction,
        with_first_seen_labels(df, tree, TINY_FEATURES, "id").first().prediction,
    ) == (1, 0)


def test_thresholds_are_inclusive_and_formatted_as_greater_or_equal(table):
    features = Features(numeric=("x",))
    df = table([(1, 0), (2, 0), (3, 1), (4, 1)], "x int, label int")
    tree = fit_tree(df, features)
    predictions_df = predict_with_trees(
        table([(3.0,), (2.7,), (None,), (math.nan,)], "x double"), tree, features
    )
    assert [row.prediction for row in predictions_df.collect()] == [1, 0, 0, 0]
    lines = [
        row.line_text
        for row in sorted(format_tree(tree, {0: "small", 1: "large"}).collect())
    ]
    assert lines == ["x >= 3.0 ?", " Yes:", "   --> large", " No:", "   --> small"]
    rules_df = leaf_rules(
        tree, predict_with_trees(with_label_counts(df), tree, features)
    )
    assert_same_rows(
        rules_df.select("position", "rule"), [(1, "x >= 3.0"), (2, "NOT x >= 3.0")]
    )


def test_fit_tree_accepts_custom_impurity_function(tiny):
    def error_rate(classes):
        return 1 - greatest(*classes.counts) / classes.total

    root = (
        fit_tree(tiny, TINY_FEATURES, impurity=error_rate, max_depth=1)
        .where("node_id = 'r'")
        .first()
    )
    assert (root.category, root.gain) == ("a", pytest.approx(3 / 8))


def test_fit_tree_handles_hundreds_of_classes(table):
    class_ids = np.random.default_rng(2).integers(300, size=900)
    pdf = pd.DataFrame(
        {
            "a": (class_ids % 5).astype(str),
            "b": (class_ids // 70).astype(str),
            "kind": class_ids.astype(str),
        }
    )
    df = table(pdf.itertuples(index=False), "a string, b string, kind string")
    tree = fit_tree(df, Features(("a", "b")), "kind", max_depth=5)
    expected_tree = direct.grow_tree(pdf, ["a", "b"], max_depth=5, label="kind")
    columns = ["category", "counts", "prediction"]
    expected_rows = [
        (node_id, *map(node.get, columns)) for node_id, node in expected_tree.items()
    ]
    assert_same_rows(tree.select("node_id", *columns), expected_rows)


def test_many_class_tree_matches_brute_force_above_distinct_key_limit(table):
    class_ids = np.random.default_rng(2).integers(30_000, size=15_000)
    pdf = pd.DataFrame(
        {
            "a": class_ids % 3,
            "b": class_ids // 9000,
            "c": np.arange(15_000) % 2,
            "kind": class_ids,
        }
    ).astype(str)
    assert pdf.kind.nunique() > limits.DISTINCT_KEYS.default

    def weighted_entropy(labels):
        return len(labels) * direct.impurity(
            labels.value_counts().to_numpy(), "entropy"
        )

    def iter_expected_nodes(node_id, node_pdf):
        splits = [
            (feature, value)
            for feature in "abc"
            for value in sorted(set(node_pdf[feature]))
            if len(node_id) <= 3
        ]
        split_entropies = [
            sum(
                weighted_entropy(child)
                for _, child in node_pdf.kind.groupby(node_pdf[feature] == value)
            )
            for feature, value in splits
        ]
        gains = [
            round((weighted_entropy(node_pdf.kind) - split_entropy) / len(node_pdf), 12)
            for split_entropy in split_entropies
        ]
        feature, value = (
            splits[np.argmax(gains)] if max(gains, default=0) > 0 else (None, None)
        )
        yield node_id, feature, value, len(
            node_pdf
        ), node_pdf.kind.nunique(), node_pdf.kind.mode()[0]
        for is_false_branch, child in (
            node_pdf.groupby(node_pdf[feature] != value) if feature else []
        ):
            yield from iter_expected_nodes(node_id + str(int(is_false_branch)), child)

    df = table(pdf.itertuples(index=False), "a string, b string, c string, kind string")
    tree = fit_many_class_tree(df, Features(("a", "b", "c")), "kind", max_depth=3)
    actual_df = tree.nodes.select(
        "node_id", "feature", "category", "n", "n_classes", "prediction"
    )
    assert_same_rows(actual_df, list(iter_expected_nodes("r", pdf)))
    assert_same_rows(
        tree.class_counts.where("node_id = 'r'").drop("node_id"),
        pdf.kind.value_counts().items(),
    )


def test_split_on_rare_category_recounts_only_matching_rows(
    spark, configure, monkeypatch
):
    def spy_category_tests(rows, *args, **kwargs):
        row_counts.append(rows.count())
        return category_tests(rows, *args, **kwargs)

    row_counts = []
    monkeypatch.setattr(grow, "category_tests", spy_category_tests)
    configure({limits.GROUP_ROWS: 100})
    df = spark.range(2000).selectExpr(
        "concat('remark ', id) AS remark", "int(id % 400 = 7) AS label"
    )
    splits_df = (
        fit_tree(df, Features(("remark",)))
        .where("feature IS NOT NULL")
        .orderBy("depth")
    )
    assert [row.category for row in splits_df.collect()] == sorted(
        f"remark {row_id}" for row_id in range(7, 2000, 400)
    )
    assert row_counts == [2000, 1, 1, 1, 1]


@pytest.mark.parametrize(
    ("settings", "max_depth"),
    [({limits.GROUP_ROWS: 0}, 8), ({limits.INLINE_ROWS: 12}, 3), ({}, None)],
    ids=["levels-collected", "levels-stored", "finished-in-tasks"],
)
def test_batch_trained_trees_match_individually_trained_trees(
    noisy, noisy_rows, configure, monkeypatch, settings, max_depth
):
    configure(settings)
    if not settings:
        monkeypatch.setattr(grow, "_LARGEST_TASK_SHARE", 0.99)
    patterns = Patterns.of(
        noisy_rows, NOISY_FEATURES, sample_column="fold", samples=[0, 1, 2]
    ).leaving_out(0, 1, 2)
    columns = ["feature", "category", "threshold", "counts", "prediction"]
    expected = [
        (2 * fold + index, node_id, *map(node.get, columns))
        for fold in range(3)
        for index, criterion in enumerate(["entropy", "gini"])
        for node_id, node in direct.grow_tree(
            noisy[noisy.fold != fold], ["a", "b"], ["x"], criterion, max_depth
        ).items()
    ]
    assert_same_rows(
        grow_trees(patterns, [entropy, gini], max_depth).select(
            "model_id", "node_id", *columns
        ),
        expected,
    )


@pytest.mark.parametrize(
    "together", [True, False], ids=["whole-depths", "wide-depths-divided"]
)
def test_subtree_task_batches_split_search_by_depth(noisy, monkeypatch, together):
    search_calls = []
    monkeypatch.setattr(
        subtrees,
        "array_gains",
        lambda *args: search_calls.append(1) or array_gains(*args),
    )
    if not together:
        monkeypatch.setattr(subtrees, "_COUNTS_PER_SEARCH", 40)
    numeric_values = [[None if math.isnan(x) else x] for x in noisy.x]
    splits, codes = subtrees._encode_patterns(
        pa.table(
            {
                CATEGORICAL_COL: noisy[["a", "b"]].to_numpy().tolist(),
                NUMERIC_COL: numeric_values,
            }
        )
    )
    node_batches = list(
        subtrees._grow_descendants(
            "r", splits, codes, np.eye(2, dtype=int)[noisy.label], entropy, None
        )
    )
    tree = direct.grow_tree(noisy, ["a", "b"], ["x"])
    assert (len(search_calls) <= max(map(len, tree))) == together
    expected = [
        (node_id, node["counts"]) for node_id, node in tree.items() if node_id != "r"
    ]
    assert_same_rows(
        pa.concat_tables(node_batches).select(["node_id", "counts"]), expected
    )


def test_tree_is_unchanged_when_levels_exceed_broadcast_limit(
    tiny, tiny_tree, as_if_huge
):
    assert_same_rows(fit_tree(tiny, TINY_FEATURES), tiny_tree)


def test_expression_and_join_scoring_assign_same_leaves(
    table, noisy, noisy_rows, either_size
):
    tree = direct.grow_tree(noisy, ["a", "b"], ["x"], max_depth=3)
    columns = ["feature", "category", "threshold", "prediction"]
    schema = "model_id bigint, node_id string, feature string, category string, threshold double, prediction int"
    nodes_df = table(
        [(0, node_id, *map(node.get, columns)) for node_id, node in tree.items()],
        schema,
    )
    expected = zip(
        noisy.a,
        direct.route_to_leaves(noisy, tree),
        direct.tree_predictions(noisy, tree),
    )
    assert_same_rows(
        predict_with_trees(noisy_rows, nodes_df, NOISY_FEATURES).select(
            "a", "leaf_id", "prediction"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("inline_rows", "depth"), [(5000, 1100), (2, 14)], ids=["expression", "joins"]
)
def test_scoring_traverses_deep_tree_to_leaves(
    tiny, table, configure, inline_rows, depth
):
    configure({limits.INLINE_ROWS: inline_rows})
    splits_df = table(
        [(1, "r" + "0" * level, "size", "s", 1, 0) for level in range(depth)],
        SPLITS_SCHEMA,
    )
    predictions_df = predict_with_trees(
        tiny, node_tables.nodes_from_splits(splits_df), TINY_FEATURES
    )
    leaf_counts_df = predictions_df.groupBy("size", "leaf_id", "prediction").count()
    assert_same_rows(
        leaf_counts_df, [("s", "r" + "0" * depth, 1, 5), ("l", "r1", 0, 3)]
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {limits.BROADCAST_BYTES: 12_000, limits.GROUP_ROWS: 4}],
    ids=["whole-trees", "subtrees"],
)
def test_large_tree_scoring_avoids_per_level_joins(
    table, noisy, noisy_rows, configure, monkeypatch, settings
):
    configure({limits.INLINE_ROWS: 2} | settings)
    monkeypatch.setattr(
        "labelgrove.operators.tree.predict._route_by_joins",
        lambda *_: pytest.fail("joined by level"),
    )
    trees = {
        model_id: direct.grow_tree(noisy, ["a", "b"], ["x"], criterion)
        for model_id, criterion in ((1, "entropy"), (10, "gini"))
    }
    columns = ["feature", "category", "threshold", "prediction"]
    schema = "model_id bigint, node_id string, feature string, category string, threshold double, prediction int"
    node_rows = [
        (model_id, node_id, *map(node.get, columns))
        for model_id in trees
        for node_id, node in trees[model_id].items()
    ]
    expected = [
        (model_id, *row)
        for model_id, tree in trees.items()
        for row in zip(
            noisy.a,
            direct.route_to_leaves(noisy, tree),
            direct.tree_predictions(noisy, tree),
        )
    ]
    predictions_df = predict_with_trees(
        noisy_rows.union(noisy_rows), table(node_rows, schema), NOISY_FEATURES
    )
    assert_same_rows(
        predictions_df.select("model_id", "a", "leaf_id", "prediction"), 2 * expected
    )
    assert predict_with_trees(
        noisy_rows.limit(0), table(node_rows, schema), NOISY_FEATURES
    ).isEmpty()


def test_saved_tree_routes_synthetic_rows_to_every_leaf(table):
    # Saved mushroom classifier: node ID -> (feature, category, class if true, class if false).
    splits = {
        "r": ("odor", "n", 0, 1),
        "r0": ("spore-print-color", "r", 1, 0),
        "r01": ("stalk-surface-below-ring", "y", 1, 0),
        "r010": ("gill-size", "b", 0, 1),
        "r011": ("cap-surface", "g", 1, 0),
        "r0111": ("gill-size", "n", 0, 0),
        "r01110": ("bruises", "t", 1, 0),
        "r1": ("bruises", "f", 1, 0),
        "r11": ("stalk-root", "c", 0, 1),
        "r111": ("stalk-root", "r", 0, 1),
        "r1111": ("gill-spacing", "c", 1, 0),
    }
    feature_names = tuple(dict.fromkeys(split[0] for split in splits.values()))
    leaves = {
        node_id + branch: splits[node_id][2 + int(branch)]
        for node_id in splits
        for branch in "01"
        if node_id + branch not in splits
    }
    required_values = {
        leaf: dict(
            split[:2]
            for node_id, split in splits.items()
            if leaf.startswith(node_id + "0")
        )
        for leaf in leaves
    }
    input_rows = [
        (leaf, *[required_values[leaf].get(name, "unseen") for name in feature_names])
        for leaf in leaves
    ]
    df = table(
        input_rows,
        ", ".join(f"`{name}` string" for name in ("built_for", *feature_names)),
    )
    tree = node_tables.nodes_from_splits(
        table(
            [(1, node_id, *split) for node_id, split in splits.items()], SPLITS_SCHEMA
        )
    )
    predictions_df = predict_with_trees(df, tree, Features(feature_names)).select(
        "built_for", "leaf_id", "prediction"
    )
    assert_same_rows(
        predictions_df,
        [(leaf, leaf, prediction) for leaf, prediction in leaves.items()],
    )
    assert (len(leaves), required_values["r11111"], leaves["r11111"]) == (12, {}, 0)


def test_small_tree_scoring_avoids_shuffles_joins_and_python_udfs(spark, tiny_tree):
    df = spark.range(9).selectExpr("string(id) AS color", "string(-id) AS size")
    plan = physical_plan(predict_with_trees(df, tiny_tree, TINY_FEATURES))
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))


def test_pruning_by_depth_band_matches_recursive_pruning(table, noisy, noisy_rows):
    tree = direct.grow_tree(noisy[noisy.fold != 0], ["a", "b"])
    splits = {
        node_id: {"feature": node["feature"], "category": node["category"]}
        | {
            "class_if_true": tree[node_id + "0"]["prediction"],
            "class_if_false": tree[node_id + "1"]["prediction"],
        }
        for node_id, node in tree.items()
        if node["feature"]
    }
    splits_df = table(
        [(1, node_id, *split.values()) for node_id, split in splits.items()],
        SPLITS_SCHEMA,
    )
    nodes_df = node_tables.nodes_from_splits(splits_df)
    assert_same_rows(node_tables.splits_from_nodes(nodes_df), splits_df)

    pruned_df = prune_trees(
        nodes_df,
        predict_with_trees(with_label_counts(noisy_rows), nodes_df, NOISY_FEATURES),
        band_height=2,
    )
    expected = direct.pruned_leaves(noisy, splits)
    assert 2 < len(expected) <= len(splits)
    assert_same_rows(
        pruned_df.where("feature IS NULL").select(
            "node_id", "prediction", "n", "n_errors"
        ),
        expected,
    )


def test_empty_training_data_and_empty_model_raise_specific_errors(tiny, tiny_tree):
    with pytest.raises(NoTrainingRowsError):
        fit_tree(tiny.limit(0), TINY_FEATURES)
    with pytest.raises(NoModelError):
        predict_with_trees(tiny, tiny_tree.limit(0), TINY_FEATURES)
