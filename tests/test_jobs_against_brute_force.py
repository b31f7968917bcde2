"""Compare training and estimation jobs with brute-force references on sample and edge-case tables."""

import math

import numpy as np
import pandas as pd
import pytest

from labelgrove.jobs import (
    catalog_sql,
    logistic,
    profiling,
    retraining,
    streams,
    studies,
    trees,
    updates,
)
from labelgrove.jobs.catalog import NUMERIC_COLUMNS, CATEGORICAL_COLUMNS
from labelgrove.jobs.preparation_sql import STRATIFIED_KFOLD
from labelgrove.jobs.trees_sql import THRESHOLD_GAINS
from labelgrove.jobs.updates_sql import CONFIRMED_SIGHTINGS
from tests import brute_force as direct
from tests.helpers import as_tuples, assert_same_rows, run_sql, sql_frame

GRID = [(0.01, 51), (0.01, 101), (0.1, 51), (0.1, 101), (0.5, 51), (0.5, 101)]
CRITERIA = ["entropy", "gini"]

for_job = pytest.mark.job.with_args


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"], autouse=True)
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(tables):
    """Return the labelled specimens with their split, fold and region."""
    folds = f"(SELECT specimen_id, fold FROM ({STRATIFIED_KFOLD}))"
    return sql_frame(
        tables,
        f"FROM {catalog_sql.with_region_sql(catalog_sql.SPLIT)} JOIN {folds} USING (specimen_id)",
    )


@pytest.fixture(scope="module")
def all_measured(tables):
    sql = f"FROM {catalog_sql.ALL_SPECIMENS} JOIN {catalog_sql.MEASUREMENTS} USING (specimen_id)"
    joined = sql_frame(tables, sql)
    return joined.assign(label=(joined.poisonous == "p").astype(int))


@pytest.fixture(scope="module")
def measured(all_measured):
    return all_measured[all_measured.poisonous.notna()]


@pytest.fixture(scope="module")
def mixed_tree(measured):
    return direct.grow_tree(
        measured, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, "gini", max_depth=6
    )


@pytest.fixture(scope="module")
def full_tree(rows):
    return direct.grow_tree(rows, CATEGORICAL_COLUMNS)


@pytest.fixture(scope="module")
def full_model(rows):
    return direct.fit(rows, CATEGORICAL_COLUMNS)


class ReferenceStudy:
    def __init__(self, rows):
        self.train, self.validation, self.test = (
            rows[rows.split == name] for name in ("train", "validation", "test")
        )
        self.trees = [
            direct.grow_tree(self.train, CATEGORICAL_COLUMNS, criterion=criterion)
            for criterion in CRITERIA
        ]
        self.models = [
            direct.fit(self.train, CATEGORICAL_COLUMNS, rate=rate, passes=epochs)
            for rate, epochs in GRID
        ]
        self.tree_scores = [
            evaluate_tree(self.validation, tree)["accuracy"] for tree in self.trees
        ]
        self.model_scores = [
            evaluate_logistic_model(self.validation, model)["accuracy"]
            for model in self.models
        ]
        self.tree_index, self.model_index = int(np.argmax(self.tree_scores)), int(
            np.argmax(self.model_scores)
        )
        self.tree, self.model = (
            self.trees[self.tree_index],
            self.models[self.model_index],
        )
        self.tested = {
            "tree": evaluate_tree(self.test, self.tree),
            "logistic": evaluate_logistic_model(self.test, self.model),
        }


@pytest.fixture(scope="module")
def study(rows):
    return ReferenceStudy(rows)


def evaluate_tree(rows, tree, max_depth=None):
    return direct.metrics(rows.label, direct.tree_predictions(rows, tree, max_depth))


def evaluate_logistic_model(rows, model):
    return direct.metrics(rows.label, direct.probabilities(rows, model) > 0.5)


def verdict(logistic_f1, tree_f1):
    return (
        "tie"
        if abs(tree_f1 - logistic_f1) < 1e-4
        else "tree" if tree_f1 > logistic_f1 else "logistic"
    )


def node_rows(tree, *split_fields):
    return [
        (
            node_id,
            len(node_id) - 1,
            *map(node.get, split_fields),
            sum(node["counts"]),
            node["counts"][1],
            node["prediction"],
        )
        for node_id, node in tree.items()
    ]


def ranked_weights(model, key, top_n=None):
    named_weights = [
        ("_".join(term), weight)
        for term, weight in model.items()
        if term[0] != "intercept"
    ]
    named_weights.sort(key=lambda item: (key(round(item[1], 12)), item[0]))
    return [
        (rank, name, weight)
        for rank, (name, weight) in enumerate(named_weights[:top_n], start=1)
    ]


def weights_of(table):
    return {
        (row["feature"], row["category"]): row["weight"] for row in table.to_pylist()
    }


@for_job(trees.tree_fit)
def test_tree_fit(run, full_tree):
    assert_same_rows(run.result, node_rows(full_tree, "feature", "category"))


@for_job(trees.tree_fit_custom_score)
def test_tree_fit_custom_score(run, rows):
    expected = node_rows(
        direct.grow_tree(rows, CATEGORICAL_COLUMNS, criterion="root"),
        "feature",
        "category",
    )
    assert_same_rows(run.result, expected)


@for_job(trees.tree_fit_first_label)
def test_tree_fit_first_label(run, rows, full_tree):
    first_labels = (
        rows.sort_values("specimen_id")
        .groupby(direct.route_to_leaves(rows, full_tree))
        .label.first()
    )
    tree = {
        node_id: node | {"prediction": first_labels.get(node_id, node["prediction"])}
        for node_id, node in full_tree.items()
    }
    assert_same_rows(run.result, node_rows(tree, "feature", "category"))


@for_job(trees.tree_fit_mixed)
def test_tree_fit_mixed(run, mixed_tree):
    assert_same_rows(
        run.result, node_rows(mixed_tree, "feature", "category", "threshold")
    )


@for_job(trees.tree_predict_mixed)
def test_tree_predict_mixed(run, all_measured, mixed_tree):
    leaves = direct.route_to_leaves(all_measured, mixed_tree)
    expected = zip(
        all_measured.specimen_id,
        leaves,
        direct.tree_predictions(all_measured, mixed_tree),
    )
    assert_same_rows(run.result, expected)


@for_job(trees.tree_fit_multiclass)
def test_tree_fit_multiclass(run, tables):
    rows = sql_frame(
        tables,
        f"SELECT {catalog_sql.IMPUTED_COLUMNS_SQL} FROM specimens WHERE specimens.habitat IS NOT NULL",
    )
    expected = [
        (node_id, len(node_id) - 1, node["feature"], node["category"])
        + (
            sum(node["counts"]),
            np.count_nonzero(node["counts"]),
            node["prediction"],
            max(node["counts"]),
        )
        for node_id, node in direct.grow_tree(
            rows, CATEGORICAL_COLUMNS[:-1], max_depth=6, label="habitat"
        ).items()
    ]
    assert_same_rows(run.result, expected)


@for_job(trees.approx_tree_fit)
def test_approx_tree_fit_has_exact_counts_and_accuracy_within_tolerance(
    run, measured, mixed_tree
):
    tree = {node["node_id"]: node for node in run.result.to_pylist()}
    leaves = direct.route_to_leaves(measured, tree)
    for node_id, node in tree.items():
        labels = measured.label[leaves.str.startswith(node_id)]
        assert (node["n"], node["n_positive"], node["prediction"]) == (
            len(labels),
            labels.sum(),
            labels.mean() > 0.5,
        )
        assert node["n"] > 0 and node["depth"] <= 6
    assert (
        evaluate_tree(measured, tree)["accuracy"]
        >= evaluate_tree(measured, mixed_tree)["accuracy"] - 0.02
    )


@for_job(trees.approx_best_threshold)
def test_approx_best_threshold_reports_exact_gain_and_is_near_optimal(
    run, tables, measured
):
    exact = (
        sql_frame(tables, THRESHOLD_GAINS)
        .set_index(["measure", "threshold"])
        .sort_index()
    )
    actual = list(run.result.to_pandas().itertuples())
    assert sorted(row.measure for row in actual) == sorted(NUMERIC_COLUMNS)
    for row in actual:
        exact_split = exact.loc[row.measure, row.threshold]
        assert (row.n, row.n_true, row.gain) == (
            len(measured),
            exact_split.n_true,
            pytest.approx(exact_split.gain),
        )
        assert row.gain >= exact.gain[row.measure].max() - 0.005


@for_job(trees.tree_prune)
def test_tree_prune(run, spark, tables, rows):
    expected = [
        (model_id, *leaf)
        for model_id, split_nodes in sql_frame(tables, "FROM saved_trees").groupby(
            "model_id"
        )
        for leaf in direct.pruned_leaves(
            rows[[*CATEGORICAL_COLUMNS, "label"]],
            split_nodes.set_index("node_id").to_dict("index"),
        )
    ]
    assert_same_rows(run.result, expected)

    retained_keys = {
        (model_id, leaf_id[:end])
        for model_id, leaf_id, *_ in expected
        for end in range(1, len(leaf_id))
    }
    saved_nodes = as_tuples(spark.read.parquet(f"{tables}/saved_trees.parquet"))
    pruned_df = spark.read.parquet(str(run.output_dir / "pruned_trees"))
    assert_same_rows(
        pruned_df, [node for node in saved_nodes if node[:2] in retained_keys]
    )


@for_job(logistic.logistic_fit)
def test_logistic_fit(run, full_model):
    assert weights_of(run.result) == pytest.approx(full_model, abs=1e-12)


@for_job(logistic.logistic_weights)
def test_logistic_weights(run, full_model):
    assert_same_rows(run.result, ranked_weights(full_model, lambda weight: weight))


@for_job(logistic.top_absolute_weights)
def test_top_absolute_weights(run, full_model):
    assert_same_rows(
        run.result, ranked_weights(full_model, lambda weight: -abs(weight), 15)
    )


@for_job(logistic.top_signed_weights)
def test_top_signed_weights(run, full_model):
    expected = [
        ("highest", *row)
        for row in ranked_weights(full_model, lambda weight: -weight, 5)
    ]
    expected += [
        ("lowest", *row) for row in ranked_weights(full_model, lambda weight: weight, 5)
    ]
    assert_same_rows(run.result, expected)


@for_job(logistic.logistic_fit_dense)
def test_logistic_fit_dense(run, spark, tables):
    valid_filter = "label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
    elements = ", ".join(
        f'CAST(embedding[{index + 1}] AS DOUBLE) AS "{index}"' for index in range(64)
    )
    rows = sql_frame(
        tables,
        f"SELECT CAST(label AS VARCHAR) AS label, {elements} FROM embeddings WHERE {valid_filter}",
    )
    model = direct.fit(
        rows.assign(label=rows.label == rows.label.max()),
        (),
        [str(index) for index in range(64)],
    )
    assert_same_rows(run.result, enumerate(model.values(), start=-1), 1e-12)
    quarantined_count = spark.read.parquet(str(run.output_dir / "quarantine")).count()
    assert quarantined_count == len(run_sql(tables, "FROM embeddings")) - len(rows)


@for_job(logistic.logistic_fit_per_site)
def test_logistic_fit_per_site(run, rows):
    expected = [
        (int(site_id), *term, weight)
        for site_id, site_rows in rows.groupby("site_id")
        for term, weight in direct.fit(site_rows, CATEGORICAL_COLUMNS).items()
    ]
    assert_same_rows(run.result, expected, tolerance=5.01e-10)


def assert_nearly_optimal(result, rows, terms, tolerance, penalty=0.0):
    support = np.count_nonzero(
        direct.design_matrix(rows.assign(**dict.fromkeys(NUMERIC_COLUMNS, 1)), terms),
        axis=0,
    )
    assert_same_rows(
        result.drop_columns("weight"), [(*term, n) for term, n in zip(terms, support)]
    )
    weights = weights_of(result)
    assert all(map(math.isfinite, weights.values()))
    assert (
        direct.objective(rows, weights, penalty)
        <= direct.minimum_objective(rows, terms, penalty) + tolerance
    )


@for_job(logistic.logistic_fit_converged)
def test_logistic_fit_converged(run, rows):
    assert_nearly_optimal(
        run.result, rows, direct.model_terms(rows, CATEGORICAL_COLUMNS), 5e-4
    )


@for_job(logistic.logistic_fit_penalised)
def test_logistic_fit_penalised(run, rows):
    terms = direct.model_terms(rows, CATEGORICAL_COLUMNS)
    assert_nearly_optimal(run.result, rows, terms, 2e-4, penalty=0.0005)


@for_job(logistic.logistic_fit_mixed)
def test_logistic_fit_mixed(run, spark, measured):
    valid_rows = measured[np.isfinite(measured[list(NUMERIC_COLUMNS)]).all(axis=1)]
    assert_nearly_optimal(
        run.result,
        valid_rows,
        direct.model_terms(valid_rows, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS),
        1e-3,
    )
    assert spark.read.parquet(str(run.output_dir / "quarantine")).count() == len(
        measured
    ) - len(valid_rows)


@for_job(logistic.logistic_fit_stochastic)
def test_sgd_approaches_minimum_loss(run, rows, full_model):
    weights = weights_of(run.result)
    min_loss = direct.minimum_objective(rows, list(full_model))
    assert weights.keys() == full_model.keys()
    assert (
        direct.objective(rows, weights) - min_loss
        < (direct.objective(rows, full_model) - min_loss) / 3
    )


@for_job(streams.stream_logistic_update)
def test_streaming_training_has_lower_loss_than_batch_gradient_descent(
    run, rows, full_model
):
    weights = weights_of(run.result)
    assert weights.keys() == full_model.keys()
    assert direct.objective(rows, weights) < direct.objective(rows, full_model)


@for_job(updates.refit_with_lab_results)
def test_refit_with_lab_results(run, spark, tables):
    saved_weights = (
        sql_frame(tables, catalog_sql.CURRENT_WEIGHTS)
        .set_index(["feature", "category"])
        .weight.to_dict()
    )
    refitted_weights = direct.gradient_descent(
        sql_frame(tables, CONFIRMED_SIGHTINGS), saved_weights, passes=51
    )
    expected = [
        (*term, saved_weights[term], weight)
        for term, weight in refitted_weights.items()
    ]
    assert_same_rows(run.result, expected, 1e-12)
    written_ids = (
        spark.read.parquet(str(run.output_dir / "logistic_model"))
        .select("model_id")
        .distinct()
    )
    assert_same_rows(
        written_ids, run_sql(tables, "SELECT max(model_id) + 1 FROM saved_weights")
    )


@for_job(retraining.retrain_and_promote)
def test_retrain_and_promote(run, spark, tables, rows):
    confirmed = sql_frame(tables, CONFIRMED_SIGHTINGS)
    study = ReferenceStudy(
        pd.concat([rows, direct.split(confirmed, "sighting_id")], ignore_index=True)
    )
    split_nodes = sql_frame(
        tables, "FROM saved_trees QUALIFY model_id = max(model_id) OVER ()"
    )
    weights = sql_frame(tables, catalog_sql.CURRENT_WEIGHTS)
    branches = {"0": split_nodes.class_if_true, "1": split_nodes.class_if_false}
    saved_tree = {
        node_id + branch: {"feature": None, "prediction": prediction}
        for branch in branches
        for node_id, prediction in zip(split_nodes.node_id, branches[branch])
    } | split_nodes.assign(threshold=None).set_index("node_id").to_dict("index")
    saved_model = weights.set_index(["feature", "category"]).weight.to_dict()
    expected = []
    for model_type, index, saved_rows, old_metrics in (
        ("tree", study.tree_index, split_nodes, evaluate_tree(study.test, saved_tree)),
        (
            "logistic",
            study.model_index,
            weights,
            evaluate_logistic_model(study.test, saved_model),
        ),
    ):
        new_metrics = study.tested[model_type]
        model_id = saved_rows.model_id[0]
        promoted = new_metrics["f1"] - old_metrics["f1"] >= 1e-4
        sizes = len(study.train), len(study.test)
        expected.append(
            (
                model_type,
                index + 1,
                *sizes,
                model_id,
                old_metrics["f1"],
                old_metrics["fn"],
                new_metrics["f1"],
                new_metrics["fn"],
                promoted,
            )
        )
        published = [
            path.parent.name
            for path in run.output_dir.glob(f"published_{model_type}/*/_SUCCESS")
        ]
        assert published == ([f"version={model_id + 1}"] if promoted else [])
    assert_same_rows(run.result, expected)


@for_job(studies.stochastic_study)
def test_stochastic_study(run, study):
    actual = run.result.to_pandas().set_index(["feature", "category"])
    models = [
        actual.weight[actual.grid_position == index + 1].to_dict()
        for index in range(len(GRID))
    ]
    scores = [
        evaluate_logistic_model(study.validation, model)["accuracy"] for model in models
    ]
    f1 = (
        evaluate_logistic_model(study.test, models[np.argmax(scores)])["f1"],
        study.tested["tree"]["f1"],
    )
    expected = [
        (
            index + 1,
            *term,
            *GRID[index],
            model[term],
            scores[index],
            index == np.argmax(scores),
            *f1,
            verdict(*f1),
        )
        for index, model in enumerate(models)
        for term in study.model
    ]
    assert_same_rows(run.result, expected)
    sgd_metrics = evaluate_logistic_model(
        study.validation,
        direct.stochastic_gradient_descent(study.train, list(study.model)),
    )
    assert max(scores) >= sgd_metrics["accuracy"] - 0.02 - 2 / len(study.validation)


@for_job(studies.study_any_table)
def test_study_any_table(run, spark, all_measured, measured):
    table = pd.concat(
        [
            direct.split(measured, "specimen_id"),
            all_measured[all_measured.poisonous.isna()],
        ]
    )
    is_finite = np.isfinite(table[list(NUMERIC_COLUMNS)].astype(float)).all(axis=1)
    is_train, is_validation, is_test = (
        table.split == name for name in ("train", "validation", "test")
    )
    candidate_trees = [
        direct.grow_tree(
            table[is_train], CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, criterion
        )
        for criterion in CRITERIA
    ]
    best_index = np.argmax(
        [
            evaluate_tree(table[is_validation], tree)["accuracy"]
            for tree in candidate_trees
        ]
    )
    model = weights_of(
        spark.read.parquet(str(run.output_dir / "logistic_model")).toArrow()
    )
    train_rows = table[is_train & is_finite]
    test_rows = table[is_test & is_finite]
    min_loss = direct.minimum_objective(
        train_rows, direct.model_terms(train_rows, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)
    )
    assert direct.objective(train_rows, model) <= min_loss + 1e-3

    expected_verdict = verdict(
        evaluate_logistic_model(test_rows, model)["f1"],
        evaluate_tree(test_rows, candidate_trees[best_index])["f1"],
    )
    probability = pd.Series(
        direct.probabilities(table[is_finite], model), table.index[is_finite]
    )
    expected = table[["specimen_id"]].assign(
        label=table.label.astype(object)[table.split.notna()],
        split=table.split,
        usable=is_finite,
        criterion=CRITERIA[best_index],
        leaf_id=direct.route_to_leaves(table, candidate_trees[best_index]),
        tree_prediction=direct.tree_predictions(table, candidate_trees[best_index]),
        probability=probability,
        logistic_prediction=(probability > 0.5).astype(int).astype(object),
        verdict=expected_verdict,
    )
    assert_same_rows(
        run.result,
        expected.astype(object).where(expected.notna(), None).itertuples(index=False),
    )

    counts = {
        row[0]: row[1:]
        for row in spark.read.parquet(str(run.output_dir / "row_counts")).collect()
    }
    assert counts["split"] == (len(measured), len(table) - len(measured)) and counts[
        "tree_train"
    ] == (is_train.sum(), 0)
    assert counts["test"] == ((is_test & is_finite).sum(), (is_test & ~is_finite).sum())
    assert (
        spark.read.parquet(str(run.output_dir / "quarantine")).count()
        == (table.split.notna() & ~is_finite).sum()
    )


@for_job(studies.tune_tree)
def test_tune_tree(run, study):
    expected = [
        (
            index + 1,
            CRITERIA[index],
            (len(tree) + 1) // 2,
            max(map(len, tree)) - 1,
            accuracy,
            index == study.tree_index,
        )
        for index, (tree, accuracy) in enumerate(zip(study.trees, study.tree_scores))
    ]
    assert_same_rows(run.result, expected)


@for_job(studies.tune_logistic)
def test_tune_logistic(run, study):
    scores = enumerate(study.model_scores)
    expected = [
        (index + 1, *GRID[index], accuracy, index == study.model_index)
        for index, accuracy in scores
    ]
    assert_same_rows(run.result, expected)


@for_job(studies.compare_models)
def test_compare_models(run, study):
    metric_names = ["tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"]
    assert_same_rows(
        run.result,
        [
            (model_type, *map(metrics.get, metric_names))
            for model_type, metrics in study.tested.items()
        ],
    )


@for_job(studies.weight_report)
def test_weight_report(run, study):
    rankings = {
        "ascending": ranked_weights(study.model, lambda weight: weight),
        "lowest": ranked_weights(study.model, lambda weight: weight, 5),
        "highest": ranked_weights(study.model, lambda weight: -weight, 5),
        "magnitude": ranked_weights(study.model, lambda weight: -abs(weight), 15),
    }
    assert_same_rows(
        run.result, [(name, *row) for name in rankings for row in rankings[name]]
    )


@for_job(studies.export_tree_listing)
def test_export_tree_listing(run, study):
    lines = []
    for node_id, node in sorted(study.tree.items()):
        if node_id != "r":
            lines.append((node_id[:-1], " Si:" if node_id.endswith("0") else " No:"))
        leaf_text = "--> Venenoso" if node["prediction"] else "--> Comestible"
        lines.append(
            (
                node_id,
                (
                    f"{node['feature']} == '{node['category']}' ?"
                    if node["feature"]
                    else leaf_text
                ),
            )
        )
    expected_lines = ["   " * (len(node_id) - 1) + text for node_id, text in lines]
    criterion = CRITERIA[study.tree_index]

    assert_same_rows(
        run.result,
        [
            (index + 1, criterion, lines[index][0], text)
            for index, text in enumerate(expected_lines)
        ],
    )
    part_files = sorted((run.output_dir / "tree_listing_text").glob("part-*"))
    header, *written_lines = "".join(
        path.read_text("utf-8") for path in part_files
    ).splitlines()
    assert criterion in header and written_lines == expected_lines


@for_job(studies.classification_study)
def test_classification_study(run, study):
    summary_values = (
        verdict(study.tested["logistic"]["f1"], study.tested["tree"]["f1"]),
        study.tree["r"]["feature"],
        ", ".join(
            name
            for _, name, _ in ranked_weights(study.model, lambda weight: -weight, 3)
        ),
    )
    expected = [
        (
            model_type,
            index + 1,
            len(study.test),
            study.tested[model_type]["accuracy"],
            study.tested[model_type]["f1"],
            *summary_values,
        )
        for model_type, index in (
            ("tree", study.tree_index),
            ("logistic", study.model_index),
        )
    ]
    assert_same_rows(run.result, expected)
    assert {path.parent.name for path in run.output_dir.glob("*/_SUCCESS")} == {
        *(
            "shape",
            "class_distribution",
            "category_frequencies",
            "feature_profile",
            "split_sizes",
            "unlabelled",
        ),
        *("tree_scores", "tree_model", "tree_listing", "tree_listing_text"),
        *("logistic_scores", "logistic_model", "ranked_weights"),
        *(
            "test_metrics",
            "metric_comparison",
            "confusion_matrices",
            "row_counts",
            "summary",
        ),
    }


@for_job(studies.classify_new_sightings)
def test_classify_new_sightings_with_trained_and_reloaded_models(
    run, spark, tables, study
):
    sightings = sql_frame(tables, catalog_sql.SIGHTINGS)
    probabilities = direct.probabilities(sightings, study.model)
    leaves = direct.route_to_leaves(sightings, study.tree)
    predictions = direct.tree_predictions(sightings, study.tree)
    expected = list(
        zip(
            sightings.sighting_id,
            leaves,
            predictions,
            probabilities,
            (probabilities > 0.5).astype(int),
        )
    )
    assert_same_rows(run.result, expected)
    assert_same_rows(
        studies.classify_new_sightings(spark, tables, models_dir=str(run.output_dir)),
        expected,
    )


@for_job(studies.tree_depth_curve)
def test_tree_depth_curve(run, study):
    tree = study.trees[0]
    depths = range(max(map(len, tree)))
    validation_scores = [
        evaluate_tree(study.validation, tree, depth)["accuracy"] for depth in depths
    ]
    leaves = [node_id for node_id, node in tree.items() if node["feature"] is None]
    expected = [
        (
            depth,
            len({leaf[: depth + 1] for leaf in leaves}),
            evaluate_tree(study.train, tree, depth)["accuracy"],
        )
        + (validation_scores[depth], depth == np.argmax(validation_scores))
        for depth in depths
    ]
    assert_same_rows(run.result, expected)


def cross_validation_scores(rows, candidates, evaluate_fold):
    """Yield (candidate index, fold, five result column values) for each candidate and fold."""
    results = [
        [
            evaluate_fold(rows[rows.fold != fold], rows[rows.fold == fold], c)
            for fold in range(5)
        ]
        for c in candidates
    ]
    pooled_accuracy = [
        sum(metrics["tp"] + metrics["tn"] for metrics in fold_metrics) / len(rows)
        for fold_metrics in results
    ]
    for index, fold_metrics in enumerate(results):
        for fold, metrics in enumerate(fold_metrics):
            selected = index == np.argmax(pooled_accuracy)
            yield index, fold, (
                metrics["n"],
                metrics["accuracy"],
                metrics["recall"],
                pooled_accuracy[index],
                selected,
            )


@for_job(studies.cross_validate_tree)
def test_cross_validate_tree(run, rows):
    def evaluate_fold(train, held_out, criterion):
        return evaluate_tree(
            held_out, direct.grow_tree(train, CATEGORICAL_COLUMNS, criterion=criterion)
        )

    expected = [
        (CRITERIA[index], fold, *scores)
        for index, fold, scores in cross_validation_scores(
            rows, CRITERIA, evaluate_fold
        )
    ]
    assert_same_rows(run.result, expected)


@for_job(studies.cross_validate_logistic)
def test_cross_validate_logistic(run, rows):
    def evaluate_fold(train, held_out, hyperparams):
        return evaluate_logistic_model(
            held_out, direct.fit(train, CATEGORICAL_COLUMNS, (), *hyperparams)
        )

    expected = [
        (index + 1, fold, *GRID[index], *scores)
        for index, fold, scores in cross_validation_scores(rows, GRID, evaluate_fold)
    ]
    assert_same_rows(run.result, expected)


@for_job(studies.region_holdout_validation)
def test_region_holdout_validation(run, rows):
    expected = []
    for region, held_out in rows.groupby("region_name"):
        train = rows[rows.region_name != region]
        tree_metrics = evaluate_tree(
            held_out, direct.grow_tree(train, CATEGORICAL_COLUMNS)
        )
        logistic_metrics = evaluate_logistic_model(
            held_out, direct.fit(train, CATEGORICAL_COLUMNS)
        )
        for model_type, metrics in (
            ("tree", tree_metrics),
            ("logistic", logistic_metrics),
        ):
            expected.append(
                (
                    region,
                    model_type,
                    metrics["n"],
                    metrics["accuracy"],
                    metrics["recall"],
                    metrics["f1"],
                )
            )
    assert_same_rows(run.result, expected)


@for_job(studies.feature_importance)
def test_feature_importance(run, rows, full_tree, full_model):
    split_nodes = {
        name: [node for node in full_tree.values() if node["feature"] == name]
        for name in CATEGORICAL_COLUMNS
    }
    gains = {
        name: sum(node["gain"] * sum(node["counts"]) for node in split_nodes[name])
        / len(rows)
        for name in CATEGORICAL_COLUMNS
    }
    max_abs_weights = {
        name: max(abs(weight) for term, weight in full_model.items() if term[0] == name)
        for name in CATEGORICAL_COLUMNS
    }
    by_gain, by_weight = (
        sorted(CATEGORICAL_COLUMNS, key=lambda name: -round(values[name], 9))
        for values in (gains, max_abs_weights)
    )
    expected = [
        (
            name,
            len(split_nodes[name]),
            gains[name],
            by_gain.index(name) + 1,
            max_abs_weights[name],
            by_weight.index(name) + 1,
        )
        for name in CATEGORICAL_COLUMNS
    ]
    assert_same_rows(run.result, expected)


@for_job(profiling.approx_distinct_patterns)
def test_approx_distinct_patterns_is_within_five_percent(run, tables):
    counts_sql = f"count(*), count(DISTINCT ({catalog_sql.CATEGORICAL_COLUMNS_SQL}))"
    exact = as_tuples(
        run_sql(
            tables,
            f"SELECT site_id, {counts_sql} FROM {catalog_sql.ALL_SPECIMENS} GROUP BY site_id",
        )
    )
    actual = {site_id: counts for site_id, *counts in as_tuples(run.result)}
    assert len(actual) == len(exact)
    for site_id, n, n_distinct in exact:
        row_count, estimate = actual[site_id]
        assert row_count == n and 1 <= estimate <= n
        assert abs(estimate - n_distinct) <= max(2, 0.05 * n_distinct)


@for_job(profiling.approx_measurement_quartiles)
def test_approx_quartiles_have_rank_error_within_half_a_percent(run, measured):
    actual = as_tuples(run.result)
    assert len({row[:3] for row in actual}) == len(NUMERIC_COLUMNS) * 2 * 3
    for measure, label, pct, n, estimate in actual:
        values = measured[measure][
            (measured.label == label) & np.isfinite(measured[measure])
        ]
        assert n == len(values) and (values == estimate).any()
        assert (
            100 * (values < estimate).mean() <= pct + 0.5
            and 100 * (values <= estimate).mean() >= pct - 0.5
        )
