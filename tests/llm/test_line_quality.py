from itertools import pairwise, product

import numpy as np
import pytest

from labelgrove.llm.crf import LinearChainCRF
from labelgrove.llm.line_quality import fit_quality
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOC_ROWS,
    make_article,
    make_paragraph,
    make_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
LENGTHS = np.array([3, 0, 1, 5, 2])


def make_low_quality_line(seed):
    """Generate a synthetic low-quality line."""
    words = make_words(seed, 25)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 25)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def chains():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    return (
        model,
        rng.normal(size=(LENGTHS.sum(), 3)),
        rng.integers(2, size=LENGTHS.sum()),
    )


@pytest.fixture(scope="module")
def docs(docs_of):
    return docs_of(
        (
            make_article(doc_id, 1 + doc_id % 7)
            if doc_id % 4
            else "\n".join(
                make_low_quality_line(doc_id + 3 * i) for i in range(1 + doc_id % 5)
            )
        )
        for doc_id in range(400)
    )


@pytest.fixture(scope="module")
def labels(table):
    return table(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(250)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels, with_clashes):
    return fit_quality(with_clashes(docs), with_clashes(labels))


def test_marginals_and_likelihood_match_brute_force(chains):
    model, features, labels = chains
    marginals, loss = [], 0
    for emissions, chain_labels in zip(
        *(
            np.split(values, LENGTHS.cumsum())
            for values in (features @ model.weights, labels)
        )
    ):
        paths = list(product((0, 1), repeat=len(chain_labels)))
        potentials = np.exp(
            [
                emissions @ path
                + sum(model.transitions[step] for step in pairwise(path))
                for path in paths
            ]
        )
        marginals.extend(potentials @ np.array(paths) / potentials.sum())
        loss -= np.log(potentials[paths.index(tuple(chain_labels))] / potentials.sum())
    assert model.marginals(features, LENGTHS) == pytest.approx(marginals)
    assert model.loss_and_gradient(features, labels, LENGTHS)[0] == pytest.approx(loss)


def test_gradient_matches_finite_differences_and_fit_converges(chains):
    model, *data = chains

    def compute_loss(delta):
        perturbed = LinearChainCRF(
            model.weights + delta[:3], model.transitions + delta[3:].reshape(2, 2)
        )
        return perturbed.loss_and_gradient(*data, LENGTHS)[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(7)
    ]
    assert model.loss_and_gradient(*data, LENGTHS)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )
    fitted = LinearChainCRF.fit(*data, LENGTHS, penalty=0.1)
    expected_gradient = (
        -0.1 * LENGTHS.sum() * np.append(fitted.weights, fitted.transitions)
    )
    assert fitted.loss_and_gradient(*data, LENGTHS)[1] == pytest.approx(
        expected_gradient, abs=5e-3
    )


def test_accuracy_on_held_out_documents(model, docs):
    scores = (
        model.score(docs).filter("doc_id >= 250").select("doc_id", "score").collect()
    )
    assert (
        np.mean([(score >= 0.5) == (doc_id % 4 > 0) for doc_id, score in scores])
        >= 0.98
    )


def test_lines_are_scored_individually_and_weighted_by_length(model, docs_of):
    lines = [
        make_paragraph(1, 90),
        make_paragraph(2),
        make_paragraph(3),
        make_low_quality_line(0),
        make_low_quality_line(1),
        make_low_quality_line(2),
        make_paragraph(4),
        make_paragraph(5),
    ]
    row = model.score(docs_of(["\n\n".join(lines)])).first()
    assert [score >= 0.5 for score in row.line_scores] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
        True,
    ]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_model_is_independent_of_partitioning(model, docs, labels):
    assert (
        fit_quality(docs.repartition(7), labels).chain.weights.tolist()
        == model.chain.weights.tolist()
    )


def test_scores_edge_case_rows_and_preserves_input_columns(model, odd_docs):
    scored_df = model.score(odd_docs)
    assert "Exchange" not in physical_plan(scored_df)
    assert_same_rows(
        scored_df.drop("score", "line_scores"),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_DOC_ROWS],
    )
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert [rows_by_id[doc_id].score for doc_id in (0, 1, 2)] == [0, 0, 0]
    assert len(rows_by_id[6].line_scores) == 5000 and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )
    assert model.score(odd_docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.5), ([(doc_id, 1) for doc_id in range(102)], 1)]
)
def test_fit_handles_empty_or_single_class_labels(odd_docs, table, given, score):
    scored_df = fit_quality(odd_docs, table(given, LABELS_SCHEMA)).score(odd_docs)
    assert scored_df.filter("doc_id = 100").first().score == pytest.approx(
        score, abs=0.1
    )
