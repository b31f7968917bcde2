"""Tests for the toxicity classifier. All toxic texts are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from labelgrove.llm.lexicons import FOLDS, LearnedLexicon, normalize_words
from labelgrove.llm.toxicity import fit_toxicity, extract_text_features
from labelgrove.llm.training import sample_labelled_texts
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_DOC_ROWS, make_words

LABELS_SCHEMA = "doc_id bigint, toxic int"
# The first group has English insults, some obfuscated; the second has words absent from the built-in lexicons.
TOXIC_WORDS = (
    ["idiot", "1d10t", "MORON!", "s.t.u.p.i.d", "looooser"],
    [f"zorbl{suffix}" for suffix in "a ek im ot ux yn".split()],
)


def made_up_text(key):
    rng = random.Random(key)
    words = make_words(key, 40 + key % 150)
    for _ in range(2 + len(words) // 60 if key % 5 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS[key % 2]))
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(docs_of):
    return docs_of(map(made_up_text, range(700)))


@pytest.fixture(scope="module")
def labels(table):
    return table(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels, with_clashes):
    return fit_toxicity(with_clashes(docs), with_clashes(labels), n_trees=5)


def test_classifies_held_out_texts_with_known_obfuscated_and_learned_terms(model, docs):
    scores = dict(
        model.score(docs).filter("doc_id >= 500").select("doc_id", "score").collect()
    )
    assert (
        np.mean(
            [(score >= 0.3) == (doc_id % 5 == 0) for doc_id, score in scores.items()]
        )
        >= 0.98
    )
    assert np.mean(list(scores.values())) == pytest.approx(0.2, abs=0.03)


def test_model_is_independent_of_ids_and_partitioning(model, docs, labels):
    rekeyed_dfs = [
        df.withColumn("doc_id", -col("doc_id")).repartition(7) for df in (docs, labels)
    ]
    assert_same_rows(
        fit_toxicity(*rekeyed_dfs, n_trees=5).score(docs), model.score(docs)
    )


def test_scores_edge_case_rows_and_preserves_input_columns(model, odd_docs):
    scored_df = model.score(odd_docs)
    assert "Exchange" not in physical_plan(scored_df)
    assert scored_df.columns == [*odd_docs.columns, "score"]
    assert [0 <= row.score < 0.3 for row in scored_df.collect()] == [True] * len(
        EDGE_CASE_DOC_ROWS
    )
    assert_same_rows(
        model.drop_toxic(odd_docs),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_DOC_ROWS],
    )
    assert model.score(odd_docs.limit(0)).isEmpty()


def test_detects_toxicity_at_end_of_long_text(model, docs_of):
    long_text = " ".join(make_words(1, 30_000))
    clean_df = model.drop_toxic(
        docs_of(
            [
                long_text,
                long_text + " ".join(["", *TOXIC_WORDS[0], *TOXIC_WORDS[1]] * 100),
            ]
        )
    )
    assert [row.doc_id for row in clean_df.collect()] == [0]


@pytest.mark.parametrize(
    ("given", "score"),
    [([], 0.0), ([(3, 0), (4, None), (None, 1)], 0.0), ([(3, 1)], 1.0)],
)
def test_falls_back_to_base_rate_when_a_class_is_missing(odd_docs, table, given, score):
    scored_df = fit_toxicity(odd_docs, table(given, LABELS_SCHEMA)).score(odd_docs)
    assert {row.score for row in scored_df.collect()} == {score}


def test_fit_handles_edge_case_rows(odd_docs, table):
    scored_df = fit_toxicity(
        odd_docs,
        table([(doc_id, doc_id % 2) for doc_id in range(102)], LABELS_SCHEMA),
        n_trees=2,
    ).score(odd_docs)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_DOC_ROWS)


def test_training_sample_is_bounded_and_deduplicated(docs_of, table):
    docs = docs_of(["copy"] * 50 + list("abcde"))
    labels = table(
        [(doc_id, int(doc_id == 7)) for doc_id in range(54)] + [(54, 2)], LABELS_SCHEMA
    )
    sample_df = sample_labelled_texts(docs, labels, "toxic", 10, "doc_id", "text")
    assert_same_rows(
        sample_df.select("text", "label"),
        [("copy", 1), ("a", 0), ("b", 0), ("c", 0), ("d", 0)],
    )
    assert (
        sample_labelled_texts(docs, labels, "toxic", 3, "doc_id", "text").count() == 3
    )


def test_normalization_removes_obfuscation_and_preserves_numbers_and_plain_words():
    normalized, is_obfuscated = normalize_words(
        pa.array(["1D10T!", "s.t.u.p.i.d", "looooser", "(Good),", "2015", "..."])
    )
    assert normalized.to_pylist() == ["idiot", "stupid", "loser", "good", "2015", ""]
    assert is_obfuscated.to_pylist() == [True, True, True, False, False, False]


def test_features_match_hand_computed_values():
    lexicon = LearnedLexicon(
        ["zorb "], np.array([[0.0] * FOLDS + [0.6], [0.0] * (FOLDS + 1)])
    )
    texts = pa.array(
        ["YOU are an 1diot!!", "zorbla a b c d you", "idiot", "zorbla", ""]
    )
    features = extract_text_features(
        lexicon, texts, np.array([FOLDS, FOLDS, FOLDS, 0, FOLDS])
    )
    expected = {
        "insults_density": [1 / 4, 0, 1, 0, 0],
        "all_terms_0.5_density": [1 / 4, 1 / 6, 1, 0, 0],
        "second_person_rate": [1 / 4, 1 / 6, 0, 0, 0],
        "second_person_proximity": [1 / 4, 0, 0, 0, 0],
        "capitals_rate": [1 / 4, 0, 0, 0, 0],
        "punctuation_rate": [2 / 4, 0, 0, 0, 0],
        "obfuscation_rate": [1 / 4, 0, 0, 0, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected
