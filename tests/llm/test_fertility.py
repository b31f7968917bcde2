import math
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from labelgrove.errors import InputError
from labelgrove.llm.fertility import (
    fit_iqr_bounds,
    evaluate_fertility,
    compute_text_metrics,
    vocabulary_files,
)
from tests.helpers import assert_same_rows
from tests.llm import brute_force as direct
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_DOC_ROWS, make_article, make_words

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def vocabularies():
    return vocabulary_files()


def to_runic_script(text):
    return "".join(
        chr(0x16A0 + ord(char) % 26) if char.isalpha() else char for char in text
    )


def test_base_counts_match_brute_force(docs_of, vocabularies):
    repeated_words = make_words(1, 15)
    texts = [
        "a b c a b c d A b c",
        "a a a a",
        "a b",
        "c a b c",
        "# one\n\n \n# one\n# one \n \n<&|>",
        *[" ".join(make_words(2, n_words)) for n_words in (49, 50)],
        *[
            " ".join([*repeated_words, *make_words(3, n_words), *repeated_words])
            for n_words in (29, 30)
        ],
    ]
    expected = [(key, *direct.base_counts(text)) for key, text in enumerate(texts)]
    assert [row[-1] for row in expected[-4:]] == [True, False, True, False]
    assert_same_rows(
        compute_text_metrics(docs_of(texts).coalesce(1), vocabularies).select(
            "id", *BASE_COLUMNS
        ),
        expected,
    )


def test_metrics_match_full_text_tokenization(docs_of, vocabularies):
    text = "The cat sat on the mat, and the cat saw \U0001f344 and ᚠᚢᚦ there."
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(vocabularies[0]))
    tokens = tokenizer.encode(text)
    entropy = -sum(
        count / len(tokens) * math.log(count / len(tokens))
        for count in Counter(tokens).values()
    )
    expected = {
        "piece_bpe_32k.chars_per_token": len(text.replace(" ", "")) / len(tokens),
        "piece_bpe_32k.byte_fallback_share": sum(map(tokenizer.is_byte, tokens))
        / len(tokens),
        "piece_bpe_32k.token_entropy": entropy / math.log(len(tokens)),
    }
    actual = compute_text_metrics(docs_of([text]), vocabularies).first().measures
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert (
        min(expected.values()) > 0
        and actual["byte_bpe_multi_50k.byte_fallback_share"] > 0
    )


def test_bounds_are_applied_per_language_or_script(table, vocabularies):
    rows = [(key, make_article(key), "en", "a") for key in range(40)]
    rows += [
        (key, to_runic_script(make_article(key)), None, "a") for key in range(40, 60)
    ]
    # Synthetic outliers: one document in the wrong script and one dominated by symbols.
    rows += [
        (60, to_runic_script(make_article(60)), "en", "a"),
        (61, "%%% ".join(make_words(61, 120)), "en", "a"),
    ]
    results = {
        row.id: row
        for row in evaluate_fertility(table(rows, DOCS_SCHEMA), vocabularies).collect()
    }
    assert [key for key, row in sorted(results.items()) if not row.kept] == [60, 61]
    assert "piece_bpe_32k.byte_fallback_share" in results[60].out_of_band
    assert "piece_bpe_32k.token_entropy" in results[61].out_of_band
    assert (results[0].group, results[40].group) == ("en", "RUNIC")


def test_iqr_bounds_are_fit_on_deduplicated_texts(table):
    values = np.random.default_rng(0).uniform(1, 4, 41).round(3)
    rows = [
        ("en", key, False, [("v.chars_per_token", value)])
        for key, value in enumerate(values)
    ]
    rows += rows[:1] * 50 + [("en", 99, True, [("v.chars_per_token", 9.0)])]
    metrics_df = table(
        rows,
        "group string, text_key bigint, base_failed boolean, measures map<string, double>",
    )
    q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
    assert_same_rows(
        fit_iqr_bounds(metrics_df, fence=1),
        [("en", "v.chars_per_token", 2 * q1 - q3, 2 * q3 - q1)],
    )


def test_evaluates_every_edge_case_row(odd_docs, vocabularies):
    result_df = evaluate_fertility(odd_docs, vocabularies)
    assert_same_rows(
        result_df.select("id", *BASE_COLUMNS),
        [(row[0], *direct.base_counts(row[1])) for row in EDGE_CASE_DOC_ROWS],
    )
    assert result_df.filter("kept IS DISTINCT FROM (NOT base_failed)").isEmpty()
    assert evaluate_fertility(odd_docs.limit(0), vocabularies).isEmpty()


def test_missing_vocabulary_raises_input_error(odd_docs, tmp_path):
    with pytest.raises(InputError, match="neither"):
        compute_text_metrics(odd_docs, vocabulary_files(str(tmp_path)))
