"""Toxicity lexicons: static word lists, and a lexicon learned from labelled texts in any language."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, greatest, lit, sqrt, when

from labelgrove.llm.batches import (
    TextSegments,
    as_numpy,
    is_first_occurrence,
    iter_slices,
)

# Common English insults, profanity and violent terms.
INSULTS = """bastard clown coward creep disgusting dumb fool freak garbage idiot idiots imbecile jerk liar loser losers
moron morons pathetic scum stupid trash ugly useless vile worthless""".split()
PROFANITY = "ass asshole bitch bullshit crap damn dick fuck fucked fucker fucking piss shit shitty wtf".split()
THREATS = "beat choke destroy die hang hate hurt kill murder punch shoot stab strangle".split()
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre tú usted
ustedes vosotros""".split()
# Leetspeak substitutions used to evade word lists.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

FOLDS = 5
STEM_LENGTHS = (4, 5, 6, 7)

_STRIP_CHARS = string.punctuation + "¡¿«»“”„‘’…"
_TRIPLED_LETTER = "|".join(letter * 3 for letter in string.ascii_lowercase)
_MIN_TERM_WEIGHT = 0.2
_WILSON_Z = 2.0


def strip_punctuation(words: pa.Array) -> pa.Array:
    """Strip leading and trailing punctuation from each word."""
    return pc.utf8_trim(words, _STRIP_CHARS)


def normalize_words(raw_words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Strip punctuation, lowercase and deobfuscate words such as ``1d.i.ooot``; also return which were obfuscated."""
    words = pc.utf8_lower(strip_punctuation(raw_words))
    is_candidate = pc.or_(
        pc.invert(pc.utf8_is_alpha(words)),
        pc.match_substring_regex(words, _TRIPLED_LETTER),
    )
    is_candidate = pc.and_not(is_candidate, pc.utf8_is_numeric(words))
    deobfuscated = words.filter(is_candidate)
    for symbol, letter in LOOKALIKES.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    deobfuscated = pc.replace_substring_regex(deobfuscated, r"[.*_\-\p{Cf}]", "")
    for letter in string.ascii_lowercase:
        deobfuscated = pc.replace_substring_regex(deobfuscated, letter + "{3,}", letter)
    normalized = pc.replace_with_mask(words, is_candidate, deobfuscated)
    return normalized, pc.not_equal(normalized, words)


def extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return word prefixes, one array per stem length. A trailing space distinguishes them from whole words."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    return [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, n), space, separator
        )
        for n in STEM_LENGTHS
    ]


@dataclass(frozen=True)
class LearnedLexicon:
    """Words and stems that indicate toxicity, with weights from 0 to 1.

    Column ``f`` of ``weights`` holds the out-of-fold weights for fold ``f``, so that training texts can be scored
    without label leakage. Column ``FOLDS`` was learned from all folds. The last row is for out-of-vocabulary terms.
    """

    terms: list[str]
    weights: np.ndarray

    def weights_of(self, terms: pa.Array) -> np.ndarray:
        indices = pc.index_in(terms, pa.array(self.terms, terms.type))
        return self.weights[as_numpy(indices.fill_null(len(self.terms)))]


def learn_lexicon(
    sample: DataFrame, base_rate: float, max_terms: int
) -> LearnedLexicon:
    """Learn word and stem weights from a sample with ``text``, ``label`` and ``fold``; keep the top ``max_terms``."""
    term_counts = sample.select("text", "label", "fold").mapInArrow(
        _count_terms, "term string, fold bigint, uses bigint, toxic bigint"
    )

    def sum_out_of_fold(fold: int, count_column: str) -> Column:
        return F.sum(when(col("fold") != fold, col(count_column)).otherwise(0))

    weights = [
        _term_weight(
            sum_out_of_fold(fold, "toxic"), sum_out_of_fold(fold, "uses"), base_rate
        )
        for fold in range(FOLDS + 1)
    ]
    top_terms = (
        term_counts.groupBy("term")
        .agg(array(*weights).alias("weights"))
        .filter(array_max("weights") >= _MIN_TERM_WEIGHT)
        .orderBy(array_max("weights").desc(), "term")
        .take(max_terms)
    )
    weight_matrix = np.array(
        [*(row.weights for row in top_terms), [0.0] * (FOLDS + 1)], np.float32
    )
    return LearnedLexicon(
        [row.term for row in top_terms],
        np.where(weight_matrix >= _MIN_TERM_WEIGHT, weight_matrix, 0),
    )


def _term_weight(n_toxic: Column, n_total: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound of a term's toxic rate, rescaled so that ``base_rate`` maps to 0 and 1 to 1."""
    margin = _WILSON_Z * sqrt(
        n_toxic * (n_total - n_toxic) / greatest(n_total, lit(1)) + _WILSON_Z**2 / 4
    )
    lower_bound = (n_toxic + _WILSON_Z**2 / 2 - margin) / (n_total + _WILSON_Z**2)
    return (lower_bound - base_rate) / (1 - base_rate)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield total and toxic occurrence counts per slice, term and fold. Words are deduplicated within each text."""
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        words = TextSegments.words(rows["text"])
        labels = as_numpy(rows["label"])
        folds = as_numpy(rows["fold"])
        normalized, _ = normalize_words(words.distinct)
        is_first = is_first_occurrence(
            words.owners * len(normalized)
            + words.each(pc.dictionary_encode(normalized).indices)
        )
        text_indices = words.owners[is_first]
        for terms in map(
            pc.dictionary_encode, [normalized, *extract_stems(normalized)]
        ):
            flat_indices = (
                words.each(terms.indices)[is_first].astype(np.int64) * FOLDS
                + folds[text_indices]
            )
            n_total = np.bincount(flat_indices)
            n_toxic = np.bincount(flat_indices, labels[text_indices]).astype(np.int64)
            nonzero = np.flatnonzero(n_total)
            columns = [
                terms.dictionary.take(nonzero // FOLDS),
                nonzero % FOLDS,
                n_total[nonzero],
                n_toxic[nonzero],
            ]
            yield pa.record_batch(columns, ["term", "fold", "uses", "toxic"])
