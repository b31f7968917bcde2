"""Document quality scoring with a conditional random field (CRF) that labels every line good or bad.

A line's label depends on its own features, its neighbours' features and, through the CRF, the surrounding labels. The
document score is the length-weighted mean of its lines' marginal probabilities of being good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from labelgrove.llm import batches
from labelgrove.llm.batches import (
    TextSegments,
    split_into_lists,
    as_numpy,
    to_struct_array,
    is_first_occurrence,
    positions_within_groups,
)
from labelgrove.llm.crf import LinearChainCRF
from labelgrove.llm.training import sample_labelled_texts
from labelgrove.plans.joins import unique_column_name

# Maximum lines per training sequence, so that limiting the sequence count also bounds the sample size.
LINES_PER_SEQUENCE = 32

# ASCII character classes. The fraction of a line's bytes in each class is a feature.
_BYTE_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>{}[]=+~^_\\/@",
}
_SENTENCE_END = r"""[.!?…。]["'”»)]*\s*$"""
_SHORT_WORD_LENGTH = 3


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF and its feature scaling parameters. With an empty training set, it scores every line 0.5."""

    chain: LinearChainCRF
    centre: np.ndarray
    scale: np.ndarray

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` and ``line_scores`` (one probability per non-blank line) without a shuffle.

        All lines of a text form one sequence, regardless of length. A null or blank text scores 0. Scores
        depend only on the text, so duplicate rows get the same score.
        """
        return_type = "struct<score: double, line_scores: array<double>>"
        score_udf = batches.batch_udf(
            partial(batches.by_slice, self._score_slice), return_type
        )
        result_column = unique_column_name(docs, "_found")
        scored = docs.withColumn(
            result_column, score_udf(batches.sanitize_utf8(text_column))
        )
        return scored.withColumns(
            {name: col(result_column)[name] for name in ("score", "line_scores")}
        ).drop(result_column)

    def _score_slice(self, texts: pa.Array) -> pa.Array:
        lines = TextSegments.lines(texts)
        features = _add_context_features(
            (extract_line_features(lines) - self.centre) / self.scale, lines.counts
        )
        line_scores = self.chain.marginals(features, lines.counts)
        lengths = lines.each(pc.utf8_length(lines.distinct))
        score = lines.total(line_scores * lengths) / np.maximum(lines.total(lengths), 1)
        return to_struct_array(
            score=np.minimum(score, 1.0),
            line_scores=split_into_lists(line_scores, lines.counts),
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_sequences: int = 4000,
    penalty: float = 1e-3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit on at most ``max_sequences`` line sequences, from up to as many texts drawn by ``sample_labelled_texts``.

    Each line inherits its document's label (1 for good). Sequences are concatenated in pairs, so that
    the model also sees transitions between labels.
    """
    sample = sample_labelled_texts(
        docs, labels, label_column, max_sequences, id_column, text_column
    )
    sequences = (
        sample.mapInArrow(
            _iter_training_sequences,
            "text_key bigint, run bigint, label int, lines array<array<float>>",
        )
        .orderBy(xxhash64("text_key", "run"))
        .limit(max_sequences)
        .toArrow()
    )
    n_features = extract_line_features(TextSegments.lines(pa.array([""]))).shape[1]
    if not len(sequences):
        zero_weights = (
            _add_context_features(np.zeros((1, n_features)), np.array([1]))[0] * 0
        )
        return QualityModel(
            LinearChainCRF(zero_weights, np.zeros((2, 2))),
            np.zeros(n_features),
            np.ones(n_features),
        )

    lengths = as_numpy(pc.list_value_length(sequences["lines"])).astype(np.int64)
    line_features = (
        as_numpy(pc.list_flatten(sequences["lines"], recursive=True))
        .reshape(-1, n_features)
        .astype(float)
    )
    centre = line_features.mean(axis=0)
    scale = np.maximum(line_features.std(axis=0), 0.02)
    paired_lengths = np.add.reduceat(lengths, np.arange(0, len(lengths), 2))
    features = _add_context_features((line_features - centre) / scale, paired_lengths)
    crf = LinearChainCRF.fit(
        features,
        np.repeat(as_numpy(sequences["label"]), lengths),
        paired_lengths,
        penalty,
    )
    return QualityModel(crf, centre, scale)


def extract_line_features(lines: TextSegments) -> np.ndarray:
    """Return one feature row per line: length, character classes, word lengths, repetition and terminal punctuation."""
    words = TextSegments.words(lines.distinct)
    word_lengths = words.each(pc.utf8_length(words.distinct))
    keys = words.keys()
    distinct_line_features = [
        np.log1p(words.counts),
        np.log1p(words.mean(word_lengths)),
        words.mean(
            (word_lengths <= _SHORT_WORD_LENGTH)
            & words.each(pc.utf8_is_alpha(words.distinct))
        ),
        words.mean(~is_first_occurrence(keys)),
        words.mean(np.diff(keys, prepend=-1) == 0),
        as_numpy(pc.match_substring_regex(lines.distinct, _SENTENCE_END)),
        *np.sqrt(_byte_class_ratios(lines.distinct)),
    ]
    return np.column_stack(
        [
            np.column_stack(distinct_line_features)[lines.codes],
            ~is_first_occurrence(lines.keys()),
        ]
    )


def _byte_class_ratios(lines: pa.Array) -> np.ndarray:
    """Return the fraction of every line's bytes in each of ``_BYTE_CLASSES``, one row per class."""
    class_lookup = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), 1):
        class_lookup[list(members)] = class_id
    sizes = as_numpy(pc.binary_length(lines))
    class_ids = class_lookup[
        np.frombuffer(b"".join(lines.cast(pa.large_binary()).to_pylist()), np.uint8)
    ]
    offsets = np.flatnonzero(class_ids)
    flat_indices = (class_ids[offsets].astype(np.int64) - 1) * len(
        sizes
    ) + np.searchsorted(np.cumsum(sizes), offsets, "right")
    counts = np.bincount(flat_indices, minlength=len(_BYTE_CLASSES) * len(sizes))
    return counts.reshape(len(_BYTE_CLASSES), len(sizes)) / np.maximum(sizes, 1)


def _add_context_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append feature deltas to the previous and next lines, flags for whether those lines exist, and a bias term."""
    position = positions_within_groups(lengths)
    has_previous = position > 0
    has_next = position < np.repeat(lengths, lengths) - 1
    index = np.arange(len(features))
    previous_delta = features[index - has_previous] - features
    next_delta = features[index + has_next] - features
    return np.column_stack(
        [
            features,
            previous_delta,
            next_delta,
            has_previous,
            has_next,
            np.ones(len(features)),
        ]
    )


def _iter_training_sequences(
    sample: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in sample
        for row_slice in batches.iter_slices(batch["text"])
    ):
        lines = TextSegments.lines(rows["text"])
        position = positions_within_groups(lines.counts)
        sequence_starts = np.flatnonzero(position % LINES_PER_SEQUENCE == 0)
        features = batches.matrix_to_list_array(
            extract_line_features(lines).astype(np.float32)
        )
        text_indices = lines.owners[sequence_starts]
        yield pa.record_batch(
            {
                "text_key": rows["text_key"].take(text_indices),
                "run": position[sequence_starts] // LINES_PER_SEQUENCE,
                "label": rows["label"].take(text_indices),
                "lines": split_into_lists(
                    features, np.diff(sequence_starts, append=len(position))
                ),
            }
        )
