"""Toxicity scores from gradient-boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, floor, lit, pmod

from labelgrove.llm import lexicons
from labelgrove.llm.batches import (
    TextSegments,
    batch_udf,
    by_slice,
    sanitize_utf8,
    is_first_occurrence,
    matrix_to_list_array,
)
from labelgrove.llm.lexicons import FOLDS, LearnedLexicon
from labelgrove.llm.training import sample_labelled_texts
from labelgrove.plans.joins import unique_column_name
from labelgrove.plans.lineage import cached, stage, temporary_work

REJECT_THRESHOLD = 0.3

# Each tier defines a subset of the learned lexicon: the terms with at least this weight.
_WEIGHT_TIERS = (0.2, 0.35, 0.5, 0.75)
# A lexicon word counts as targeting the reader if a second-person pronoun is within this many words.
_PROXIMITY_WINDOW = 4
_GBT_PARAMS = {
    "maxDepth": 3,
    "stepSize": 0.3,
    "maxBins": 128,
    "minInstancesPerNode": 4,
    "seed": 0,
}
_CALIBRATION_FOLD = 0
_CALIBRATION_BINS = 50
# Pseudo-count given to the raw GBT probability in each bin, so that a few examples cannot dominate the estimate.
_CALIBRATION_PRIOR_WEIGHT = 10
# Isotonic regression has long flat regions. Blending in the raw probability preserves the ranking within them.
_RAW_SCORE_WEIGHT = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If trained without both classes, it has no trees and always predicts ``toxic_share``."""

    toxic_share: float
    lexicon: LearnedLexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add a column with the document-level toxicity probability, without a shuffle.

        The score depends only on the text, so duplicates get the same score. Null or empty texts have all-zero features.
        """
        if self.trees is None:
            return docs.withColumn(output, lit(self.toxic_share))
        features_col, raw_col, calibrated_col = (
            unique_column_name(docs, f"_{output}_{suffix}")
            for suffix in ("features", "raw", "fitted")
        )
        trees = (
            self.trees.copy().setFeaturesCol(features_col).setProbabilityCol(raw_col)
        )
        calibration = (
            self.calibration.copy()
            .setFeaturesCol(raw_col)
            .setPredictionCol(calibrated_col)
        )
        featurized = docs.withColumn(
            features_col, _feature_vector(self.lexicon, sanitize_utf8(text), lit(FOLDS))
        )
        score = (1 - _RAW_SCORE_WEIGHT) * col(
            calibrated_col
        ) + _RAW_SCORE_WEIGHT * vector_to_array(col(raw_col))[1]
        scored = calibration.transform(trees.transform(featurized))
        return scored.withColumn(output, score).drop(
            features_col, raw_col, calibrated_col
        )

    def drop_toxic(
        self, docs: DataFrame, text: str = "text", reject_from: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``reject_from``, unchanged."""
        score_col = unique_column_name(docs, "_score")
        return (
            self.score(docs, text, score_col)
            .filter(col(score_col) < reject_from)
            .drop(score_col)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_training_texts: int = 20_000,
    max_terms: int = 20_000,
    n_trees: int = 20,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_training_texts`` labelled texts, selected by ``sample_labelled_texts``.

    A lexicon of at most ``max_terms`` words and stems is learned first. The trees are then trained on 80% of the sample
    and calibrated on the rest. A split that is missing a class falls back to the full sample.
    """
    with temporary_work():
        sample = stage(
            sample_labelled_texts(
                docs, labels, label, max_training_texts, id_column, text
            )
        )
        sample = sample.withColumn("fold", pmod("text_key", lit(FOLDS)))
        toxic_share = sample.agg(avg("label")).first()[0] or 0.0
        if toxic_share in (0, 1):
            return ToxicityModel(toxic_share)

        lexicon = lexicons.learn_lexicon(sample, toxic_share, max_terms)
        features = _feature_vector(lexicon, col("text"), col("fold")).alias("features")
        featurized = stage(sample.select("text_key", "fold", "label", features))
        # Sort the rows so that the fitted trees do not depend on input partitioning.
        with cached(
            featurized.orderBy("text_key").limit(max_training_texts)
        ) as examples:
            is_calibration = col("fold") == _CALIBRATION_FOLD
            trees = GBTClassifier(maxIter=n_trees, **_GBT_PARAMS).fit(
                _filter_if_both_classes(examples, ~is_calibration)
            )
            trees.setRawPredictionCol("").setPredictionCol("")
            calibration = _calibrate(
                trees.transform(_filter_if_both_classes(examples, is_calibration))
            )
        return ToxicityModel(toxic_share, lexicon, trees, calibration)


def _calibrate(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of the smoothed toxic rate on the binned GBT probability."""
    raw_prob = vector_to_array(col("probability"))[1]
    weight = count("*") + _CALIBRATION_PRIOR_WEIGHT
    bins = scored.groupBy(floor(raw_prob * _CALIBRATION_BINS)).agg(
        array_to_vector(array(1 - avg(raw_prob), avg(raw_prob))).alias("features"),
        ((F.sum("label") + _CALIBRATION_PRIOR_WEIGHT * avg(raw_prob)) / weight).alias(
            "label"
        ),
        weight.alias("weight"),
    )
    return IsotonicRegression(featureIndex=1, weightCol="weight").fit(bins)


def _filter_if_both_classes(examples: DataFrame, condition: Column) -> DataFrame:
    subset = examples.filter(condition)
    return (
        subset if subset.agg(F.min("label") < F.max("label")).first()[0] else examples
    )


def _feature_vector(lexicon: LearnedLexicon, text: Column, fold: Column) -> Column:
    def featurize_batch(texts: pa.Array, folds: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            np.column_stack(
                list(extract_text_features(lexicon, texts, folds.to_numpy()).values())
            )
        )

    return array_to_vector(
        batch_udf(partial(by_slice, featurize_batch), "array<double>")(text, fold)
    )


def extract_text_features(
    lexicon: LearnedLexicon, texts: pa.Array, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Return dense features by name, one value per text. ``folds`` selects each text's column of lexicon weights."""
    words = TextSegments.words(texts)
    normalized, is_obfuscated = lexicons.normalize_words(words.distinct)
    n_words = np.maximum(words.counts, 1)

    def match_terms(terms: list[str]) -> np.ndarray:
        return words.each(pc.is_in(normalized, pa.array(terms, normalized.type)))

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[positions], minlength=len(texts))

    weight_indices = words.codes, folds[words.owners]
    word_weights = lexicon.weights_of(normalized)[weight_indices]
    stem_weights = np.max(
        [lexicon.weights_of(stems) for stems in lexicons.extract_stems(normalized)],
        axis=0,
    )[weight_indices]
    hits = {
        "insults": match_terms(lexicons.INSULTS),
        "profanity": match_terms(lexicons.PROFANITY),
    }
    weights = np.maximum.reduce(
        [word_weights, stem_weights, hits["insults"], hits["profanity"]]
    )
    hits["threats"] = match_terms(lexicons.THREATS)
    for tier in _WEIGHT_TIERS:
        hits[f"learned_words_{tier}"] = word_weights >= tier
        hits[f"all_terms_{tier}"] = weights >= tier

    features = {}
    for name, positions in zip(hits, map(np.flatnonzero, hits.values())):
        text_word_keys = (
            words.owners[positions] * len(normalized) + words.codes[positions]
        )
        features[f"{name}_density"] = count_per_text(positions) / n_words
        features[f"{name}_variety"] = count_per_text(
            positions[is_first_occurrence(text_word_keys)]
        ) / np.sqrt(n_words)

    is_hostile = (weights >= _WEIGHT_TIERS[-2]) | hits["threats"]
    is_second_person = match_terms(lexicons.SECOND_PERSON)
    lengths = pc.utf8_length(words.distinct)
    return features | {
        "weighted_density": words.mean(weights**4),
        "second_person_rate": words.mean(is_second_person),
        "second_person_proximity": count_per_text(
            _find_near_anchors(words, is_hostile, is_second_person)
        )
        / n_words,
        "capitals_rate": words.mean(
            words.each(
                pc.and_(pc.utf8_is_upper(words.distinct), pc.greater(lengths, 1))
            )
        ),
        "punctuation_rate": words.mean(
            words.each(
                pc.subtract(
                    lengths, pc.utf8_length(lexicons.strip_punctuation(words.distinct))
                )
            )
        ),
        "exclamation_rate": words.mean(
            words.each(pc.count_substring(words.distinct, "!"))
        ),
        "obfuscation_rate": words.mean(words.each(is_obfuscated)),
        "obfuscated_hit_rate": words.mean(words.each(is_obfuscated) & is_hostile),
    }


def _find_near_anchors(
    words: TextSegments, is_candidate: np.ndarray, is_anchor: np.ndarray
) -> np.ndarray:
    """Return the positions of candidate words within ``_PROXIMITY_WINDOW`` words of an anchor in the same text."""
    padded_positions = np.arange(len(is_candidate)) + words.owners * _PROXIMITY_WINDOW
    window_start = np.searchsorted(
        padded_positions[is_anchor], padded_positions[is_candidate] - _PROXIMITY_WINDOW
    )
    window_end = np.searchsorted(
        padded_positions[is_anchor],
        padded_positions[is_candidate] + _PROXIMITY_WINDOW,
        "right",
    )
    return np.flatnonzero(is_candidate)[window_end > window_start]
