"""Compare each SQL-expressible job with its reference query on sample, edge-case and empty tables."""

import pytest

from labelgrove.jobs import (
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    logistic,
    logistic_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
    trees,
    trees_sql,
    updates,
    updates_sql,
)
from tests.helpers import assert_matches_sql

REFERENCE_SQL = {
    ingestion.ingest_specimen_files: ingestion_sql.INGEST_SPECIMEN_FILES,
    ingestion.load_dataset: ingestion_sql.LOAD_DATASET,
    ingestion.validate_categories: ingestion_sql.VALIDATE_CATEGORIES,
    preparation.fill_missing: preparation_sql.FILL_MISSING,
    preparation.encode_target: preparation_sql.ENCODE_TARGET,
    preparation.decode_labels: preparation_sql.DECODE_LABELS,
    preparation.partition_by_value: preparation_sql.PARTITION_BY_VALUE,
    preparation.partition_by_threshold: preparation_sql.PARTITION_BY_THRESHOLD,
    preparation.stratified_split: preparation_sql.STRATIFIED_SPLIT,
    preparation.approx_stratified_split: preparation_sql.APPROX_STRATIFIED_SPLIT,
    preparation.split_sizes: preparation_sql.SPLIT_SIZES,
    preparation.select_split: preparation_sql.SELECT_SPLIT,
    preparation.stratified_kfold: preparation_sql.STRATIFIED_KFOLD,
    preparation.one_hot_vocabulary: preparation_sql.ONE_HOT_VOCABULARY,
    preparation.one_hot_encode: preparation_sql.ONE_HOT_ENCODE,
    preparation.prepare_training_data: preparation_sql.PREPARE_TRAINING_DATA,
    profiling.profile_report: profiling_sql.PROFILE_REPORT,
    profiling.dataset_shape: profiling_sql.DATASET_SHAPE,
    profiling.distinct_labels: profiling_sql.DISTINCT_LABELS,
    profiling.class_distribution: profiling_sql.CLASS_DISTRIBUTION,
    profiling.describe_categorical: profiling_sql.DESCRIBE_CATEGORICAL,
    profiling.feature_frequencies: profiling_sql.FEATURE_FREQUENCIES,
    profiling.label_impurity: profiling_sql.LABEL_IMPURITY,
    profiling.label_entropy: profiling_sql.LABEL_ENTROPY,
    profiling.label_gini: profiling_sql.LABEL_GINI,
    profiling.describe_measurements: profiling_sql.DESCRIBE_MEASUREMENTS,
    profiling.conflicting_patterns: profiling_sql.CONFLICTING_PATTERNS,
    profiling.approx_frequent_patterns: profiling_sql.FREQUENT_PATTERNS,
    profiling.unseen_categories: profiling_sql.UNSEEN_CATEGORIES,
    profiling.regional_category_shift: profiling_sql.REGIONAL_CATEGORY_SHIFT,
    trees.split_gains: trees_sql.SPLIT_GAINS,
    trees.best_split: trees_sql.BEST_SPLIT,
    trees.threshold_gains: trees_sql.THRESHOLD_GAINS,
    trees.tree_predict: trees_sql.TREE_PREDICT,
    trees.tree_rules: trees_sql.TREE_RULES,
    logistic.logistic_predict_proba: logistic_sql.LOGISTIC_PREDICT_PROBA,
    logistic.logistic_predict: logistic_sql.LOGISTIC_PREDICT,
    logistic.prediction_reasons: logistic_sql.PREDICTION_REASONS,
    logistic.logistic_gradient: logistic_sql.LOGISTIC_GRADIENT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.binary_metrics: evaluation_sql.BINARY_METRICS,
    evaluation.write_results: evaluation_sql.BINARY_METRICS,
    evaluation.model_verdict: evaluation_sql.MODEL_VERDICT,
    evaluation.false_negatives: evaluation_sql.FALSE_NEGATIVES,
    evaluation.model_disagreement: evaluation_sql.MODEL_DISAGREEMENT,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.threshold_for_recall: evaluation_sql.THRESHOLD_FOR_RECALL,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    evaluation.probability_quality: evaluation_sql.PROBABILITY_QUALITY,
    updates.merge_lab_results: updates_sql.CONFIRMED_SIGHTINGS,
    updates.merge_category_counts: updates_sql.DELIVERED_CATEGORY_COUNTS,
    streams.stream_ingest_files: streams_sql.LINE_STATUS_COUNTS,
    streams.stream_classify_sightings: streams_sql.CLASSIFIED_SIGHTINGS,
    streams.stream_feature_profile: streams_sql.SIGHTING_PROFILE,
    streams.stream_daily_risk: streams_sql.DAILY_RISK,
    streams.stream_confusion_matrix: streams_sql.LABORATORY_CONFUSION,
    streams.stream_best_split: streams_sql.BEST_RULE_PER_REGION,
}


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(sql, marks=pytest.mark.job.with_args(job), id=job.__name__)
        for job, sql in REFERENCE_SQL.items()
    ],
)
def test_job_matches_reference_sql(run, sql, tables):
    assert_matches_sql(run.result, run.data_dir, sql)
