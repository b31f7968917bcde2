"""Tests for the corpus jobs, run against the sample tables."""

import hashlib
import zlib
from fractions import Fraction

import pytest

from labelgrove.llm import jobs, jobs_sql, tables
from tests.helpers import as_tuples, assert_matches_sql, assert_same_rows, run_sql
from tests.llm import brute_force as direct

REFERENCE_SQL = {
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
    jobs.texts_without_boilerplate: jobs_sql.TEXTS_WITHOUT_BOILERPLATE,
}


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(as_tuples(run_sql(data_dir, "SELECT doc_id, text FROM documents")))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize(
    ("job", "label", "modulus", "remainder", "cut_off"),
    [
        (jobs.toxicity_scores, "toxic", 4, 2, 0.3),
        (jobs.quality_scores, "quality", 3, 1, 0.5),
    ],
    ids=["toxicity", "quality"],
)
def test_classifier_accuracy_on_held_out_labels(
    spark, data_dir, texts, job, label, modulus, remainder, cut_off
):
    scored_by_id = {row.doc_id: row for row in job(spark, data_dir).collect()}
    assert scored_by_id.keys() == texts.keys()
    for doc_id, row in scored_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % modulus == remainder)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= cut_off)
    labels = as_tuples(
        run_sql(
            data_dir, f"SELECT doc_id, {label} FROM labels WHERE {label} IS NOT NULL"
        )
    )
    correct = [
        scored_by_id[doc_id].predicted == expected
        for doc_id, expected in labels
        if scored_by_id[doc_id].held_out
    ]
    assert sum(correct) >= 0.9 * len(correct)


def test_fertility_verdicts_agree_with_quality_labels(spark, data_dir, texts):
    verdicts = jobs.fertility_verdicts(spark, data_dir).collect()
    assert_same_rows(
        [row[:7] for row in verdicts],
        [(doc_id, *direct.base_counts(text)) for doc_id, text in texts.items()],
    )
    quality = dict(
        as_tuples(
            run_sql(
                data_dir, "SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL"
            )
        )
    )
    correct = [
        row.kept == quality[row.doc_id]
        for row in verdicts
        if row.doc_id in quality and not row.base_failed
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_source_mix_is_within_one_document_of_each_target(spark, data_dir, texts):
    mix = jobs.source_mix(spark, data_dir).collect()
    assert {row.doc_id: row.size for row in mix} == {
        doc_id: len(direct.words(text)) for doc_id, text in texts.items()
    }
    sources = sorted(
        {row.source for row in mix}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(row.size for row in mix if row.source == source)
        for source in sources
    }
    weights = {source: 1 + index % 3 for index, source in enumerate(sources)}
    for source, target in direct.targets(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        source_rows = [row for row in mix if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_near_duplicate_groups_match_brute_force(spark, data_dir, texts):
    assert_same_rows(
        jobs.near_duplicate_groups(spark, data_dir),
        direct.near_duplicates(texts, Fraction(85, 100)),
    )


def test_formatted_conversations_round_trip(spark, data_dir):
    turns_sql = "SELECT conv_id, coalesce(role, '') AS role, coalesce(text, '') AS text, turn FROM conversations"
    ordered_turns_sql = f"SELECT conv_id, list([role, text] ORDER BY turn, role, text) FROM ({turns_sql}) GROUP BY conv_id"
    expected = []
    for conv_id, turns in as_tuples(run_sql(data_dir, ordered_turns_sql)):
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    audit_df = jobs.format_and_audit_conversations(
        tables.CONVERSATIONS.read(spark, data_dir)
    )
    assert_same_rows(audit_df.drop("formatted_chars"), expected)


def test_secret_findings_match_brute_force(spark, data_dir, texts):
    expected = []
    for doc_id, findings in zip(texts, map(direct.base_secrets, texts.values())):
        counts = [
            sum(span[0] == kind for span in findings)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                digest(",".join(":".join(map(str, span)) for span in findings)),
            )
        )
    assert_same_rows(jobs.secret_findings(spark, data_dir).drop("spans"), expected)


def test_blocklist_applies_when_no_rule_matches(spark, data_dir, tmp_path):
    (tmp_path / "blocked").write_text("org\n")
    unmatched = (
        jobs.url_verdicts(spark, data_dir, str(tmp_path))
        .filter("rule IS NULL AND host NOT LIKE '%:%'")
        .collect()
    )
    assert {(row.host.endswith(".org"), row.verdict) for row in unmatched} == {
        (True, "block"),
        (False, "allow"),
    }
