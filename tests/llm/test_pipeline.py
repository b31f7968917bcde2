"""Pipeline tests on a small corpus with known cases for each stage. The toxic texts are synthetic test data."""

import pytest

import corpus_pipeline
from labelgrove.plans.lineage import stage
from tests.llm import brute_force as direct
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_DOC_ROWS,
    make_article,
    make_paragraph,
    with_one_edit,
)

FOOTER = "All rights reserved."
QUESTION = make_paragraph(-1, 20)
CLEAN = {doc_id: make_article(doc_id) for doc_id in range(200, 320)}
TOXIC = {
    doc_id: f"You idiot, {make_article(doc_id)} Stupid loser!"
    for doc_id in range(400, 430)
}
EDGE_CASE_DOCS = {
    500: CLEAN[200],
    501: CLEAN[201].replace(" ", " edited ", 1),
    502: f"{make_article(502)}\n{QUESTION.upper()}",
    503: " ",
}
ROWS = [
    (doc_id, f"{text}\n{FOOTER}", "en", "ab"[doc_id % 2])
    for doc_id, text in (CLEAN | TOXIC | EDGE_CASE_DOCS).items()
]


@pytest.fixture(scope="module")
def folder(table, with_clashes, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, 1, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC if doc_id % 10
    ]
    docs = table(
        ROWS + EDGE_CASE_DOC_ROWS[:6] + EDGE_CASE_DOC_ROWS[7:], DOCS_SCHEMA
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    with_clashes(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    table(labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table([(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, run_stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(TOXIC), {503}, {500, 501}, {502}]
    ):
        input_df, docs = docs, stage(run_stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs.collect()
        } == removed_ids

    clean_rows = docs.collect()
    assert {row[:2] for row in clean_rows} == {
        *CLEAN.items(),
        *[row[:2] for row in EDGE_CASE_DOC_ROWS[:6] + EDGE_CASE_DOC_ROWS[7:]],
    }
    assert len(clean_rows) == len(set(clean_rows)) and all(
        row.n_chars == len(row.text) for row in clean_rows if row.text is not None
    )

    mixed_rows = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert [row.position for row in mixed_rows] == list(range(1, len(mixed_rows) + 1))
    assert {row[:-2] for row in mixed_rows} <= set(map(tuple, clean_rows))
    budget, mixed_word_count = (
        sum(len(direct.words(row.text)) for row in rows)
        for rows in (clean_rows, mixed_rows)
    )
    assert 0.98 * budget <= mixed_word_count <= budget


def test_keeps_one_intact_document_from_large_near_duplicate_cluster(
    spark, table, folder, tmp_path
):
    # The mix includes every document from source b, but only a sample of the lower-weighted source a.
    near_duplicates = [
        (doc_id, f"{with_one_edit(CLEAN[203], doc_id)}\n{FOOTER}", "en", "b")
        for doc_id in range(600, 640)
    ]
    table(ROWS + near_duplicates, DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    cluster_df = corpus_pipeline.run(spark, str(tmp_path)).filter(
        "doc_id = 203 OR doc_id >= 600"
    )
    assert {row[:2] for row in cluster_df.collect()} == {(203, CLEAN[203])}


def test_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
