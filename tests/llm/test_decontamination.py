from labelgrove.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows, physical_plan
from tests.llm import brute_force as direct
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOC_ROWS,
    make_article,
    make_paragraph,
    make_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = make_words(1, 25)
ITEMS = [
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:18])),
    (10, " ".join(QUESTION[5:18])),
    (11, "Ärger, im Büro?"),
    (12, "zzyzx"),
    (None, "nameless item"),
    (13, None),
    (14, "?!"),
]
TEXTS = [
    " ".join(QUESTION).upper(),
    "--".join(QUESTION[:10]),
    " ".join(QUESTION[:9]),
    " ".join([*QUESTION[:12], "gap", *QUESTION[13:]]),
    "So: Ärger im büro! ZZYZX",
    "ärger im Büro, Ärger im",
    "a nameless_item",
    *[
        " ".join([*make_words(2, offset), *QUESTION[3:14], "end"])
        for offset in (246, 247, 250, 255, 256, 505)
    ],
]


def assert_matches_brute_force(report_df, docs, items):
    actual = [
        (
            row.id,
            row.n_words,
            [position for span in row.spans for position in range(*span)],
            row.item_ids,
            row.n_hit,
        )
        for row in report_df.collect()
    ]
    expected = [(key, *direct.contamination(text, items)) for key, text in set(docs)]
    assert_same_rows(actual, [(*row, len(row[2])) for row in expected])


def test_contamination_report_matches_brute_force(docs_of, table, either_size):
    assert_matches_brute_force(
        find_contamination(docs_of(TEXTS), table(ITEMS, ITEMS_SCHEMA)),
        enumerate(TEXTS),
        ITEMS,
    )


def test_plan_has_one_broadcast_join_and_no_python_udfs(spark, table):
    docs = spark.range(5).selectExpr("id % 3 AS doc_id", "string(id) AS text")
    plan = physical_plan(find_contamination(docs, table(ITEMS, ITEMS_SCHEMA)))
    assert (
        plan.count("BroadcastHashJoin") == plan.count("Exchange hashpartitioning") == 1
    )
    assert "Python" not in plan


def test_edge_case_rows_are_reported_and_dropped_by_text(odd_docs, table, with_clashes):
    items = [
        (1, make_paragraph(4999, 12)),
        (2, make_article(102)),
        (3, make_article(104)),
    ]
    benchmark = with_clashes(table(items, ITEMS_SCHEMA))
    assert_matches_brute_force(
        find_contamination(odd_docs, benchmark),
        [row[:2] for row in EDGE_CASE_DOC_ROWS],
        items,
    )
    expected = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in EDGE_CASE_DOC_ROWS
        if not direct.contamination(row[1], items)[1]
    ]
    assert len(expected) == len(EDGE_CASE_DOC_ROWS) - 3
    assert_same_rows(drop_contaminated(odd_docs, benchmark), expected)


def test_span_removal_preserves_surrounding_text(docs_of, table, with_clashes):
    passage = ", ".join(QUESTION[:11])
    texts = [
        f"(Before É) {passage}.\nBetween; ZZYZX! After.",
        passage,
        "Clean, as is. ",
        None,
    ]
    cleaned_df = remove_contaminated_spans(
        with_clashes(docs_of(texts)), table(ITEMS, ITEMS_SCHEMA)
    )
    expected = ["(Before É) Between; After.", "", "Clean, as is. ", None]
    assert_same_rows(
        cleaned_df,
        [
            (i, text, "en", "a", *CONFLICTING_COLUMN_NAMES)
            for i, text in enumerate(expected)
        ],
    )


def test_handles_empty_tables(docs_of, table):
    assert find_contamination(docs_of([]), table(ITEMS, ITEMS_SCHEMA)).isEmpty()
    assert drop_contaminated(docs_of(TEXTS), table([], ITEMS_SCHEMA)).count() == len(
        TEXTS
    )
