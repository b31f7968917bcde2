import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from labelgrove.errors import LabelgroveError
from labelgrove.llm import neighbourhoods
from labelgrove.llm.chosen_path import ForestParams
from labelgrove.llm.components import connected_components
from labelgrove.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from labelgrove.llm.shingles import sketch
from tests.helpers import assert_same_rows
from tests.llm import brute_force as direct
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_DOC_ROWS,
    EDGE_CASE_TEXTS,
    make_words,
)


def edited(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Return variants above and below the threshold, a transitive chain, a shared passage, duplicates and short texts."""
    chain = make_words(2, 400)
    corpus = [edited(make_words(1, 150), seed % 7, seed) for seed in range(150)]
    corpus += [" ".join(chain[start : start + 104]) for start in range(0, 290, 10)]
    corpus += [
        " ".join(make_words(3, 60) + make_words(100 + seed, 40)) for seed in range(80)
    ]
    corpus += [
        "Same  TEXT\there",
        "same text here",
        "same text",
        "text same",
        "É a",
        "é a",
        "",
        None,
    ] * 3
    random.Random(0).shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(0.85, leaf_size=3, block_documents=20),
        SimilarityConfig(0.5, block_shingles=6000),
    ],
    ids=["default", "deep-trees-and-small-blocks", "low-threshold"],
)
def test_groups_match_brute_force(docs_of, texts, similarity):
    expected = direct.near_duplicates(dict(enumerate(texts)), similarity.threshold)
    assert_same_rows(find_near_duplicates(docs_of(texts), similarity), expected)


def test_groups_match_brute_force_without_broadcast(docs_of, texts, as_if_huge):
    expected = direct.near_duplicates(dict(enumerate(texts[:40])), Fraction(4, 5))
    assert_same_rows(find_near_duplicates(docs_of(texts[:40])), expected)


def test_matches_all_pairs_at_threshold_and_none_below(docs_of):
    # Each pair shares 85 of 100 shingles for even seeds, and 84 for odd seeds.
    texts = [
        " ".join(make_words(seed, 104)[:n_words])
        for seed in range(1000)
        for n_words in (104, 89 - seed % 2)
    ]
    dropped_df = find_near_duplicates(docs_of(texts), SimilarityConfig(0.85)).filter(
        "NOT kept"
    )
    assert_same_rows(
        dropped_df.select("id", "component_id"),
        [(doc_id + 1, doc_id) for doc_id in range(0, 2000, 4)],
    )


def test_large_near_duplicate_cluster_takes_linear_work_in_bounded_tiles(
    docs_of, monkeypatch
):
    def compare_spy(texts, tiles, similarity):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("group", "tile").count().collect()
        )
        return original_compare(texts, tiles, similarity)

    tile_sizes = []
    original_compare = neighbourhoods._compare
    monkeypatch.setattr(neighbourhoods, "_compare", compare_spy)
    # About half of the variants match the original, which comes last; the rest fall just below the threshold.
    texts = [
        *(edited(make_words(1, 200), 8 - seed % 8, seed) for seed in range(2000)),
        edited(make_words(1, 200), 0, 0),
    ]
    groups_df = find_near_duplicates(
        docs_of(texts), SimilarityConfig(block_documents=100)
    )
    shingle_sets = list(map(direct.shingles, texts))
    assert groups_df.filter("kept").count() == 1 + sum(
        5 * len(s & shingle_sets[-1]) < 4 * len(s | shingle_sets[-1])
        for s in shingle_sets
    )
    assert max(tile_sizes) <= 200 and sum(tile_sizes) < 2 * 2000


def with_stock_edits(seed):
    """Replace, insert and delete words in one of two base texts, using a small edit pool so variants share edits."""
    rng = random.Random(seed)
    words = make_words(seed % 5 // 4, 90)
    for index in sorted(rng.sample(range(3, 90, 9), rng.randint(1, 5)), reverse=True):
        words[index : index + rng.randint(0, 2)] = rng.choices(
            "xy", k=rng.randint(0, 1)
        )
    return " ".join(words[: rng.choice([60, 75, 99, 99])])


def excerpt_or_copy(seed):
    """Return an excerpt or a near-duplicate. Excerpt pairs match only on the group's common shingles."""
    return (
        " ".join(make_words(1, 200)[seed // 2 * 15 :][: 30 + seed % 2])
        if seed < 24
        else edited(make_words(1, 200), 1, seed)
    )


@pytest.mark.parametrize(
    ("variant", "threshold"),
    [(with_stock_edits, 0.85), (with_stock_edits, 0.7), (excerpt_or_copy, 0.8)],
)
def test_preserves_connectivity_across_neighbourhood_blocks(table, variant, threshold):
    texts = {doc_id: variant(doc_id) for doc_id in range(400)}
    expected = direct.near_duplicates(texts, SimilarityConfig(threshold).threshold)
    members_df = table(
        [(0, doc_id, size) for doc_id, size, *_ in expected],
        "home bigint, id bigint, n_shingles bigint",
    )
    similarity = SimilarityConfig(threshold, block_documents=25)
    edges_df = neighbourhoods.link_neighbours(
        table(texts.items(), "id bigint, text string"), members_df, similarity
    )
    assert direct.components(texts, edges_df.collect()) == {
        doc_id: root for doc_id, _, root, _ in expected
    }


def test_handles_edge_case_rows(odd_docs, table, with_clashes):
    extra_rows = [
        (7, EDGE_CASE_TEXTS[-1] + " the end", None, None),
        (8, "", "en", "a"),
        (None, EDGE_CASE_DOC_ROWS[-3][1], "en", "a"),
    ]
    docs = odd_docs.union(with_clashes(table(extra_rows, DOCS_SCHEMA)))
    shingle_counts = [
        (doc_id, len(direct.shingles(text)))
        for doc_id, text, *_ in EDGE_CASE_DOC_ROWS + extra_rows
    ]
    expected = [
        (doc_id, count, 6 if doc_id == 7 else doc_id, doc_id != 7)
        for doc_id, count in shingle_counts
    ]
    assert_same_rows(find_near_duplicates(docs), expected)
    assert_same_rows(
        drop_near_duplicates(docs),
        {
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in EDGE_CASE_DOC_ROWS + extra_rows[1:]
        },
    )


def test_handles_skewed_ids(docs_of, spark):
    docs = docs_of(edited(make_words(1, 100), 1, seed) for seed in range(3))
    duplicates_df = spark.range(30_000).select(
        lit(2), lit(docs.collect()[2].text), lit("en"), lit("a")
    )
    shared_id_df = spark.range(30_000).selectExpr(
        "3", "string(id div 2)", "'en'", "'a'"
    )
    counts_df = (
        find_near_duplicates(docs.union(duplicates_df).union(shared_id_df))
        .groupBy("id", "component_id")
        .count()
    )
    assert_same_rows(counts_df, [(0, 0, 1), (1, 0, 1), (2, 0, 30_001), (3, 3, 30_000)])


def test_texts_with_shared_id_are_deduplicated_independently(table):
    text_a, text_b, text_c = (" ".join(make_words(seed, 104)) for seed in range(3))
    kept_rows = [(7, text_a), (7, text_b), (7, text_b), (7, None), (9, text_c)]
    docs = table(
        [*kept_rows, (9, text_a), (11, edited(text_b.split(), 1, 0))],
        "doc_id bigint not null, text string",
    )
    expected = [
        (doc_id, len(direct.shingles(text)), doc_id, True) for doc_id, text in kept_rows
    ]
    assert_same_rows(
        find_near_duplicates(docs), [*expected, (9, 100, 7, False), (11, 100, 7, False)]
    )
    assert_same_rows(drop_near_duplicates(docs), set(kept_rows))


def test_groups_match_brute_force_with_skewed_ids(table, texts):
    texts = dict(enumerate(dict.fromkeys(texts)))
    ids = {index: max(index, len(texts) // 3) for index in texts}
    expected_groups = direct.near_duplicates(texts, Fraction(4, 5))
    docs = table(zip(ids.values(), texts.values()), "doc_id bigint, text string")
    groups_df = find_near_duplicates(docs, SimilarityConfig(block_documents=20))
    assert_same_rows(
        groups_df,
        [
            (ids[index], size, ids[root], kept)
            for index, size, root, kept in expected_groups
        ],
    )


def test_handles_string_ids_and_empty_input(table):
    docs = table(
        [("b", "one text"), ("a", "One text"), ("c", "another")],
        "doc_id string, text string",
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [
        "a",
        "c",
    ]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_connected_components_on_long_path_star_and_duplicate_edges(table):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (300, 301),
        (301, 300),
        (302, 302),
    ]
    expected = direct.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(table(edges, "a bigint, b bigint"))
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_signature_agreement_matches_independent_permutations():
    texts = pa.array(
        [
            " ".join(make_words(seed, 104)[:n_words])
            for seed in range(1000)
            for n_words in (104, 84)
        ]
    )
    signatures = np.array(sketch(texts, width=5, seed=0).field("signature").to_pylist())
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.1)


def test_forest_uses_minimum_trees_for_target_recall():
    forest = ForestParams.for_recall(0.85, 0.9999)
    assert (
        ForestParams(forest.trees - 1, forest.ways, forest.tokens).recall(0.85)
        < 0.9999
        <= forest.recall(0.85)
    )
    assert forest.recall(0.85, depth=1) > 1 - 1e-9
    with pytest.raises(LabelgroveError):
        SimilarityConfig(0)
