import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from labelgrove.errors import LabelgroveError
from labelgrove.llm.mixing import cyclic_weights, plan_mix
from tests.helpers import as_tuples, assert_same_rows
from tests.llm import brute_force as direct
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, DOCS_SCHEMA, EDGE_CASE_DOC_ROWS

WEIGHTS = {"hot": 1, "mid": 2, "small": 3, "tiny": 3, None: 1}
SOURCES = (
    ["hot"] * 300
    + ["mid"] * 90
    + ["small"] * 45
    + ["tiny"] * 5
    + [None] * 40
    + ["unweighted"] * 20
)
SIZES = [doc_id * 7 % 23 for doc_id in range(len(SOURCES))]


@pytest.fixture(scope="module")
def docs(table):
    return table(
        [
            (doc_id, "w\t" * SIZES[doc_id], "en", source)
            for doc_id, source in enumerate(SOURCES)
        ],
        DOCS_SCHEMA,
    )


@pytest.fixture(scope="module")
def weights(table):
    edge_cases = [
        ("mid", 0.5),
        ("absent", 5),
        *[("unweighted", weight) for weight in (None, 0, -1, math.nan, math.inf)],
    ]
    return table([*WEIGHTS.items(), *edge_cases], "source string, weight double")


def test_mix_matches_queue_simulation(docs, weights, either_size):
    source_sizes = {
        name: sum(size for size, source in zip(SIZES, SOURCES) if source == name)
        for name in set(SOURCES)
    }
    targets = direct.targets(source_sizes, WEIGHTS, sum(SIZES), 3)
    assert (
        targets["small"] == 3 * source_sizes["small"]
        and targets["mid"] < 3 * source_sizes["mid"]
    )

    copies_df = docs.withColumn("epoch", explode(lit([0, 1, 2]))).filter("text != ''")
    shuffled = copies_df.orderBy(
        "epoch", xxhash64(lit(0), "epoch", "doc_id", xxhash64("text"))
    ).collect()
    schedule = []
    for source in WEIGHTS:
        queue = [row for row in shuffled if row.source == source]
        running_totals = accumulate(SIZES[row.doc_id] for row in queue)
        schedule += [
            (total / targets[source], source or "", row.doc_id, row.epoch)
            for row, total in zip(queue, running_totals)
        ]
    order = [copy[2:] for copy in sorted(schedule)]
    selected = [
        copy
        for copy, total in zip(order, accumulate(SIZES[doc_id] for doc_id, _ in order))
        if total <= sum(SIZES)
    ]

    mix = plan_mix(docs.repartition(5), weights)
    assert as_tuples(mix.documents().select("doc_id", "epoch", "position")) == [
        (*copy, position) for position, copy in enumerate(selected, 1)
    ]
    copy_counts = Counter(doc_id for doc_id, _ in selected)
    usage = [
        (
            doc_id,
            SIZES[doc_id],
            source_sizes[s],
            targets[s],
            copy_counts[doc_id] * SIZES[doc_id],
        )
        for doc_id, s in enumerate(SOURCES)
    ]
    assert_same_rows(
        mix.usage().select("id", "size", "source_size", "target", "taken"), usage
    )
    for source, target in targets.items():
        assert abs(
            sum(SIZES[doc_id] for doc_id, _ in selected if SOURCES[doc_id] == source)
            - target
        ) <= max(SIZES)


@pytest.mark.parametrize(("budget", "copies"), [(0, 0), (10**9, 2)])
def test_handles_zero_and_oversized_budgets(docs, weights, budget, copies):
    usage_df = (
        plan_mix(docs, weights, budget, max_epochs=2)
        .usage()
        .filter("size > 0 AND weight > 0")
    )
    assert {row.copies for row in usage_df.collect()} == {copies}


def test_cyclic_weights_order_sources_by_code_point_with_nulls_last(table, either_size):
    sources = ["", "Z", "a", "src10", "src2", "ｈ", "\U0001f344", None]
    docs = table([(source,) for source in sources * 2], "source string")
    assert_same_rows(cyclic_weights(docs, [1, 2, 3]), zip(sources, [1.0, 2.0, 3.0] * 3))


def test_mixes_edge_case_rows_and_preserves_input_columns(odd_docs):
    mixed_df = plan_mix(
        odd_docs, cyclic_weights(odd_docs, [1]), max_epochs=1
    ).documents()
    assert_same_rows(
        mixed_df.drop("position"),
        [
            (*row, *CONFLICTING_COLUMN_NAMES, 0)
            for row in EDGE_CASE_DOC_ROWS
            if direct.words(row[1])
        ],
    )
    assert mixed_df.filter("doc_id = 100").select("position").distinct().count() == 1


def test_handles_empty_input_and_rejects_zero_epochs(docs, weights):
    mix = plan_mix(docs.limit(0), cyclic_weights(docs.limit(0), [1, 2]))
    assert mix.documents().isEmpty() and mix.usage().isEmpty()
    with pytest.raises(LabelgroveError):
        plan_mix(docs, weights, max_epochs=0)
