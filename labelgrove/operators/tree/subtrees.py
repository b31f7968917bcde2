"""In-memory training of small subtrees, one task per cell, as in PLANET (Panda et al. 2009).

An unpruned tree has many deep levels with few rows each. A single shuffle replaces one query per level.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from labelgrove.features import CATEGORICAL_COL, NUMERIC_COL
from labelgrove.functions.arrays import to_list_array, list_array_to_matrix
from labelgrove.functions.impurity import Impurity
from labelgrove.operators.tree.gains import GAIN_DECIMALS, array_gains
from labelgrove.plans.lineage import shuffle_partitions

# Nodes at one depth are searched as a batch while their candidate splits have at most this many class counts.
_COUNTS_PER_SEARCH = 2**17


def grow_subtrees_in_tasks(
    df: DataFrame,
    open_nodes: DataFrame,
    criteria: Sequence[Impurity],
    max_depth: int | None,
) -> DataFrame:
    """Return all descendants of ``open_nodes`` in the level schema. The caller must check every cell's size first.

    Rows and nodes are cogrouped by ``depth`` and ``cell``.
    """
    level_schema = open_nodes.drop("depth").schema
    arrow_schema = to_arrow_schema(level_schema)

    def grow_cell_subtrees(patterns: pa.Table, nodes: pa.Table) -> pa.Table:
        splits, codes = _encode_patterns(patterns)
        # Drop the last element, which counts the pattern itself.
        sample_counts = list_array_to_matrix(patterns["counts"])[:, :-1]
        descendants = [arrow_schema.empty_table()]
        for node in nodes.to_pylist():
            sample, criterion = divmod(node["model_id"], len(criteria))
            counts = sample_counts.reshape(len(codes), -1, len(node["counts"]))[
                :, sample
            ]
            in_sample = counts.any(axis=1)
            levels = _grow_descendants(
                node["node_id"],
                splits,
                codes[in_sample],
                counts[in_sample],
                criteria[criterion],
                max_depth,
            )
            descendants += [
                level.append_column("model_id", pa.repeat(node["model_id"], len(level)))
                for level in levels
            ]
        return (
            pa.concat_tables(descendants, promote_options="permissive")
            .cast(arrow_schema)
            .combine_chunks()
        )

    # Set the partition count explicitly because Spark would size partitions by bytes rather than compute cost.
    num_partitions = shuffle_partitions(df.sparkSession)
    cells, nodes = (
        table.repartition(num_partitions, "depth", "cell").groupBy("depth", "cell")
        for table in (df, open_nodes)
    )
    return cells.cogroup(nodes).applyInArrow(grow_cell_subtrees, level_schema)


def _encode_patterns(patterns: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return one split per distinct value, in tie-breaking order, and each pattern's values as split indexes."""
    splits, codes = [], []
    for array_col, split_type in (
        (CATEGORICAL_COL, "category"),
        (NUMERIC_COL, "threshold"),
    ):
        for index in range(len(patterns[array_col][0])):
            values = pc.list_element(patterns[array_col], index)
            if split_type == "threshold":
                # Nulls fail every threshold, as negative infinity does; adding 0 normalizes -0.0 to 0.0.
                values = pc.add(values.fill_null(-np.inf), 0.0)
            distinct = values.unique().sort()
            codes.append(
                pc.index_in(values, distinct).to_numpy() + sum(map(len, splits))
            )
            splits.append(
                pa.table(
                    {
                        "feature_index": np.full(len(distinct), len(splits)),
                        split_type: distinct,
                    }
                )
            )
    empty_splits = pa.table(
        {"category": pa.array([], pa.string()), "threshold": pa.array([], pa.float64())}
    )
    return pa.concat_tables(
        [*splits, empty_splits], promote_options="permissive"
    ), np.column_stack(codes)


def _grow_descendants(
    root: str,
    splits: pa.Table,
    codes: np.ndarray,
    counts: np.ndarray,
    impurity: Impurity,
    max_depth: int | None,
) -> Iterator[pa.Table]:
    """Grow nodes at the same depth in batches, since most are too small to justify separate NumPy calls.

    Each node has a contiguous slice of ``candidates``, the splits inherited from its parent, and its rows' codes
    index into that slice. ``owners`` maps each candidate to its node.
    """
    features = splits["feature_index"].to_numpy()
    thresholds = splits["threshold"].to_numpy()
    splits = splits.combine_chunks()
    num_features = codes.shape[1]
    stack = [
        (
            np.array([root], object),
            np.zeros(len(splits), int),
            np.arange(len(splits)),
            codes,
            counts,
        )
    ]
    while stack:
        node_ids, owners, candidates, codes, counts = stack.pop()
        per_class = [
            _sum_counts_by_code(codes, class_counts, len(candidates))
            for class_counts in counts.T
        ]
        is_present = np.any(per_class, axis=0)
        owners, candidates, histogram = (
            owners[is_present],
            candidates[is_present],
            np.compress(is_present, per_class, axis=1),
        )
        is_first = np.diff(owners, prepend=-1) > 0
        node_ids = node_ids[owners[is_first]]
        owners = is_first.cumsum() - 1
        offsets = np.flatnonzero(is_first)

        # Each feature's counts sum to the node total, so one cumulative sum covers the thresholds of all features.
        totals = np.add.reduceat(histogram, offsets, axis=1) / num_features
        is_category = np.isnan(thresholds[candidates])
        parent_counts = totals.take(owners, axis=1)
        prefix_sums = (num_features * (totals.cumsum(axis=1) - totals)).take(
            owners, axis=1
        )
        at_or_above = (
            prefix_sums
            + (features[candidates] + 1) * parent_counts
            - histogram.cumsum(axis=1)
            + histogram
        )
        true_counts = np.where(is_category, histogram, at_or_above)
        gains = array_gains(impurity, parent_counts.T, true_counts.T)
        scores = np.where(
            np.isinf(thresholds[candidates]) | np.isnan(gains),
            0,
            np.rint(gains * 10**GAIN_DECIMALS),
        )
        max_indexes = np.flatnonzero(
            scores == np.maximum.reduceat(scores, offsets)[owners]
        )
        best = max_indexes[max_indexes.searchsorted(offsets)]

        # All true-branch children come first, followed by the false-branch children.
        sides = np.repeat([0, 1], len(best))
        best_per_child = np.tile(best, 2)
        child_ids = np.concatenate([node_ids + "0", node_ids + "1"])
        child_counts = np.hstack(
            [true_counts[:, best], totals - true_counts[:, best]]
        ).T.astype(np.int64)
        has_gain = scores[best_per_child] > 0
        if not has_gain.any():
            continue
        best_splits = splits.take(candidates[best_per_child])
        children = {
            "gain": gains[best_per_child],
            "side": sides,
            "node_id": child_ids,
            "counts": to_list_array(child_counts),
        }
        yield pa.table(
            dict(zip(best_splits.column_names, best_splits.columns, strict=True))
            | children
        ).filter(has_gain)
        if len(node_ids[0]) == max_depth:
            continue

        code_map = is_present.cumsum() - 1
        row_nodes = owners[code_map[codes[:, 0]]]
        row_splits = best[row_nodes]
        row_codes = code_map[
            codes[np.arange(len(codes)), features[candidates[row_splits]]]
        ]
        is_false = np.where(
            is_category[row_splits], row_codes != row_splits, row_codes < row_splits
        )
        is_open = (has_gain & (np.count_nonzero(child_counts, axis=1) > 1))[
            row_nodes + is_false * len(best)
        ]
        if histogram.size > _COUNTS_PER_SEARCH:
            for branch_ids, mask in zip(
                np.split(child_ids, 2),
                (is_open & ~is_false, is_open & is_false),
                strict=True,
            ):
                if mask.any():
                    stack.append(
                        (
                            branch_ids,
                            owners,
                            candidates,
                            code_map.take(codes[mask]),
                            counts[mask],
                        )
                    )
        elif is_open.any():
            child_codes = code_map.take(codes[is_open])
            child_codes += is_false[is_open, None] * len(candidates)
            owners_and_candidates = np.append(owners, owners + len(best)), np.tile(
                candidates, 2
            )
            stack.append(
                (child_ids, *owners_and_candidates, child_codes, counts[is_open])
            )


def _sum_counts_by_code(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """For each of the ``size`` codes, sum the counts of the rows that contain it."""
    nonzero_rows = np.flatnonzero(counts)
    weights = np.repeat(counts[nonzero_rows].astype(np.float64), codes.shape[1])
    return np.bincount(codes.take(nonzero_rows, axis=0).ravel(), weights, size)
