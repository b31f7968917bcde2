"""A single depth level in level-wise tree training.

Rows are not duplicated per tree. They are assigned to numbered *cells*, and nodes from different trees share a cell
if they are reached by the same splits. Trees trained on related samples and criteria mostly agree near the root,
where nearly all the work is, so they share most of their count aggregation (Blockeel and Struyf 2002).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from labelgrove.features import Features
from labelgrove.functions.sql import array_sql
from labelgrove.operators.tree.nodes import ROOT_ID, SPLIT_COLUMNS, branch_sql
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.limits import collect_if_small, fits_broadcast
from labelgrove.plans.lineage import local_table, stage

# A level has one row per node: the split applied to its parent's cell, the side of that split, and the node itself.
_LEVEL_COLUMNS = {
    "parent_cell": "bigint",
    "feature_index": "int",
    "category": "string",
    "threshold": "double",
    "side": "int",
    "gain": "double",
    "model_id": "bigint",
    "node_id": "string",
    "counts": "array<bigint>",
    "is_open": "boolean",
    "cell_size": "bigint",
    "is_larger": "boolean",
    "cell": "bigint",
}
_ROUTING_COLUMNS = ("parent_cell", *SPLIT_COLUMNS, "side")


@dataclass(frozen=True)
class Level:
    """The nodes at one depth: ``collected`` to the driver if there are few, otherwise a staged ``table``."""

    collected: list[dict] | None
    table: DataFrame | None = None
    needs_shuffle: bool = False

    @classmethod
    def of_roots(cls, root_counts: list[list[int]], num_patterns: int) -> Level:
        root = {
            "node_id": ROOT_ID,
            "is_open": True,
            "cell_size": num_patterns,
            "cell": 0,
        }
        return cls(
            [
                root | {"model_id": model_id, "counts": counts}
                for model_id, counts in enumerate(root_counts)
            ]
        )

    def split_by(self, best_splits: DataFrame) -> Level:
        """Build the next level from the best splits of this one."""
        child_counts_sql = "array(true_counts, zip_with(counts, true_counts, (whole, part) -> whole - part))"
        children = best_splits.selectExpr(
            "*", f"posexplode({child_counts_sql}) AS (side, own)"
        ).selectExpr(
            "cell AS parent_cell",
            *SPLIT_COLUMNS,
            "side",
            "gain",
            "model_id",
            "concat(node_id, side) AS node_id",
            "own AS counts",
            "size(array_remove(own, 0L)) > 1 AS is_open",
            "IF(side = 0, true_size, cell_size - true_size) AS cell_size",
            "IF(side = 0, 2 * true_size > cell_size, 2 * true_size < cell_size) AS is_larger",
        )
        collected = collect_if_small(children) if self.table is None else None
        if collected is None:
            # Each window partition has at most one row per model.
            indexed = children.repartition(*_ROUTING_COLUMNS).withColumn(
                "cell", monotonically_increasing_id()
            )
            table = stage(
                indexed.withColumn(
                    "cell", F.min("cell").over(Window.partitionBy(*_ROUTING_COLUMNS))
                )
            )
            return Level(
                None, table, needs_shuffle=not fits_broadcast(table.filter("is_open"))
            )
        cells = {}
        return Level(
            [
                row.asDict()
                | {"cell": cells.setdefault(row[: len(_ROUTING_COLUMNS)], len(cells))}
                for row in collected
            ]
        )

    def open_nodes(self, max_patterns: int) -> tuple[Level | None, Level | None]:
        """Split the open nodes into those with ``cell_size <= max_patterns`` and the rest. An empty group is None."""

        def filter_by_size(is_small: bool) -> Level | None:
            if self.table is not None:
                table = self.table.filter(
                    col("is_open") & ((col("cell_size") <= max_patterns) == is_small)
                )
                return None if table.isEmpty() else replace(self, table=table)
            nodes = [
                n
                for n in self.collected
                if n["is_open"] and (n["cell_size"] <= max_patterns) == is_small
            ]
            return Level(nodes) if nodes else None

        return filter_by_size(True), filter_by_size(False)

    def join(self, df: DataFrame, key: str, *columns: str) -> DataFrame:
        """Inner join ``df`` on ``key`` to the distinct values of the given node columns."""
        if self.table is not None:
            nodes = self.table.select(key, *columns).distinct()
            return lookup_join(
                df, nodes, [key], "inner", known_small=not self.needs_shuffle
            )
        values_by_key = [
            [] for _ in range(max(node[key] for node in self.collected) + 1)
        ]
        for node in self.collected:
            values = {name: node[name] for name in columns}
            if values not in values_by_key[node[key]]:
                values_by_key[node[key]].append(values)
        lookup_sql = array_sql(
            values_by_key, f"array<struct<{_level_schema(columns)}>>"
        )
        return df.selectExpr("*", f"inline(get({lookup_sql}, int({key})))")

    def receive(self, df: DataFrame, features: Features) -> DataFrame:
        """Route rows from the parent level to this level's cells, once for each split of their current cell."""
        joined = self.join(
            df.withColumnRenamed("cell", "parent_cell"), *_ROUTING_COLUMNS, "cell"
        )
        return joined.filter(f"side = {branch_sql(features, *SPLIT_COLUMNS)}").select(
            df.columns
        )

    def smaller_sides(self, df: DataFrame, features: Features) -> DataFrame:
        """Route rows like ``receive``, but give the larger side of a split its sibling's rows with negated counts."""
        joined = self.join(
            df.withColumnRenamed("cell", "parent_cell"),
            *_ROUTING_COLUMNS,
            "cell",
            "is_larger",
        )
        smaller_side_df = joined.filter(
            f"(side = {branch_sql(features, *SPLIT_COLUMNS)}) != is_larger"
        )
        signed_counts = expr(
            "IF(is_larger, transform(counts, count -> -count), counts)"
        )
        return smaller_side_df.withColumn("counts", signed_counts).select(df.columns)


def union_levels(spark: SparkSession, levels: list[Level]) -> DataFrame:
    """Union the nodes of the given levels into one DataFrame."""
    collected = [
        [node.get(name) for name in _LEVEL_COLUMNS]
        for level in levels
        for node in level.collected or []
    ]
    staged = [level.table for level in levels if level.table is not None]
    return reduce(
        DataFrame.unionByName,
        staged,
        local_table(spark, collected, _level_schema(_LEVEL_COLUMNS)),
    )


def _level_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {_LEVEL_COLUMNS[name]}" for name in columns)
