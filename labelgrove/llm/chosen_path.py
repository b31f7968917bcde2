"""Trees for the chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018), built level by level.

Each node hashes its path to select a few MinHash signature positions, then partitions its documents into child nodes
by their tokens at those positions. The split is repeated with different positions, so a similar pair is expected to
collide in at least one child, while dissimilar documents are quickly separated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from labelgrove.errors import LabelgroveError
from labelgrove.functions.sql import sum_sql
from labelgrove.llm.shingles import SIGNATURE_LENGTH
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import stage, stage_result, temporary_work

MAX_DEPTH = 8

# Expected number of a node's children shared by a pair at the threshold. With a value of 1, most shared paths end
# early, and ten times as many trees are needed to compensate.
_SHARED_CHILDREN = 1.5
_SAMPLED_POSITIONS = 32
_MAX_TOKENS = 8
_MAX_TREES = 1000


@dataclass(frozen=True)
class ForestParams:
    """The number of independent ``trees``, splits per node (``ways``) and signature ``tokens`` per split."""

    trees: int
    ways: int
    tokens: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> ForestParams:
        """Return the smallest forest that achieves ``recall`` at ``MAX_DEPTH`` for pairs at the threshold."""
        tokens = max(
            n for n in range(1, _MAX_TOKENS + 1) if n == 1 or threshold**n >= 0.5
        )
        ways = math.ceil(_SHARED_CHILDREN / threshold**tokens)
        for trees in range(1, _MAX_TREES + 1):
            if (forest := cls(trees, ways, tokens)).recall(threshold) >= recall:
                return forest
        raise LabelgroveError(
            f"a recall of {recall} is out of reach at similarity {threshold}"
        )

    def recall(self, similarity: float, depth: int = MAX_DEPTH) -> float:
        """Return the probability that two documents share a node at ``depth``, accounting for MinHash variance."""
        n_matches = np.arange(SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [math.comb(SIGNATURE_LENGTH, count) for count in n_matches], float
        )
        match_pmf = (
            binomial_coeffs
            * similarity**n_matches
            * (1 - similarity) ** (SIGNATURE_LENGTH - n_matches)
        )
        collision_prob = np.ones(len(n_matches))
        for _ in range(depth):
            collision_prob = (
                1
                - (1 - collision_prob * (n_matches / SIGNATURE_LENGTH) ** self.tokens)
                ** self.ways
            )
        return float(match_pmf @ (1 - (1 - collision_prob) ** self.trees))

    def neighbourhoods(self, sketches: DataFrame, leaf_size: int) -> DataFrame:
        """Return candidate groups to compare: the group key ``home`` and each member's ``id`` and ``n_shingles``.

        ``sketches`` has ``id``, ``n_shingles`` and ``signature``. A node becomes a leaf when it has at most
        ``leaf_size`` documents, reaches ``MAX_DEPTH``, or its documents are too similar for a split to separate them.
        Overlapping leaves are merged under their minimum id, so a group found by all trees is compared only once.
        """
        frontier = sketches.withColumn(
            "node", explode(sequence(lit(1).cast("bigint"), lit(self.trees)))
        )
        leaves = []
        with temporary_work():
            for depth in range(1, MAX_DEPTH + 1):
                splits = frontier.withColumn(
                    "way", explode(lit(list(range(self.ways))))
                )
                children = splits.select(
                    self._child().alias("node"), "id", "n_shingles"
                )
                nodes = children.groupBy("node").agg(
                    F.count("*").alias("size"), F.min("id").alias("home")
                )
                members = stage(
                    lookup_join(
                        children,
                        stage(nodes.filter("size > 1")),
                        ["node"],
                        "inner",
                        match_nulls=False,
                    )
                )
                oversized = members.filter(col("size") > leaf_size).select("id", "node")
                if (
                    depth == MAX_DEPTH
                    or oversized.isEmpty()
                    or (splittable := self._mixed_nodes(sketches, oversized)).isEmpty()
                ):
                    leaves.append(members)
                    break
                leaves.append(
                    lookup_join(
                        members, splittable, ["node"], "left_anti", match_nulls=False
                    )
                )
                members_to_split = stage(
                    lookup_join(
                        oversized, splittable, ["node"], "left_semi", match_nulls=False
                    )
                )
                frontier = lookup_join(
                    sketches, members_to_split, ["id"], "inner", match_nulls=False
                )

            groups = stage(
                reduce(DataFrame.unionByName, leaves)
                .select("home", "id", "n_shingles")
                .distinct()
            )
            # A dense cluster has many leaves with different minimum ids. Remap each to its members' minimum group key.
            with_min_key = groups.withColumn(
                "least", F.min("home").over(Window.partitionBy("id"))
            )
            key_mapping = stage(
                with_min_key.groupBy("home")
                .agg(F.min("least").alias("least"))
                .filter("least < home")
            )
            remapped = lookup_join(groups, key_mapping, ["home"], match_nulls=False)
            return stage_result(
                remapped.select(
                    coalesce("least", "home").alias("home"), "id", "n_shingles"
                ).distinct()
            )

    def _mixed_nodes(self, sketches: DataFrame, members: DataFrame) -> DataFrame:
        """Return the nodes where splitting is expected to cut the number of candidate pairs by more than half.

        Each token gets a random sign, so the squared mean sign at a position estimates the mean similarity in a node.
        """
        mean_signs = [
            f"avg(bit_count(signature[{position}]) % 2 * 2 - 1)"
            for position in range(_SAMPLED_POSITIONS)
        ]
        similarity = (
            expr(sum_sql([f"pow({sign}, 2)" for sign in mean_signs]))
            / _SAMPLED_POSITIONS
        )
        by_node = lookup_join(
            sketches, members, ["id"], "inner", match_nulls=False
        ).groupBy("node")
        pair_ratios = by_node.agg((self.ways * similarity**self.tokens).alias("share"))
        return stage(pair_ratios.filter("share < 0.5").select("node"))

    def _child(self) -> Column:
        positions = [
            pmod(F.hash("node", "way", lit(i)), lit(SIGNATURE_LENGTH))
            for i in range(self.tokens)
        ]
        return xxhash64(
            "node", "way", *[get("signature", position) for position in positions]
        )
