"""Exact similarity matching within document neighbourhoods, using tasks of bounded size.

A *tile* is the set of documents that one task compares exhaustively. Most neighbourhoods fit in a single tile. Larger
ones are hash-partitioned into blocks, and comparing every pair of blocks would be quadratic. However, a neighbourhood
is large because its documents share a *core* of shingles, which allows most cross-block pairs to be pruned:

- Documents already known to be connected to the most central document need not be compared with each other.
- Any other pair can match only if it shares a non-core shingle, or if both documents contain enough of the core.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from labelgrove.llm.batches import as_numpy, iter_slices
from labelgrove.llm.shingles import (
    PROFILE_TYPE,
    SimilarityConfig,
    cluster_by_jaccard,
    compute_core_profiles,
    compute_shingle_sets,
)
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import stage

_MEMBERS_PER_ANCHOR = 4
# A "stray" is a document not yet known to be connected to the most central document. It must be compared with every
# "partner" (candidate match) in its group.
_PAIR_ROLES = ("stray", "partner")


def link_neighbours(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all similar documents in a neighbourhood: a few per document, not all pairs.

    ``texts`` has one ``text`` per ``id``. ``members`` has columns ``home``, ``id`` and ``n_shingles``.
    """
    groups = members.select(xxhash64("home").alias("group"), "id", "n_shingles")
    block_results = _compare(
        texts, _build_intra_block_tiles(groups, similarity), similarity
    )
    edges = block_results.select("a", "b")
    profiles = block_results.filter("profile IS NOT NULL").select(
        "group", "a", "b", "profile.*"
    )
    if profiles.isEmpty():
        return edges

    centres = stage(
        profiles.groupBy("group").agg(F.max(struct("reach", "a", "b")).alias("centre"))
    )
    # Two documents' overlaps with the core give a lower bound on their intersection, which can prove a match.
    matches_centre = col("reach") + col("centre.reach") >= col("sure_from")
    with_centre = stage(lookup_join(profiles, centres, ["group"], match_nulls=False))
    flagged = with_centre.withColumns(
        {"id": col("a"), "stray": ~matches_centre & (col("b") != col("centre.b"))}
    )
    candidates = stage(
        _group_by_rare_shingle(flagged).unionByName(
            _find_core_match_candidates(flagged, similarity)
        )
    )
    cross_block_results = _compare(
        texts, _build_cross_block_tiles(candidates, similarity), similarity
    )
    return edges.union(
        with_centre.filter(matches_centre).select("a", "centre.a")
    ).union(cross_block_results.select("a", "b"))


def _block_count(condition: Column, similarity: SimilarityConfig) -> Column:
    """Build an aggregate for the number of blocks needed to hold a group's rows that satisfy ``condition``."""
    total_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(
            count_if(condition) / similarity.block_documents,
            total_shingles / similarity.block_shingles,
        )
    )


def _assign_block(count_column: str) -> Column:
    return pmod(xxhash64("id"), col(count_column))


def _all_block_ids(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _build_intra_block_tiles(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one tile per block. A few *anchor* documents are replicated to all of a group's blocks to define its core."""
    block_counts = groups.groupBy("group").agg(
        _block_count(lit(True), similarity).alias("blocks")
    )
    is_anchor = pmod(xxhash64("group", "id"), col("blocks") * _MEMBERS_PER_ANCHOR) == 0
    tile_ids = when(is_anchor, _all_block_ids("blocks")).otherwise(
        array(_assign_block("blocks"))
    )
    needs_profile = (col("blocks") > 1) & (col("tile") == _assign_block("blocks"))
    return (
        lookup_join(
            groups,
            stage(block_counts.filter("blocks > 1")),
            ["group"],
            match_nulls=False,
        )
        .fillna(1, "blocks")
        .withColumn("tile", explode(tile_ids))
        .select(
            "group",
            "tile",
            "id",
            is_anchor.alias("anchor"),
            needs_profile.alias("profiled"),
        )
    )


def _group_by_rare_shingle(members: DataFrame) -> DataFrame:
    """Build subgroups of documents that share a non-core shingle with a ``stray``, keyed by group and smallest id."""
    postings = members.select(
        "group", "id", "n_shingles", "stray", explode("rare").alias("shingle")
    )
    shingle_aggs = xxhash64("group", F.min("id")).alias("subgroup"), expr(
        "count(*) > 1 AND any(stray) AS open"
    )
    shared_shingles = stage(
        postings.groupBy("group", "shingle").agg(*shingle_aggs).filter("open")
    )
    candidates = lookup_join(
        postings, shared_shingles, ["group", "shingle"], "inner", match_nulls=False
    )
    return candidates.selectExpr(
        "subgroup AS group", "id", "n_shingles", "stray", "true AS partner"
    ).distinct()


def _find_core_match_candidates(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Flag each group's ``stray`` documents that could match on core shingles alone, and their candidate partners."""
    numerator, denominator = similarity.threshold.as_integer_ratio()
    scaled_size = col("n_shingles") * numerator
    candidates = members.filter(
        col("reach") >= floor(scaled_size / denominator) * numerator
    )
    bounds = candidates.groupBy("group").agg(
        F.min(scaled_size).alias("least"), expr("max(IF(stray, reach, -1)) AS most")
    )
    role_flags = {
        "stray": col("stray") & (col("reach") >= col("least")),
        "partner": scaled_size <= col("most"),
    }
    flagged = lookup_join(
        candidates, stage(bounds), ["group"], match_nulls=False
    ).withColumns(role_flags)
    return flagged.select("group", "id", "n_shingles", *role_flags)


def _build_cross_block_tiles(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one tile for each (``stray`` block, ``partner`` block) pair in a group."""
    count_aggs = [
        _block_count(col(role), similarity).alias(f"{role}s") for role in _PAIR_ROLES
    ]
    block_counts = stage(
        groups.groupBy("group").agg(*count_aggs).filter("strays > 0 AND partners > 0")
    )
    row_tiles = transform(
        _all_block_ids("partners"),
        lambda block: _assign_block("strays") * col("partners") + block,
    )
    column_tiles = transform(
        _all_block_ids("strays"),
        lambda block: block * col("partners") + _assign_block("partners"),
    )
    tile_ids = array_union(
        *[
            when(col(role), ids).otherwise(array())
            for role, ids in zip(_PAIR_ROLES, (row_tiles, column_tiles))
        ]
    )
    return (
        lookup_join(groups, block_counts, ["group"], "inner", match_nulls=False)
        .select("group", explode(tile_ids).alias("tile"), "id")
        .withColumns({"anchor": lit(False), "profiled": lit(False)})
    )


def _compare(
    texts: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each tile's texts, linking each document ``a`` to ``b``, its cluster's first anchor or else smallest id."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("anchor", "descending"), ("id", "ascending")])
        tile_texts = tile["text"].combine_chunks()
        needs_profile = as_numpy(tile["profiled"])
        shingle_sets = [
            shingles
            for batch in iter_slices(tile_texts)
            for shingles in compute_shingle_sets(
                tile_texts[batch], similarity.shingle_words
            )
        ]
        cluster_ids = cluster_by_jaccard(shingle_sets, similarity.threshold)
        profiles = compute_core_profiles(
            shingle_sets,
            np.count_nonzero(tile["anchor"]),
            needs_profile,
            similarity.threshold,
        )
        edges = pa.table(
            {
                "group": tile["group"],
                "a": tile["id"],
                "b": tile["id"].take(cluster_ids),
                "profile": profiles,
            }
        )
        return edges.filter(
            needs_profile | (cluster_ids != np.arange(len(cluster_ids)))
        )

    schema = tiles.selectExpr(
        "group", "id AS a", "id AS b", f"CAST(NULL AS {PROFILE_TYPE}) AS profile"
    ).schema
    tiled_docs = lookup_join(texts, stage(tiles), ["id"], "inner", match_nulls=False)
    return stage(
        tiled_docs.groupBy("group", "tile").applyInArrow(
            cluster_tile, schema.toNullable()
        )
    )
