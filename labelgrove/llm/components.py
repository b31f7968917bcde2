"""Connected components of an edge list, computed by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from labelgrove.plans.joins import lookup_join
from labelgrove.plans.limits import fits_broadcast
from labelgrove.plans.lineage import release, restage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its ``component_id``, the minimum id reachable over edges ``(a, b)``. Roots are omitted.

    Each iteration hooks every vertex onto its smallest neighbour and contracts the resulting trees to their roots. Two
    iterations at least halve the number of vertices that still have edges. Each iteration is materialised, and no data
    is collected per component.
    """
    edges = _orient_edges(edges)
    roots = edges.select(col("a").alias("id"), col("b").alias("component_id")).limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("id")).agg(
            F.min("b").alias("component_id")
        )
        roots = restage(roots, roots.select("id", "component_id").unionByName(parents))
        can_broadcast = fits_broadcast(roots)
        while True:
            next_roots = _map_to_roots(
                roots.withColumn("before", col("component_id")),
                "component_id",
                roots,
                can_broadcast,
            )
            roots = restage(
                roots,
                next_roots.selectExpr(
                    "id", "component_id", "component_id != before AS moved"
                ),
            )
            if roots.filter("moved").isEmpty():
                break
        edges = restage(
            edges,
            _orient_edges(
                _map_to_roots(
                    _map_to_roots(edges, "a", roots, can_broadcast),
                    "b",
                    roots,
                    can_broadcast,
                )
            ),
        )
    release(edges)
    return roots.select("id", "component_id")


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")


def _map_to_roots(
    df: DataFrame, id_column: str, roots: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Replace each id in ``id_column`` with its current parent in ``roots``, if it has one."""
    pointers = roots.select(
        col("id").alias(id_column), col("component_id").alias("next")
    )
    joined = lookup_join(
        df, pointers, [id_column], known_small=can_broadcast, match_nulls=False
    )
    return joined.withColumn(id_column, coalesce("next", id_column)).drop("next")
