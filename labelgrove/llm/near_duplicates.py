"""Near-duplicate detection using a Chosen Path similarity join over MinHash signatures.

A single scan sketches every text, and documents with identical shingle sets are deduplicated. The ``chosen_path`` trees
then shuffle only ids. A text is shuffled only if it shares a leaf with another: each task compares a neighbourhood
exhaustively on full shingle sets and returns a spanning forest of the matches rather than every matching pair.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, xxhash64

from labelgrove.functions.sql import column
from labelgrove.llm.batches import batch_udf, by_slice, sanitize_utf8
from labelgrove.llm.chosen_path import ForestParams
from labelgrove.llm.columns import semi_join, anti_join
from labelgrove.llm.components import connected_components
from labelgrove.llm.neighbourhoods import link_neighbours
from labelgrove.llm.shingles import SKETCH_TYPE, SimilarityConfig, sketch
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import stage, stage_result, temporary_work


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return ``id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each input row.

    Rows with the same id and text count as one document. Different texts that share an id are compared as separate
    documents; if a component has several under its smallest id, the text hash decides which one is kept. Rows with no
    words or a null id never match, so they are always kept.
    """
    return _flag_near_duplicates(docs, similarity, id_column, text).drop("version")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return the original rows that ``find_near_duplicates`` marks as kept, deduplicated by id and text."""
    flagged = _flag_near_duplicates(docs, similarity, id_column, text)
    join_keys = {"id": column(id_column), "version": _text_version_key(text)}
    retained = anti_join(docs, join_keys, flagged.filter("NOT kept"))
    duplicate_keys = stage(
        flagged.filter("kept").groupBy(*join_keys).count().filter("count > 1")
    )
    if duplicate_keys.isEmpty():
        return retained
    return anti_join(retained, join_keys, duplicate_keys).union(
        semi_join(retained, join_keys, duplicate_keys).dropDuplicates([id_column, text])
    )


def _text_version_key(text_column: str) -> Column:
    """Hash the text to distinguish different texts that share an id."""
    return xxhash64(sanitize_utf8(text_column))


def _flag_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Compute the ``find_near_duplicates`` result with an extra ``version`` column."""
    key_columns = column(id_column).alias("id"), _text_version_key(text_column).alias(
        "version"
    )
    texts = docs.select(*key_columns, sanitize_utf8(text_column).alias("text"))
    sketch_fn = partial(
        by_slice, partial(sketch, width=similarity.shingle_words, seed=similarity.seed)
    )
    sketched = texts.withColumn(
        "sketch", batch_udf(sketch_fn, SKETCH_TYPE)("text")
    ).select("id", "version", "sketch.*")
    with temporary_work():
        sketches = stage(sketched)
        with_id = sketches.filter("id IS NOT NULL")
        id_aggs = expr("count(*) AS n_rows"), expr(
            "min(version) = max(version) AS agree"
        )
        duplicate_ids = stage(with_id.groupBy("id").agg(*id_aggs).filter("n_rows > 1"))
        doc_key, component_id = col("id"), col("component_id")
        if not duplicate_ids.filter("NOT agree").isEmpty():
            # The composite key sorts by id first, so a component's smallest key contains its smallest id. A plain id
            # is cheaper to shuffle, so it is used unless an id maps to several texts. The cast makes the fields
            # nullable, as they are in a stored table.
            doc_key, component_id = (
                struct("id", "version").cast(sketches.select("id", "version").schema),
                component_id["id"],
            )
            duplicate_ids = stage(
                with_id.groupBy(doc_key.alias("id")).count().filter("count > 1")
            )
        candidates, texts = with_id.filter("n_shingles > 0").withColumn(
            "id", doc_key
        ), texts.withColumn("id", doc_key)
        if not duplicate_ids.isEmpty():
            candidates, texts = stage(
                _deduplicate_by_id(candidates, duplicate_ids)
            ), _deduplicate_by_id(texts, duplicate_ids)

        components = _find_duplicate_components(
            candidates.drop("version"), texts.drop("version"), similarity
        )
        keyed_rows = sketches.select(
            "id", "version", "n_shingles", doc_key.alias("key")
        )
        labelled = lookup_join(
            keyed_rows,
            components.withColumnRenamed("id", "key"),
            ["key"],
            match_nulls=False,
        )
        result_columns = {
            "component_id": coalesce(component_id, "id"),
            "kept": isnull("component_id"),
        }
        return stage_result(labelled.withColumns(result_columns).drop("key"))


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``connected_components`` of similar documents. Both inputs must have one row per ``id``."""
    digest_groups = (
        sketches.groupBy("digest")
        .agg(F.min("id").alias("b"), F.max("id").alias("last"))
        .filter("b < last")
    )
    digest_matches = lookup_join(
        sketches.selectExpr("digest", "id AS a"),
        stage(digest_groups),
        ["digest"],
        "inner",
    )
    exact_duplicates = stage(digest_matches.filter("a != b").select("a", "b", "digest"))
    unique_sketches = stage(
        lookup_join(
            sketches,
            exact_duplicates.selectExpr("a AS id", "digest"),
            ["id", "digest"],
            "left_anti",
        )
    )

    forest = ForestParams.for_recall(float(similarity.threshold), similarity.recall)
    edges = link_neighbours(
        texts, forest.neighbourhoods(unique_sketches, similarity.leaf_size), similarity
    )
    return connected_components(edges.union(exact_duplicates.select("a", "b")))


def _deduplicate_by_id(df: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Keep one row for each id in ``duplicate_ids``. All other rows skip the deduplication shuffle."""
    duplicate_rows = lookup_join(df, duplicate_ids, ["id"], "left_semi")
    return lookup_join(df, duplicate_ids, ["id"], "left_anti").union(
        duplicate_rows.dropDuplicates(["id"])
    )
