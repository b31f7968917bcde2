"""Bounded sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from labelgrove.functions.sql import column
from labelgrove.llm.batches import sanitize_utf8
from labelgrove.llm.columns import text_or_empty


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_texts: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return at most ``max_texts`` distinct labelled texts, with columns ``text_key``, ``text`` and ``label``.

    Texts with the lowest hashes are selected, so the sample is independent of ids and row order, and duplicate texts
    count once. Null ids and labels other than 0 or 1 are ignored. A text with conflicting labels is labelled 1.
    """
    doc_id = column(id_column).alias("id")
    text_key = xxhash64(text_or_empty(text)).alias("text_key")
    valid_labels = (
        labels.select(doc_id, column(label).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    sampled_labels = (
        docs.select(doc_id, text_key)
        .distinct()
        .join(valid_labels, "id")
        .groupBy("text_key")
        .agg(F.max("label").alias("label"))
        .orderBy("text_key")
        .limit(max_texts)
    )
    texts = docs.select(text_key, sanitize_utf8(text).alias("text"))
    return texts.join(broadcast(sampled_labels), "text_key").distinct()
