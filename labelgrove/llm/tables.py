"""Corpus table definitions (stored as ``NAME.parquet`` in one directory) and train/holdout splits for their labels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from labelgrove.sources.tables import Table

DOCUMENTS = Table("documents", "doc_id bigint, text string, lang string, source string")
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def held_out_for_toxicity() -> Column:
    """Return a deterministic filter for the quarter of documents held out from toxicity training."""
    return _id_checksum() % 4 == 2


def held_out_for_quality() -> Column:
    """Return a deterministic filter for the third of documents held out from quality training."""
    return _id_checksum() % 3 == 1


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string"))
