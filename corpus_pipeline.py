"""Build a training mix from raw documents: filter toxicity, strip boilerplate, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output and the corpus table directory. All stages except the last
preserve the input columns. Null and empty texts pass all four filters but contribute no words to the mix; see the
individual operators for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from labelgrove.llm import tables
from labelgrove.llm.boilerplate import drop_boilerplate
from labelgrove.llm.columns import WORD_PATTERN
from labelgrove.llm.decontamination import drop_contaminated
from labelgrove.llm.jobs import SOURCE_WEIGHTS
from labelgrove.llm.mixing import cyclic_weights, plan_mix
from labelgrove.llm.near_duplicates import drop_near_duplicates
from labelgrove.llm.toxicity import fit_toxicity
from labelgrove.plans.joins import unique_column_name
from labelgrove.plans.lineage import restage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model, excluding the held-out labels, and drop the documents it scores as toxic."""
    train_labels = tables.LABELS.read(spark, sf_dir).filter(
        ~tables.held_out_for_toxicity()
    )
    return fit_toxicity(docs, train_labels).drop_toxic(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines, update ``n_chars``, and drop documents whose only words were boilerplate."""
    dropped_count_col = unique_column_name(docs, "_dropped_lines")
    cleaned_df = drop_boilerplate(docs, host="source", dropped=dropped_count_col)
    is_modified = col(dropped_count_col) > 0
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return cleaned_df.filter(~is_modified | col("text").rlike(WORD_PATTERN)).drop(
        dropped_count_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, tables.BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input word count with cyclic source weights 1, 2, 3; return one row per copy, by ``position``."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = tables.DOCUMENTS.read(spark, sf_dir)
    for _, transform in STAGES:
        docs = restage(docs, transform(spark, docs, sf_dir))
    return docs
