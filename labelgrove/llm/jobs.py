"""One job per corpus operator. Each applies its operator to a full table from ``tables`` and reports on every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from labelgrove.llm import boilerplate, tables
from labelgrove.llm.chat import format_reply_trees, concat_parts, audit_conversations
from labelgrove.llm.columns import create_literal_df
from labelgrove.llm.decontamination import find_contamination
from labelgrove.llm.fertility import evaluate_fertility, vocabulary_files
from labelgrove.llm.line_quality import fit_quality
from labelgrove.llm.mixing import cyclic_weights, plan_mix
from labelgrove.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from labelgrove.llm.reply_trees import turns_to_reply_chains
from labelgrove.llm.secrets import BASE_RULES, scan_versions
from labelgrove.llm.toxicity import REJECT_THRESHOLD, fit_toxicity
from labelgrove.llm.urls import ALLOW, BLOCK, classify_urls, read_blocklist
from labelgrove.sources.outputs import Outputs

SOURCE_WEIGHTS = (1, 2, 3)
# Crawl policy: (action, host, path) rules, and a blocklist of known gambling, adult, spam and tracking domains.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels that are not held out."""
    docs = tables.DOCUMENTS.read(spark, data_dir)
    held_out = tables.held_out_for_toxicity()
    model = fit_toxicity(docs, tables.LABELS.read(spark, data_dir).filter(~held_out))
    return _select_predictions(model.score(docs), held_out, REJECT_THRESHOLD)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a count and hash of the matching item ids."""
    report = find_contamination(
        tables.DOCUMENTS.read(spark, data_dir), tables.BENCHMARK.read(spark, data_dir)
    )
    return report.select(
        col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def fertility_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Flag every document as kept or rejected, using the base rules and tokeniser fertility metrics."""
    evaluated = evaluate_fertility(
        tables.DOCUMENTS.read(spark, data_dir), vocabulary_files(tokenizer_dir)
    )
    return evaluated.select(
        col("id").alias("doc_id"),
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        array_join("out_of_band", ",").alias("out_of_band"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, line by line, training on the labels that are not held out."""
    docs = tables.DOCUMENTS.read(spark, data_dir)
    held_out = tables.held_out_for_quality()
    model = fit_quality(docs, tables.LABELS.read(spark, data_dir).filter(~held_out))
    n_lines = size("line_scores").alias("n_lines")
    n_bad_lines = size(F.filter("line_scores", lambda score: score < 0.5)).alias(
        "n_bad_lines"
    )
    return _select_predictions(model.score(docs), held_out, 0.5, n_lines, n_bad_lines)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2 and 3 for up to three epochs, and report per-document usage."""
    docs = tables.DOCUMENTS.read(spark, data_dir)
    usage = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).usage()
    return usage.select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: str | None = None
) -> DataFrame:
    """Allow or block every page using ``URL_RULES`` and a domain ``blocklist`` (default: ``BLOCKED_DOMAINS``)."""
    rules = create_literal_df(spark, URL_RULES, ["action", "host", "path"])
    domains = (
        read_blocklist(spark, blocklist)
        if blocklist
        else create_literal_df(spark, zip(BLOCKED_DOMAINS), ["domain"])
    )
    classified = classify_urls(tables.PAGES.read(spark, data_dir), rules, domains)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_domain"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity, and keep the smallest id of each group."""
    groups = find_near_duplicates(
        tables.DOCUMENTS.read(spark, data_dir), SimilarityConfig(threshold)
    )
    return groups.withColumnRenamed("id", "doc_id")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text with loss spans over the assistant turns, splitting very long ones."""
    formatted = format_reply_trees(
        turns_to_reply_chains(tables.CONVERSATIONS.read(spark, data_dir))
    )
    return formatted.select(
        col("tree_id").alias("conv_id"), "part", "n_parts", "formatted", "loss_spans"
    )


def format_and_audit_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and return checksums computed from the output, for reconciliation with the source."""
    return audit_conversations(
        concat_parts(format_reply_trees(turns_to_reply_chains(turns)))
    ).select(
        col("tree_id").alias("conv_id"),
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan every document for secrets. Later runs with the same ``output_dir`` are incremental."""
    scanned = scan_versions(
        tables.DOCUMENTS.read(spark, data_dir),
        Outputs.at(spark, output_dir).path("ledger"),
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated across a host's documents, using ``source`` as the host."""
    cleaned = boilerplate.drop_boilerplate(
        tables.DOCUMENTS.read(spark, data_dir), host="source"
    )
    return cleaned.select("doc_id", "source", "text", "n_dropped_lines")


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_columns: Column
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )
