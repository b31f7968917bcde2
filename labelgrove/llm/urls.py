"""URL classification against allow/block rules and a domain blocklist, using a Bloom filter cascade.

Each URL expands to a few candidate lookup keys. The cascade is built over the candidate keys of the whole corpus, so
lookups have no false positives and classifying a page is a projection with no join, shuffle or Python UDF.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from labelgrove.functions.sql import constant_array
from labelgrove.llm.bloom import BITS_PER_KEY, build_cascade
from labelgrove.llm.columns import with_lookup_columns, lower_ascii, text_or_empty
from labelgrove.plans.joins import unique_column_name, lookup_join
from labelgrove.plans.limits import DISTINCT_KEYS, collect_at_most
from labelgrove.plans.lineage import stage
from labelgrove.sources.tables import read_files

ALLOW, BLOCK = "allow", "block"

_DOMAIN = "domain"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def read_blocklist(spark: SparkSession, path: str) -> DataFrame:
    """Read a blocklist from a text file or directory into a ``domain`` column.

    Each line holds one domain, or an IP address followed by any number of domains (hosts file format). Blank lines,
    ``#`` comments, a leading ``*.`` and a trailing dot are stripped.
    """
    hostnames = regexp_replace(
        substring_index("value", "#", 1), r"^\uFEFF?\s*(([\d.]+|\S*:\S*)\s+(?=\S))?", ""
    )
    domains = read_files(spark, path, "text").select(
        explode(split(hostnames, r"\s+")).alias("domain")
    )
    return domains.select(
        regexp_replace("domain", r"^\*?\.|\.$", "").alias("domain")
    ).filter("domain != ''")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    *,
    url: str = "url",
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``blocked_domain`` and ``verdict`` to every page.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest matching rule wins; ties go to the longer host, then to block.
    If no rule matches, a page is blocked when its host (ignoring user info, port and trailing dot) falls under a
    ``domain`` in ``blocked_domains``, and is allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate pages are preserved.
    Entries without a host or a known action are ignored, duplicate entries count once, and a null path matches every
    path. If the cascade would exceed the broadcast limit, this falls back to a join with the same result.
    """
    lookup_df = _build_lookup_table(rules, blocked_domains)
    parsed = pages.withColumns(
        {
            "host": extract_host(text_or_empty(url)),
            "path": extract_path(text_or_empty(url)),
        }
    )
    candidate_keys = _candidate_keys(lookup_df)
    cascade = build_cascade(
        lookup_df, parsed.select(explode(candidate_keys).alias("key")), bits_per_key
    )
    if cascade is not None:
        matches_col = unique_column_name(parsed, "_found")
        probed = parsed.withColumn(
            matches_col, F.filter(candidate_keys, lambda key: cascade.contains(key))
        )
        return probed.withColumns(_verdict_columns(col(matches_col))).drop(matches_col)

    url_keys = (
        parsed.select("host", "path")
        .distinct()
        .withColumn("key", explode(candidate_keys))
    )
    hits = (
        lookup_join(url_keys, lookup_df, ["key"], "left_semi")
        .groupBy("host", "path")
        .agg(collect_set("key").alias("keys"))
    )
    join_keys = {"host": col("host"), "path": col("path")}
    return with_lookup_columns(
        parsed, join_keys, stage(hits), lambda entry: _verdict_columns(entry["keys"])
    )


def _key(kind: Column, host: Column, path: Column) -> Column:
    return struct(kind.alias("kind"), host.alias("host"), path.alias("path"))


def _build_lookup_table(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    """Union the rules and blocked domains into one table of lookup keys."""
    rule_key = _key(
        col("action"), lower_ascii(text_or_empty("host")), text_or_empty("path")
    )
    domain_key = _key(lit(_DOMAIN), lower_ascii(text_or_empty("domain")), lit(""))
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK)).select(
        rule_key.alias("key")
    )
    return valid_rules.union(blocked_domains.select(domain_key)).filter(
        "key.host != ''"
    )


def _candidate_keys(lookup_df: DataFrame) -> Column:
    """Build a page's candidate keys, one per distinct shape (kind, host label count, path length) in ``lookup_df``."""
    size_cols = size(split("key.host", r"\.")).alias("labels"), length(
        "key.path"
    ).alias("path_length")
    max_shapes = DISTINCT_KEYS.of(lookup_df.sparkSession)
    shape_rows = collect_at_most(
        lookup_df.select("key.kind", *size_cols).distinct(),
        max_shapes,
        "shapes of URL rules",
    )
    shapes = constant_array(
        [row.asDict() for row in shape_rows],
        "struct<kind: string, labels: int, path_length: int>",
    )
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")

    def build_key(shape: Column) -> Column:
        host = when(shape["kind"] == _DOMAIN, hostname).otherwise(col("host"))
        suffix = call_function("substring_index", host, lit("."), -shape["labels"])
        return _key(shape["kind"], suffix, left("path", shape["path_length"]))

    return transform(shapes, build_key)


def _verdict_columns(matched_keys: Column) -> dict[str, Column]:
    """Derive the output columns from a page's matched keys."""

    def precedence(key: Column) -> Column:
        name = concat(key["host"], key["path"])
        lengths = length(name).alias("length"), length(key["host"]).alias("host_length")
        return struct(*lengths, key["kind"].alias("action"), name.alias("name"))

    rule = array_max(
        transform(
            F.filter(matched_keys, lambda key: key["kind"] != _DOMAIN), precedence
        )
    )
    domain = array_max(
        transform(
            F.filter(matched_keys, lambda key: key["kind"] == _DOMAIN), precedence
        )
    )
    verdict = coalesce(rule["action"], when(domain.isNotNull(), BLOCK).otherwise(ALLOW))
    return {"rule": rule["name"], "blocked_domain": domain["name"], "verdict": verdict}
