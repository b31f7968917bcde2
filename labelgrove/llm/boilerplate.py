"""Dropping the lines that a site repeats over its pages, with built-in functions only.

Only hashes are shuffled, and they are summed in each task first, so a site or a line may be on any share of the
pages. A site has at most ``1 / max_ratio`` times as many boilerplate lines as its average page has lines; its pages
look that list up and are cleaned where they lie.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    greatest,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from labelgrove.errors import LabelgroveError
from labelgrove.functions.sql import column
from labelgrove.llm.columns import (
    WORD_PATTERN,
    with_lookup_columns,
    given,
    text_or_empty,
)
from labelgrove.plans.joins import unique_column_name, lookup_join
from labelgrove.plans.lineage import restage, stage, stage_result, temporary_work

MAX_RATIO = 0.02
MIN_PAGES = 5
SMALL_HOST_RATIO = 0.5

_TRIM_CHARS = " \t\r\x0b\x0c"
_LINE_AFFIX_LENGTH = 32
_SHINGLE_WORDS = 5


def find_boilerplate(
    pages: DataFrame,
    host: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    *,
    text: str = "text",
) -> DataFrame:
    """The lines found on more than ``max_ratio`` of their host's pages, and on at least ``min_pages`` of them.

    Two pages are enough where they are at least half of the host, so that a small site loses its footer too.

    The result has ``host``, ``line_key`` (a hash of the line), ``pages`` and ``host_pages``. Lines are compared without
    the white space around them, and a blank one is never boilerplate. A line counts once per page. Pages of a host
    with the very same text count as one, and each of ``n`` near copies as ``1 / n`` of a page. So repeated rows change
    nothing, and a much-copied article is not taken for boilerplate, while the footer below it is. Pages with a null
    host form one host.
    """
    if not 0 < max_ratio <= 1:
        raise LabelgroveError("the boilerplate ratio must be above 0 and at most 1")
    texts = pages.select(column(host).alias("host"), text_or_empty(text).alias("text"))
    texts = texts.withColumn("page", xxhash64("host", "text"))
    # Each page also lists a null line, so that the same scan counts the pages of each host.
    lines = array_append(
        array_except(_hash_lines(col("text")), array(_hash_line(lit("")))), lit(None)
    )
    with temporary_work():
        counts = stage(
            lookup_join(
                texts.select("host", "page", lines.alias("lines")),
                _find_near_duplicate_pages(texts),
                ["page"],
                match_nulls=False,
            )
            .select("host", "page", "copies", explode_outer("lines").alias("line_key"))
            .distinct()
            .groupBy("host", "line_key")
            .agg(F.round(F.sum(1 / coalesce("copies", lit(1))), 6).alias("pages"))
            .filter(col("pages") >= min(min_pages, 2))
        )
        hosts = counts.filter("line_key IS NULL").select(
            "host", col("pages").alias("host_pages")
        )
        shares = lookup_join(
            counts.filter("line_key IS NOT NULL"), hosts, ["host"], "inner"
        )
        share = col("pages") / col("host_pages")
        enough = (col("pages") >= min_pages) | (share >= SMALL_HOST_RATIO)
        return stage_result(shares.filter((share > max_ratio) & enough))


def drop_boilerplate(
    pages: DataFrame,
    host: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    *,
    text: str = "text",
    dropped: str = "n_dropped_lines",
) -> DataFrame:
    """Every row, without the lines that ``find_boilerplate`` lists for its host, and with their number in ``dropped``.

    The other lines keep their order and spelling. A page of boilerplate alone gets an empty text; a null text stays
    null. ``urls.host_of`` derives a host column from URLs.
    """
    found = find_boilerplate(pages, host, max_ratio, min_pages, text=text)
    by_host = restage(
        found, found.groupBy("host").agg(collect_list("line_key").alias("line_keys"))
    )
    kept = unique_column_name(pages, "_kept_lines")
    lines = split(text_or_empty(text), "\n")

    def other_lines(keys: Column) -> Column:
        return F.filter(lines, lambda line: ~array_contains(keys, _hash_line(line)))

    def kept_lines(entry: Column) -> dict[str, Column]:
        own = array_intersect(entry["line_keys"], _hash_lines(text_or_empty(text)))
        return {
            kept: given(
                own,
                lambda keys: when(size(keys) > 0, other_lines(keys)).otherwise(lines),
            )
        }

    cleaned = when(column(text).isNotNull(), array_join(kept, "\n"))
    return (
        with_lookup_columns(pages, {"host": column(host)}, by_host, kept_lines)
        .withColumns(
            {text: cleaned, dropped: (size(lines) - size(kept)).cast("bigint")}
        )
        .drop(kept)
    )


def _find_near_duplicate_pages(texts: DataFrame) -> DataFrame:
    """Each ``page`` that is a near copy, with the size of its family in ``copies``.

    That is the greatest number of its host's pages that four in five of its shingles are each found on.
    """

    def shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
        return transform(
            starts,
            lambda start: xxhash64("host", F.slice(words, start, _SHINGLE_WORDS)),
        )

    with temporary_work():
        alike = lookup_join(
            texts,
            _find_candidate_pages(texts),
            ["page"],
            "left_semi",
            match_nulls=False,
        )
        own = given(regexp_extract_all("text", lit(WORD_PATTERN), 0), shingles)
        uses = stage(alike.select("page", explode(own).alias("shingle")).distinct())
        shared = stage(uses.groupBy("shingle").count().filter("count > 1"))
        return stage_result(
            lookup_join(uses, shared, ["shingle"], match_nulls=False)
            .groupBy("page")
            .agg(sort_array(collect_list(coalesce("count", lit(1)))).alias("counts"))
            .selectExpr("page", "counts[int(size(counts) div 5)] AS copies")
            .filter("copies > 1")
        )


def _find_candidate_pages(texts: DataFrame) -> DataFrame:
    """The pages worth comparing by shingles: a third of their line ends, by line length, recur elsewhere on the host.

    An edited line still begins or ends as it did, so a copy shows here even if none of its lines is left as it was.
    """
    line = btrim("line", lit(_TRIM_CHARS))
    cuts = [cut("line", lit(_LINE_AFFIX_LENGTH)) for cut in (left, right)]
    keys = array(*[xxhash64("host", lit(side), cut) for side, cut in enumerate(cuts)])
    lines = texts.select(
        "host", "page", explode(split("text", "\n")).alias("line")
    ).withColumn("line", line)
    with temporary_work():
        filled = lines.filter("line != ''").withColumn("size", octet_length("line"))
        ends = stage(filled.select("page", "size", explode(keys).alias("line_end")))
        shared = stage(
            ends.groupBy("line_end")
            .agg(expr("min(page) < max(page) AS shared"))
            .filter("shared")
        )
        by_page = lookup_join(ends, shared, ["line_end"], match_nulls=False).groupBy(
            "page"
        )
        judged = by_page.agg(expr("3 * sum(IF(shared, size, 0)) >= sum(size) AS alike"))
        return stage_result(judged.filter("alike").select("page"))


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))


def _hash_lines(text: Column) -> Column:
    return transform(split(text, "\n"), _hash_line)
