"""Finding and removing passages of benchmark items in training texts, with built-in functions only.

Texts are normalised to words: A to Z in lower case, cut at every ASCII character that is no letter or digit. The
benchmark's n-grams are broadcast as a hash set, every window of every document probes it, and each hit is verified
word for word. Only the hits and one row per document are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    broadcast,
    col,
    collect_set,
    concat,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from labelgrove.functions.sql import column
from labelgrove.llm.bloom import BloomFilter, required_word_count
from labelgrove.llm.columns import (
    with_lookup_columns,
    given,
    lower_ascii,
    text_or_empty,
    anti_join,
)
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.limits import BROADCAST_BYTES, fits_broadcast
from labelgrove.plans.lineage import stage

WINDOW_WORDS = 10

# Listed one by one, Java tests these with a single table look-up; ranges take twice as long.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Windows are listed a stretch of words at a time, so that no row per window ever carries a whole document.
_CHUNK_SIZE = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Report what each document shares with a ``benchmark`` of ``item_id`` and ``text``.

    An item's n-grams are its runs of ``window`` words; a shorter item is one n-gram, and one without words has none.
    A document word is hit if it lies inside an occurrence of any n-gram. The result has ``id``, ``text_key`` (a hash of
    the text), ``n_words``, ``n_hit``, ``spans`` (the runs of hit words, from 0, end exclusive) and ``item_ids`` (the
    items found, sorted as strings; an item with a null id hits words but is not named).

    Rows that agree in id and text are reported once. Null is an id like any other.
    """
    grams = stage(_build_benchmark_ngrams(benchmark, window))
    lengths = sorted(grams.agg(collect_set("length")).first()[0]) or [window]
    identity = [
        value.alias(name) for name, value in _document_keys(id_column, text).items()
    ]
    windows = _explode_windows(
        docs.select(*identity, _tokenize(text_or_empty(text)).alias("words")), lengths
    )
    # A document's opening window stays even if it is no hit, to carry the word count through the same scan.
    opening = (col("start") == 0) & (col("length") == lengths[0])
    verified = col("gram") == array_join("window", " ")
    found = (
        _join_ngrams_by_hash(windows, grams.drop("length"), opening)
        .filter(opening | verified)
        .groupBy("id", "text_key", "n_words")
        .agg(
            collect_set(
                when(verified, struct("start", size("window").alias("length")))
            ).alias("hits"),
            collect_set(when(verified, col("item_ids"))).alias("item_ids"),
        )
    )
    covered = transform(
        "hits", lambda hit: sequence(hit["start"], hit["start"] + hit["length"] - 1)
    )
    return found.withColumn("hit_words", _sorted_union(covered)).select(
        "id",
        "text_key",
        col("n_words").cast("bigint"),
        size("hit_words").cast("bigint").alias("n_hit"),
        _group_consecutive(col("hit_words")).alias("spans"),
        _sorted_union(col("item_ids")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows in which ``find_contamination`` hits no word, unchanged and as often as they came."""
    report = find_contamination(docs, benchmark, window, id_column=id_column, text=text)
    return anti_join(
        docs,
        _document_keys(id_column, text),
        stage(report.filter("n_hit > 0").select("id", "text_key")),
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """All rows, with each hit word and the separators after it cut from the text. Other texts, null too, stay."""
    report = find_contamination(docs, benchmark, window, id_column=id_column, text=text)
    hit = stage(report.filter("n_hit > 0").select("id", "text_key", "spans"))

    def cleaned(entry: Column) -> dict[str, Column]:
        return {
            text: when(entry.isNull(), column(text)).otherwise(
                _remove_spans(column(text), entry["spans"])
            )
        }

    return with_lookup_columns(docs, _document_keys(id_column, text), hit, cleaned)


def _document_keys(id_column: str, text: str) -> dict[str, Column]:
    return {"id": column(id_column), "text_key": xxhash64(text_or_empty(text))}


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(_WORD_PATTERN), 0)


def _explode_windows(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """In place of ``words``: ``n_words``, and a row for each ``start`` and ``length`` with its ``window`` and ``hash``.

    Windows near the end are cut short, and a row without words has one empty window per length.
    """
    offsets = sequence(lit(0), greatest(size("words") - 1, lit(0)), lit(_CHUNK_SIZE))
    stretches = transform(
        offsets,
        lambda offset: F.slice("words", offset + 1, _CHUNK_SIZE + max(lengths) - 1),
    )
    steps = sequence(
        lit(0), greatest(least(size("stretch"), lit(_CHUNK_SIZE)) - 1, lit(0))
    )
    others = [name for name in rows.columns if name != "words"]
    return (
        rows.select(*others, size("words").alias("n_words"), "words")
        .select(
            *others, "n_words", posexplode_outer(stretches).alias("number", "stretch")
        )
        .withColumn("length", explode_outer(lit(lengths)))
        .withColumn("step", explode_outer(steps))
        .withColumn("start", col("number") * _CHUNK_SIZE + col("step"))
        .withColumn("window", F.slice("stretch", col("step") + 1, col("length")))
        .select(
            *others,
            "n_words",
            "start",
            "length",
            "window",
            xxhash64("window").alias("hash"),
        )
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize(text_or_empty("text")).alias("words")
    )
    return (
        _explode_windows(items, [window])
        .filter((col("n_words") > 0) & (size("window") == least("n_words", "length")))
        .groupBy(
            "hash",
            array_join("window", " ").alias("gram"),
            size("window").alias("length"),
        )
        .agg(array_sort(collect_set("item_id")).alias("item_ids"))
    )


def _join_ngrams_by_hash(
    windows: DataFrame, grams: DataFrame, opening: Column
) -> DataFrame:
    """The windows with the n-grams of equal hash. If those are too many to broadcast, a Bloom filter of them is."""
    if fits_broadcast(grams):
        return windows.join(broadcast(grams), "hash", "left")
    n_grams = grams.count()
    n_words = min(
        required_word_count(n_grams),
        max(1, BROADCAST_BYTES.of(grams.sparkSession) // 8),
    )
    screen = BloomFilter.of(grams.select(col("hash").alias("key")), n_grams, n_words)
    return lookup_join(
        stage(windows.filter(opening | screen.might_contain(col("hash")))),
        grams,
        ["hash"],
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _group_consecutive(positions: Column) -> Column:
    """Ascending integers as runs of consecutive ones."""
    firsts = F.filter(
        positions,
        lambda position, index: ~get(positions, index - 1).eqNullSafe(position - 1),
    )
    lasts = F.filter(
        positions,
        lambda position, index: ~get(positions, index + 1).eqNullSafe(position + 1),
    )
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def between_spans(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return zip_with(
            starts,
            ends,
            lambda start, end: array_join(F.slice(words, start + 1, end - start), ""),
        )

    kept = given(
        regexp_extract_all(text, lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
        between_spans,
    )
    return concat(regexp_extract(text, f"^[{_SEPARATORS}]*", 0), array_join(kept, ""))
