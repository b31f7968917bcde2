"""Quality filters based on tokeniser fertility: text that public vocabularies encode unusually is rarely good prose.

Each vocabulary yields three metrics per text: characters per token, the fraction of byte-fallback tokens (partial
characters), and token entropy. Typical values depend on the language, so the bounds of each metric are fitted per
language or script, over the whole corpus.
"""

import base64
import os
import re
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_distinct,
    create_map,
    explode,
    greatest,
    lit,
    map_from_arrays,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
)

from labelgrove.errors import InputError
from labelgrove.functions.sql import column
from labelgrove.llm import batches
from labelgrove.llm.batches import (
    TextSegments,
    as_numpy,
    to_struct_array,
    is_first_occurrence,
    positions_within_groups,
    factorize,
)
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import stage

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Minimum interquartile range per metric, so that small or uniform groups do not get overly tight bounds.
_MIN_SPREAD = {
    "chars_per_token": 0.12,
    "byte_fallback_share": 0.015,
    "token_entropy": 0.025,
}
_SYMBOL = r"[#*$%&|<>]"
# Pre-tokenisation pattern expected by byte-level BPE rank files.
_RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes superlinear time, so very long words are encoded in chunks.
_MAX_PART_LENGTH = 1000
# Entropy is averaged over windows of about this many tokens, which makes it independent of text length.
_ENTROPY_WINDOW_TOKENS = 96
_BINS_PER_UNIT = 1000
_MAX_VOCABULARY_BYTES = 64 * 2**20
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def vocabulary_files(folder: str | None = None) -> list[Path]:
    """Return the paths of the standard vocabularies in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise InputError(
            "name the folder of the tokenizer vocabularies, or set TOKENIZER_DIR"
        )
    return [Path(folder, name) for name in VOCABULARIES]


def evaluate_fertility(
    docs: DataFrame,
    vocabularies: Sequence[Path],
    fence: float = 3.0,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    language: str | None = "lang",
) -> DataFrame:
    """Return the output of ``compute_text_metrics`` with ``out_of_band`` (outlier metric names) and a ``kept`` flag.

    A text is kept if it passes the base rules and every metric lies within the inclusive bounds that ``fit_iqr_bounds``
    computes for its group. A null or empty text fails the base rules.
    """
    metrics_df = stage(
        compute_text_metrics(
            docs, vocabularies, id_column=id_column, text=text, language=language
        )
    )
    bounds_struct = struct("measure", "low", "high")
    bounds_df = stage(
        fit_iqr_bounds(metrics_df, fence)
        .groupBy("group")
        .agg(array_sort(collect_list(bounds_struct)).alias("bands"))
    )
    violations = F.filter(
        "bands",
        lambda bounds: ~col("measures")[bounds["measure"]].between(
            bounds["low"], bounds["high"]
        ),
    )
    return (
        lookup_join(metrics_df, bounds_df, ["group"])
        .withColumn("out_of_band", coalesce(violations["measure"], array()))
        .withColumn("kept", ~col("base_failed") & (size("out_of_band") == 0))
        .drop("bands")
    )


def compute_text_metrics(
    docs: DataFrame,
    vocabularies: Sequence[Path],
    *,
    id_column: str = "doc_id",
    text: str = "text",
    language: str | None = "lang",
) -> DataFrame:
    """Compute per-row metrics without a shuffle. ``vocabularies`` are SentencePiece models or ``.tiktoken`` rank files.

    The output has ``id``, ``text_key`` (a hash of the text) and:

    - ``group``: the language, or the dominant script if the language is null;
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
      ``n_repeat_words`` (words in a repeated trigram);
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` of them repeated;
    - ``measures``: a map from ``vocabulary.metric`` to its value, which is 0 for a text without words.
    """
    broadcast_vocabularies = docs.sparkSession.sparkContext.broadcast(
        [_read_vocabulary(Path(path)) for path in vocabularies]
    )
    # Per-task cache: each task gets its own copy of this list and populates it on first use.
    tokenizers = []

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        if not tokenizers:
            tokenizers.extend(
                _Tokenizer.load(*vocabulary)
                for vocabulary in broadcast_vocabularies.value
            )
        return batches.by_slice(partial(_compute_slice_metrics, tokenizers), texts)

    return_type = f"struct<{', '.join(f'{name}: bigint' for name in _COUNT_COLUMNS)}, script: string, measures: array<double>>"
    metric_names = [
        f"{Path(path).stem}.{metric}" for path in vocabularies for metric in _MIN_SPREAD
    ]
    n_words = col("found.n_words")
    n_repeated = col("found.n_repeat_words")
    return docs.select(
        column(id_column).alias("id"),
        xxhash64(column(text)).alias("text_key"),
        (column(language) if language else lit(None)).cast("string").alias("language"),
        batches.batch_udf(compute_batch_metrics, return_type)(
            batches.sanitize_utf8(text)
        ).alias("found"),
    ).select(
        "id",
        "text_key",
        coalesce("language", "found.script").alias("group"),
        *[f"found.{name}" for name in _COUNT_COLUMNS],
        (
            (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
        ).alias("base_failed"),
        map_from_arrays(lit(metric_names), "found.measures").alias("measures"),
    )


def fit_iqr_bounds(metrics_df: DataFrame, fence: float = 3.0) -> DataFrame:
    """Compute ``low`` and ``high`` per ``group`` and ``measure``, ``fence`` interquartile ranges beyond the quartiles.

    The quartiles come from a histogram of all distinct texts that pass the base rules, exact to three decimals.
    """
    histogram = (
        metrics_df.filter("NOT base_failed")
        .select("group", "text_key", explode("measures").alias("measure", "value"))
        .groupBy(
            "group",
            "measure",
            (F.round(col("value") * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias("bin"),
        )
        .agg(count_distinct("text_key").alias("texts"))
    )
    metric_window = Window.partitionBy("group", "measure")
    cumulative_share = F.sum("texts").over(metric_window.orderBy("bin")) / F.sum(
        "texts"
    ).over(metric_window)

    def quantile(probability: float) -> Column:
        return F.min(when(col("share") >= probability, col("bin")))

    min_spread = create_map(*map(lit, chain(*_MIN_SPREAD.items())))[
        substring_index("measure", ".", -1)
    ]
    margin = fence * greatest(quantile(0.75) - quantile(0.25), min_spread)
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy("group", "measure")
        .agg(
            (quantile(0.25) - margin).alias("low"),
            (quantile(0.75) + margin).alias("high"),
        )
    )


def _read_vocabulary(path: Path) -> tuple[str, bytes]:
    if path.suffix not in (".model", ".tiktoken") or not path.is_file():
        raise InputError(f"{path} is neither a SentencePiece model nor a rank file")
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise InputError(f"{path} is too large for a vocabulary")
    return path.suffix, path.read_bytes()


@dataclass(frozen=True)
class _Tokenizer:
    """``encode`` returns each word's token ids, assuming a leading space; ``is_byte`` is indexed by token id."""

    encode: Callable[[list[str]], list[list[int]]]
    is_byte: np.ndarray

    @classmethod
    def load(cls, suffix: str, content: bytes) -> "_Tokenizer":
        if suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            is_byte = [
                model.is_byte(token) or model.is_unknown(token)
                for token in range(model.vocab_size())
            ]
            return cls(partial(model.encode, num_threads=1), np.array(is_byte))
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        is_byte = np.zeros(encoding.n_vocab, bool)
        is_byte[
            [
                rank
                for token, rank in ranks.items()
                if token.decode(errors="ignore").encode() != token
            ]
        ] = True
        return cls(
            lambda words: [encoding.encode_ordinary(" " + word) for word in words],
            is_byte,
        )


def _compute_slice_metrics(tokenizers: list[_Tokenizer], texts: pa.Array) -> pa.Array:
    words = TextSegments.words(texts)
    lines = TextSegments.lines(texts)
    word_chars = words.total(words.each(pc.utf8_length(words.distinct)))
    counts = (
        words.counts,
        word_chars,
        as_numpy(pc.count_substring_regex(texts, _SYMBOL)),
        lines.total(~is_first_occurrence(lines.keys())),
        words.total(_in_repeated_trigram(words)),
    )
    metrics = []
    for tokenizer in tokenizers:
        tokens, n_tokens = _encode_words(tokenizer, words)
        n_byte_tokens = np.diff(
            np.searchsorted(
                np.flatnonzero(tokenizer.is_byte[tokens]), np.cumsum(n_tokens)
            ),
            prepend=0,
        )
        metrics += [
            word_chars / np.maximum(n_tokens, 1),
            n_byte_tokens / np.maximum(n_tokens, 1),
        ]
        metrics.append(_normalized_entropy(tokens, n_tokens, len(tokenizer.is_byte)))
    return to_struct_array(
        **{
            name: values.astype(np.int64)
            for name, values in zip(_COUNT_COLUMNS, counts)
        },
        script=_detect_dominant_script(words),
        measures=batches.matrix_to_list_array(np.column_stack(metrics)),
    )


def _in_repeated_trigram(words: TextSegments) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    trigram_ids = words.keys()[starts]
    for offset in (1, 2):
        trigram_ids = factorize(
            trigram_ids * len(words.distinct) + words.codes[starts + offset]
        )
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _encode_words(
    tokenizer: _Tokenizer, words: TextSegments
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count per text. Each distinct word is encoded once."""
    encoded = tokenizer.encode(
        as_numpy(pc.utf8_slice_codeunits(words.distinct, 0, _MAX_PART_LENGTH)).tolist()
    )
    for index in np.flatnonzero(
        as_numpy(pc.utf8_length(words.distinct)) > _MAX_PART_LENGTH
    ):
        chunks = re.findall(f".{{1,{_MAX_PART_LENGTH}}}", words.distinct[index].as_py())
        encoded[index] = list(chain.from_iterable(tokenizer.encode(chunks)))
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    starts = np.repeat(
        (np.cumsum(lengths) - lengths)[words.codes], lengths[words.codes]
    )
    return token_ids[
        starts + positions_within_groups(lengths[words.codes])
    ], words.total(lengths[words.codes]).astype(np.int64)


def _normalized_entropy(
    tokens: np.ndarray, n_tokens: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return each text's windowed token entropy, as a fraction of the maximum reached when no token repeats."""
    n_windows = np.maximum(
        np.rint(n_tokens / _ENTROPY_WINDOW_TOKENS).astype(np.int64), 1
    )
    text_indices = np.repeat(np.arange(len(n_tokens)), n_windows)
    window_sizes = (
        n_tokens[text_indices] + positions_within_groups(n_windows)
    ) // n_windows[text_indices]
    keys, counts = np.unique(
        np.repeat(np.arange(len(window_sizes)) * vocab_size, window_sizes) + tokens,
        return_counts=True,
    )
    keys = keys[counts > 1]
    counts = counts[counts > 1]
    max_entropy = np.bincount(
        text_indices, window_sizes * np.log(np.maximum(window_sizes, 1))
    )
    redundancy = np.bincount(
        text_indices[keys // vocab_size], counts * np.log(counts), len(n_tokens)
    )
    return np.divide(
        max_entropy - redundancy,
        max_entropy,
        out=np.zeros(len(max_entropy)),
        where=max_entropy > 0,
    )


def _detect_dominant_script(words: TextSegments) -> pa.Array:
    """Return the most common Unicode script among each text's word initials, breaking ties alphabetically."""
    initials = pc.dictionary_encode(pc.utf8_slice_codeunits(words.distinct, 0, 1))
    script_names = [
        unicodedata.name(c, "?").split()[0] if c.isalpha() else ""
        for c in initials.dictionary.to_pylist()
    ]
    scripts, codes = np.unique([*script_names, ""], return_inverse=True)
    flat_indices = words.owners * len(scripts) + codes[words.each(initials.indices)]
    counts = np.bincount(
        flat_indices, minlength=len(words.counts) * len(scripts)
    ).reshape(-1, len(scripts))
    counts[:, 0] = 0
    return pa.array(scripts[counts.argmax(axis=1)], pa.string())
