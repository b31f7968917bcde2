"""Render conversations as training text with a loss mask and parse them back, using only built-in Spark functions."""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from labelgrove.errors import LabelgroveError
from labelgrove.llm.columns import given
from labelgrove.llm.reply_trees import PATH_COLUMNS, TURNS_PER_PART, select_best_paths

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# Spark locates a code point by scanning from the start of the string, so spans are read from chunks of this length.
_CHUNK_SIZE = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``. Loss applies to ``trained_role`` text.

    Markers and ``reserved`` strings inside a role or text are escaped by inserting a backslash after their first
    character, in addition to any already there. This prevents markup injection and leaves all other text unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        malformed = any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        )
        if malformed or any(
            control.startswith(prefix)
            for control, prefix in permutations(self.controls, 2)
        ):
            raise LabelgroveError(
                "control strings need two or more characters and no backslash; none may begin with another, or hold"
                " the first character of any further on"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opening(backslash=""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._opening(backslash=r"\\"), "$1")

    def _opening(self, backslash: str) -> str:
        """Build a regex matching the first character of a control string, however many backslashes follow it."""
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self.controls})
        )
        suffixes = "|".join(
            rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
            for control in self.controls
        )
        return f"([{first_chars}])(?={suffixes}){backslash}"

    def render(self, conversations: DataFrame) -> DataFrame:
        """Replace ``turns``, an array of non-null roles and texts, with ``formatted`` and ``loss_spans``.

        Each span's ``start`` and ``end`` are zero-based code point offsets into the formatted text, end exclusive.
        """

        def format_turn(turn: Column) -> Column:
            header = concat(
                lit(self.turn_start), self.escape(turn["role"]), lit(self.role_end)
            )
            has_loss = turn["role"] == self.trained_role
            return struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("body"),
                has_loss.alias("trained"),
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(turn["head"])
            end = start + length(turn["body"])
            spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["trained"], spans).otherwise(acc["spans"])
            return struct(
                (end + len(self.turn_end)).alias("length"), spans.alias("spans")
            )

        initial = struct(lit(0), array()).cast(
            f"struct<length: bigint, spans: {_SPANS_TYPE}>"
        )
        segments = transform(
            "turns", lambda turn: concat(turn["head"], turn["body"], lit(self.turn_end))
        )
        outputs = {
            "formatted": array_join(segments, ""),
            "loss_spans": aggregate("turns", initial, accumulate_spans)["spans"],
        }
        return (
            conversations.withColumn("turns", transform("turns", format_turn))
            .withColumns(outputs)
            .drop("turns")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into the roles and texts passed to ``render``."""

        def parse_turn(segment: Column) -> Column:
            role = substr(
                substring_index(segment, self.role_end, 1),
                lit(len(self.turn_start) + 1),
            )
            text = substring_index(segment, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def extract_span(chunks: Column, span: Column) -> Column:
            first_chunk, last_chunk = (
                floor(span[bound] / _CHUNK_SIZE).cast("int")
                for bound in ("start", "end")
            )
            chunk_text = array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return self.unescape(
                substring(
                    chunk_text,
                    span["start"] % _CHUNK_SIZE + 1,
                    span["end"] - span["start"],
                )
            )

        chunked = regexp_extract_all(formatted, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
        return array_join(
            given(
                chunked,
                lambda chunks: transform(
                    loss_spans, lambda span: extract_span(chunks, span)
                ),
            ),
            "",
        )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    per_tree: int | None = 1,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render one training text per path chosen by ``select_best_paths``.

    See that function for how irregular messages are handled. Very long paths are split into parts at turn boundaries,
    each with its own loss spans.
    """
    return template.render(select_best_paths(messages, per_tree, turns_per_part))


def concat_parts(conversations: DataFrame) -> DataFrame:
    """Concatenate the parts from ``format_reply_trees`` into one row per path, e.g. to hash the full text.

    Only multi-part paths are shuffled, and each must fit in a single row.
    """
    preceding_parts = (
        Window.partitionBy(*PATH_COLUMNS)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def shift_span(span: Column) -> Column:
        return struct(
            *[(span[bound] + col("offset")).alias(bound) for bound in ("start", "end")]
        )

    part = struct(
        "part", "formatted", transform("loss_spans", shift_span).alias("loss_spans")
    )
    concatenated = (
        conversations.filter("n_parts > 1")
        .withColumn(
            "offset", coalesce(F.sum(length("formatted")).over(preceding_parts), lit(0))
        )
        .groupBy(*PATH_COLUMNS)
        .agg(array_sort(collect_list(part)).alias("parts"))
        .select(
            *PATH_COLUMNS,
            array_join("parts.formatted", ""),
            flatten("parts.loss_spans"),
        )
    )
    return (
        conversations.filter("n_parts = 1")
        .select(*PATH_COLUMNS, "formatted", "loss_spans")
        .union(concatenated)
    )


def audit_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit formatted conversations using only their ``formatted`` text and ``loss_spans``.

    Adds ``n_turns``, ``turns_sha256`` (over each role and text, each followed by a line feed), ``loss_chars`` and
    ``loss_sha256`` (of the masked text) and ``formatted_chars``.
    """
    turns = template.parse(col("formatted"))
    serialised = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = template.masked_text(col("formatted"), col("loss_spans"))
    return conversations.withColumns(
        {
            "n_turns": size(turns).cast("bigint"),
            "turns_sha256": sha2(array_join(serialised, ""), 256),
            "loss_chars": length(loss_text).cast("bigint"),
            "loss_sha256": sha2(loss_text, 256),
            "formatted_chars": length("formatted").cast("bigint"),
        }
    )
