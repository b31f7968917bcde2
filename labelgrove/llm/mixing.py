"""Mixing sources to target weights by weighted fair queueing, with built-in functions only.

Each source queues its documents in a seeded random order, once per allowed epoch. A queued copy finishes at the virtual
time ``words of its source up to and including it / target of its source``. All copies are range-sorted by that time and
cut off at the budget, so every stretch of the mix, and not only the whole, holds the sources in their target shares.
All running totals are taken over ranges of the order, so a source of any size is spread over many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    xxhash64,
)

from labelgrove.errors import LabelgroveError
from labelgrove.functions.sql import column
from labelgrove.llm.columns import (
    with_lookup_columns,
    range_partition,
    text_or_empty,
    word_count,
)
from labelgrove.plans.joins import lookup_join
from labelgrove.plans.lineage import stage, stage_result, temporary_work
from labelgrove.plans.ranks import with_row_number, with_running_totals

_DOCUMENT_KEYS = ("id", "source", "text_key")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of ``docs``. Its tables hold no text; they name a document by ``id``, ``source`` and ``text_key``.

    ``sizes`` has each document's ``size`` in words. ``targets`` has each source's ``source_size``, ``weight`` and
    ``target``. ``schedule`` has one row per copy taken, with its ``words``, its ``epoch`` from 0, its ``finish_time``
    and its ``position`` from 1.
    """

    docs: DataFrame
    identity: dict[str, Column]
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """The mix itself, in order: each row once per copy taken, with ``epoch`` and ``position``."""
        places = self.schedule.select(*_DOCUMENT_KEYS, "epoch", "position")

        def placed(copy: Column) -> dict[str, Column]:
            return {"epoch": copy["epoch"], "position": copy["position"]}

        return with_lookup_columns(
            self.docs, self.identity, places, placed, "inner"
        ).orderBy("position")

    def usage(self) -> DataFrame:
        """Each document's ``size``, ``copies`` and words ``taken``, beside the figures of its source."""
        used = (
            self.sizes.select(*_DOCUMENT_KEYS, "size")
            .unionByName(
                self.schedule.select(*_DOCUMENT_KEYS, "words"), allowMissingColumns=True
            )
            .groupBy(*_DOCUMENT_KEYS)
            .agg(
                F.max("size").alias("size"),
                count("words").alias("copies"),
                coalesce(F.sum("words"), lit(0)).alias("taken"),
            )
        )
        return lookup_join(used, self.targets, ["source"])


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    *,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixPlan:
    """Plan a mix of at most ``budget`` words, by default as many as the documents hold.

    ``weights`` has ``source`` and ``weight``. The sources share the budget by weight, but no target exceeds
    ``max_epochs`` times its source's size; the excess is shared among the others in the same way. Documents are taken
    whole, so a source can miss its target by about a document. The plan depends on the rows and the seed alone.

    Null is a source, and an id, like any other. A source without a positive, finite weight is not taken, nor is a text
    without words; of several weights for a source the greatest holds. Rows that agree in id, source and text are queued
    together, count with all their words and share a position. Equal finish times go by source.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise LabelgroveError(
            "a mix needs at least one epoch, and a budget that is not negative"
        )
    identity = dict(
        zip(
            _DOCUMENT_KEYS,
            (column(id_column), column(source), xxhash64(text_or_empty(text))),
        )
    )
    sized = docs.select(
        *[key.alias(name) for name, key in identity.items()],
        word_count(text_or_empty(text)).alias("size"),
    )
    sizes = stage(
        sized.groupBy(*_DOCUMENT_KEYS, "size").agg(F.sum("size").alias("words"))
    )
    if budget is None:
        budget = sizes.agg(F.sum("words")).first()[0] or 0
    targets = _allocate_budget(sizes, weights, budget, max_epochs)
    return MixPlan(
        docs,
        identity,
        sizes,
        targets,
        _build_schedule(sizes, targets, budget, max_epochs, seed),
    )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Weights for ``plan_mix`` that go through ``cycle`` again and again, over the sources by code point, null last."""
    sources = docs.select(column(source).alias("source")).distinct()
    order = ["source IS NULL", "source"]
    ranked = with_row_number(
        range_partition(sources, order), "rank", order, bucket=col("range")
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        ((col("rank") - 1) % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Each source gets ``min(cap, level * weight)``, at the one level where these add up to the budget."""
    usable = weights.select("source", col("weight").cast("double")).filter(
        "weight > 0 AND weight < double('inf')"
    )
    cap = col("source_size") * max_epochs
    with temporary_work():
        sources = stage(
            sizes.select("source", "words")
            .unionByName(usable, allowMissingColumns=True)
            .groupBy("source")
            .agg(
                F.sum("words").alias("source_size"),
                coalesce(F.max("weight"), lit(0.0)).alias("weight"),
            )
            .filter("source_size IS NOT NULL")
        )
        # Sources reach their caps in the order of cap / weight. Supposing that exactly those before a given source are
        # capped yields a level that is never too high, and is right for one source; so the greatest is the true one.
        order = ["cap / weight", "source"]
        filling = range_partition(
            sources.filter("weight > 0").withColumn("cap", cap), order
        )
        totals = with_running_totals(
            filling, ["cap", "weight"], order, bucket=col("range")
        )
        open_budget = budget - (col("running_cap") - col("cap"))
        open_weight = col("total_weight") - col("running_weight") + col("weight")
        level = totals.agg(F.max(open_budget / open_weight)).first()[0] or 0.0
        return stage_result(
            sources.withColumn(
                "target", least(cap.cast("double"), level * col("weight"))
            )
        )


def _build_schedule(
    sizes: DataFrame, targets: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    lot = xxhash64(lit(seed), "epoch", "id", "text_key")
    copies = (
        lookup_join(
            sizes.filter("words > 0"),
            targets.filter("target > 0").select("source", "target"),
            ["source"],
            "inner",
        )
        .select(
            *_DOCUMENT_KEYS,
            "words",
            "target",
            explode(lit(list(range(max_epochs)))).alias("epoch"),
        )
        .withColumn("lot", lot)
    )
    with temporary_work():
        shuffled = ["epoch", "lot", "id", "text_key"]
        queues = range_partition(copies, ["source", *shuffled])
        timed = with_running_totals(
            queues, ["words"], shuffled, ["source"], col("range")
        ).selectExpr(
            *_DOCUMENT_KEYS,
            "words",
            "epoch",
            "running_words / target AS finish_time",
            "1 AS copies",
        )
        by_time = ["finish_time", "source"]
        served = with_running_totals(
            range_partition(timed, by_time),
            ["words", "copies"],
            by_time,
            bucket=col("range"),
        )
        placed = served.filter(col("running_words") <= budget).withColumnRenamed(
            "running_copies", "position"
        )
        return stage_result(
            placed.select(*_DOCUMENT_KEYS, "words", "epoch", "finish_time", "position")
        )
