"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time is its queue's
cumulative word count, including the document, divided by the source's target. All queues are sorted together by
that time and truncated at the budget, so the full mix and every prefix of it have the target proportions.
Both running sums are computed over equal-sized ranges, so a large source is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.corpus import (
    KEY,
    WORD,
    key_to_doc_id,
    to_keyed,
    row_tiebreaker,
    from_keyed,
)
from shopstream.operators.relational.joins import join_dimension
from shopstream.operators.relational.ranking import (
    first_per_key,
    with_position_and_neighbours,
)
from shopstream.session import materialize

_ROW_KEY = (*KEY, "variant")


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting a budget of `budget_share` times the corpus word count across sources by weight.

    No source is read more than `max_epochs` times. `weights` is either a mapping by source name, where unlisted
    sources get weight 0, or a sequence that is cycled over the sources in code point order, null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    budget_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a mix needs weights and a budget that are not negative, and at least one epoch"
            )


def mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, the source's `target` and `taken` per input row.

    `taken` is the size times the number of times the row is sampled. Documents are never split, so a source misses
    its target by about one document. A null `source` is a separate source, duplicate rows are separate documents,
    and texts without words are never sampled. The result is deterministic for the same rows and seed.
    """
    sized_docs, schedule = _build_schedule(docs, config)
    sampled_words = schedule.groupBy("row_no").agg(F.sum("size").alias("taken"))
    return sized_docs.join(sampled_words, "row_no", "left").select(
        key_to_doc_id("id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
    )


def mixed_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix described by `mix_report` in schedule order, repeating a row each time it is sampled."""
    _, schedule = _build_schedule(docs, config)
    distinct_docs = first_per_key(
        to_keyed(docs).withColumn("variant", row_tiebreaker()), _ROW_KEY, _ROW_KEY
    )
    return from_keyed(
        schedule.select(*_ROW_KEY, "words_before")
        .join(distinct_docs, list(_ROW_KEY))
        .orderBy("words_before")
    )


def _build_schedule(docs: DataFrame, config: MixConfig) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their sizes and targets, and the sampling schedule truncated at the budget."""
    source = F.col("row.source").cast("string")
    doc_sizes = materialize(
        to_keyed(docs).select(
            *KEY,
            row_tiebreaker().alias("variant"),
            F.monotonically_increasing_id().alias("row_no"),
            source.alias("source"),
            # Non-null join key that sorts like `source`, with nulls last.
            F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("queue"),
            F.zeroifnull(F.regexp_count("text", F.lit(WORD)))
            .cast("long")
            .alias("size"),
        )
    )
    sources = doc_sizes.groupBy("queue", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets, budget = _allocate_targets(
        materialize(_with_weights(sources, config)), config
    )
    sized_docs = join_dimension(doc_sizes, targets, ["queue"])

    # `row_no` only breaks ties between exact duplicates, so its order does not affect the result.
    sort_keys = ["epoch", "lot", *_ROW_KEY, "row_no"]
    queued = (
        sized_docs.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(config.max_epochs))))
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "epoch", *KEY))
        .select("queue", *sort_keys, "size", "target")
    )
    finish_time = (F.col("rows_before") + F.col("size")) / F.col("target")
    with_finish_times = with_position_and_neighbours(
        queued, ["queue"], sort_keys, weight="size"
    ).select(
        finish_time.alias("finish"),
        "queue",
        F.col("rows_before").alias("served"),
        *_ROW_KEY,
        "row_no",
        "size",
    )
    schedule = with_position_and_neighbours(
        with_finish_times, [], ["finish", "queue", "served"], weight="size"
    )
    schedule = schedule.withColumnRenamed("rows_before", "words_before")
    return sized_docs, schedule.filter(
        F.col("words_before") + F.col("size") / 2 <= budget
    )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_rows = [
            (source, float(weight)) for source, weight in config.weights.items()
        ]
        weights = sources.sparkSession.createDataFrame(
            weight_rows, "named string, weight double"
        )
        weighted = sources.join(
            weights, F.col("source").eqNullSafe(F.col("named")), "left"
        )
    else:
        weight_cycle = F.lit([float(weight) for weight in config.weights])
        index = (F.col("rows_before") % len(config.weights)).cast("int")
        weighted = with_position_and_neighbours(sources, [], ["queue"]).withColumn(
            "weight", F.get(weight_cycle, index)
        )
    return weighted.select(
        "queue", "source_size", F.zeroifnull("weight").alias("weight")
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> tuple[DataFrame, float]:
    """Return each source's `target` and their sum, redistributing any budget that exceeds a source's epoch cap."""
    max_words = config.max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words < words_per_weight * weight
        sum_exprs = (
            F.col("source_size"),
            F.when(is_capped, max_words),
            F.when(~is_capped, weight),
        )
        total_words, capped_words, uncapped_weight = sources.agg(
            *(F.zeroifnull(F.sum(expr)) for expr in sum_exprs)
        ).first()
        next_words_per_weight = (
            (config.budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            target = F.least(max_words, words_per_weight * weight).alias("target")
            return (
                sources.select("queue", "source_size", target),
                capped_words + words_per_weight * uncapped_weight,
            )
        words_per_weight = next_words_per_weight
