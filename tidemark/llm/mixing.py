"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled every epoch. The virtual finish time of a document
copy is its source's cumulative word count, including that copy, divided by the source's target.
Sorting all copies by finish time interleaves the sources in the target proportions, so any long
contiguous slice of the mix is also balanced. The mix is truncated at the word budget.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.llm.staging import row_key, stage, stage_and_measure
from tidemark.operators.scan import running
from tidemark.operators.skew import lookup_join
from tidemark.session import shuffle_partitions

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of low-order position bits that `running` sorts within a single task.
_RANGE_BITS = 16


@dataclass(frozen=True)
class MixResult:
    """Result of `mix_sources`. `queue` has one row per document and epoch, whether `chosen` or not."""

    docs: DataFrame
    key: Column
    id_col: str
    queue: DataFrame

    def schedule(self) -> DataFrame:
        """Return the selected copies: id, `source`, `epoch`, `size`, `finish` and `start` (word offset in the mix)."""
        id_col = F.col("key.id").alias(self.id_col)
        return self.queue.filter("chosen").select(
            id_col, "origin.source", "epoch", "size", "finish", "start"
        )

    def shares(self) -> DataFrame:
        """Return one row per input row: id, `size`, `source_size`, `target`, `taken` words, `source` and `copies`."""
        return (
            self.queue.groupBy(
                "seq", "key.id", "size", "source_size", "target", "origin.source"
            )
            .agg(F.count_if("chosen").alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(
                F.col("id").alias(self.id_col),
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "copies",
            )
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, repeated once per selected copy."""
        copy_counts = self.queue.filter("chosen").groupBy("key").count()
        unique_docs = self.docs.select(
            self.key.alias("key"), F.struct("*").alias("row")
        ).dropDuplicates(["key"])
        return (
            unique_docs.join(copy_counts, "key")
            .select("row", F.explode(F.sequence(F.lit(1), "count")))
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    *,
    budget_words: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixResult:
    """Sample and order whole documents so that the word budget is split across sources by weight.

    A source contributes at most `max_epochs` times its word count; any shortfall is redistributed
    to the other sources by weight. The mix ends at the document boundary nearest to the budget, and
    at every point each source is within one of its documents of its target share. The result is
    deterministic for a given seed, regardless of partitioning.

    Null and empty texts have no words and are never selected. A null source is treated as a separate
    source, and null ids are allowed. Duplicate rows count as separate documents. Ties in finish time
    are broken by source. Texts are never truncated, other columns pass through unchanged, and empty
    input produces empty output.

    Args:
        weights: A mapping from source to weight, or an expression over `source`, `source_size` and
            `source_rank` (zero-based, in code point order, nulls last). Sources without a positive
            weight contribute nothing.
        budget_words: Size of the mix in words. Defaults to `budget_share` times the word count of `docs`.
    """
    require_at_least("max_epochs", max_epochs, 1)
    if (budget_share if budget_words is None else budget_words) < 0:
        raise ValueError("the budget must not be negative")
    key = row_key(id_col, source_col, F.isnull(source_col), text_col)
    doc_sizes, corpus_stats = stage_and_measure(
        docs.select(
            key.alias("key"),
            F.struct(F.col(source_col).cast("string").alias("source")).alias("origin"),
            F.coalesce(F.regexp_count(text_col, F.lit(_WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
            F.monotonically_increasing_id().alias("seq"),
        ),
        words="coalesce(sum(size), 0)",
    )
    budget = float(
        budget_share * corpus_stats["words"] if budget_words is None else budget_words
    )
    targets = _allocate_budget(doc_sizes, _clamp_weight(weights), budget, max_epochs)
    copies = lookup_join(doc_sizes, targets, ["origin"]).withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    # Use several ranges per task to balance the load. The number of ranges does not affect the order.
    position_bits = (
        _RANGE_BITS + (8 * shuffle_partitions(docs.sparkSession)).bit_length()
    )
    return MixResult(
        docs,
        key,
        id_col,
        _select_within_budget(
            stage(_compute_finish_times(copies, seed, position_bits)),
            budget,
            position_bits,
        ),
    )


def _clamp_weight(weights: Mapping[str | None, float] | Column) -> Column:
    if not isinstance(weights, Column):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        weights = F.coalesce(*weight_exprs, F.lit(0.0))
    return F.greatest(weights.cast("double"), F.lit(0.0))


def _allocate_budget(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling, with one row per source.

    Sources are sorted in the order they are exhausted. For each source, assuming that all earlier
    ones are exhausted gives a lower bound on the water level (words per unit of weight). The bound
    is exact for one source, so the maximum is the true level.
    """
    exhaustion_window = Window.orderBy(F.try_divide("cap", "weight"), "source_rank")
    preceding_capacity = F.sum("cap").over(
        exhaustion_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("cap")
    preceding_weight = F.sum("weight").over(
        exhaustion_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("weight")
    global_window = Window.partitionBy()
    return (
        doc_sizes.groupBy("origin.source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_rank",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", weight)
        .withColumn(
            "cap", F.expr(f"if(weight > 0, {max_epochs} * double(source_size), 0D)")
        )
        .withColumn(
            "level",
            F.try_divide(
                budget - preceding_capacity,
                F.sum("weight").over(global_window) - preceding_weight,
            ),
        )
        .withColumn(
            "target",
            F.least("cap", F.col("weight") * F.max("level").over(global_window)),
        )
        .select(F.struct("source").alias("origin"), "source_size", "target")
    )


def _compute_finish_times(
    copies: DataFrame, seed: int, position_bits: int
) -> DataFrame:
    """Order each source's copies by a seeded hash and compute their virtual finish times.

    The cumulative word count is partitioned by hash range so that no task holds an entire source.
    """
    shuffled = (
        copies.withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
        .withColumn(
            "place",
            F.shiftright("draw", 64 - position_bits) + (1 << (position_bits - 1)),
        )
        .withColumn("words", F.col("size"))
    )
    order_cols = ["place", "draw", "key", "seq"]
    return (
        running(
            shuffled,
            ["origin", "epoch"],
            order_cols,
            {"words": F.sum},
            position_bits=position_bits,
        )
        .withColumn("finish", F.expr("try_divide(epoch * source_size + words, target)"))
        .drop("place", "words")
    )


def _select_within_budget(
    copies: DataFrame, budget: float, position_bits: int
) -> DataFrame:
    """Range-partition and sort copies by finish time, and flag those whose midpoint is within the budget."""
    is_eligible = F.expr("size > 0 AND target > 0")
    # Targets are met at time 1, and finish times are uniform until then. Compress the long tail into range.
    position = F.floor((1 - 1 / (1 + F.col("finish"))) * (1 << position_bits))
    eligible = copies.filter(is_eligible).withColumns(
        {"place": position, "end": F.col("size")}
    )
    scheduled = running(
        eligible,
        [],
        ["place", "finish", "origin", "epoch", "draw"],
        {"end": F.sum},
        position_bits=position_bits,
    )
    return (
        scheduled.withColumns(
            {
                "start": F.expr("end - size"),
                "chosen": F.expr("end - size / 2") <= budget,
            }
        )
        .unionByName(
            copies.filter(~is_eligible).withColumn("chosen", F.lit(False)),
            allowMissingColumns=True,
        )
        .drop("place", "draw", "end")
    )
