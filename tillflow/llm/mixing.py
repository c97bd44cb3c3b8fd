"""Mixing sources by temperature.

A source with a share `p` of all tokens gets a weight in proportion to `p ** exponent`. An exponent
of 1 keeps the natural mix, and 0 weighs all sources alike. Lowering it raises both the entropy of
the mix and the number of epochs for which the smallest source is repeated.

Each source is then hashed into blocks of documents. Every epoch takes the blocks in a new order,
and the source's stream ends where its share of the budget is spent. Only block totals are put in
order, so a source of any size is spread over all tasks.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.llm.tables import materialize_lookup, unique_column_name
from tillflow.operators import ordered

# One job evaluates all the midpoints that this many halvings of the interval could reach.
_BISECTION_STEPS_PER_JOB = 6
_BISECTION_JOBS = 4


@dataclass(frozen=True)
class MixTarget:
    """What the mix has to meet.

    `entropy` is a share of the entropy of equal weights. The exponent is the greatest that reaches
    it, unless a source would then run for more than `max_epochs`: that limit comes first. The
    budget is `budget_tokens`, or else the size of the corpus.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None

    def __post_init__(self):
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or (self.budget_tokens or 0) < 0
        ):
            raise ValueError(f"Out of range: {self}")


class Temperature(NamedTuple):
    """An exponent, the sum of the shares raised to it, and the mix that results."""

    exponent: float
    normaliser: float
    entropy: float
    most_epochs: float


def _evaluate_temperatures(
    shares: DataFrame, low: float, high: float, epochs: float
) -> list[Temperature]:
    """Evaluate evenly spaced exponents. `epochs` is the budget over the size of the corpus."""
    steps = 2**_BISECTION_STEPS_PER_JOB
    share = F.col("share")
    exponent = F.col("exponent")
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(steps)), lambda i: low + (high - low) * i / steps
    )
    raised = F.pow(share, exponent)
    normaliser = F.sum(raised)
    entropy = F.log(normaliser) - exponent * F.sum(raised * F.log(share)) / normaliser
    rows = (
        shares.select(share, F.explode(grid).alias("exponent"))
        .groupBy("exponent")
        .agg(normaliser, entropy, F.max(raised / share) * epochs / normaliser)
    )
    return sorted(Temperature(*row) for row in rows.collect())


def bisect_temperature(
    shares: DataFrame, epochs: float, target: MixTarget
) -> Temperature:
    """Find the exponent for a table with the positive token `share` of each source."""
    if epochs > target.max_epochs:
        raise ValueError(
            f"The budget needs {epochs:.3g} epochs, over {target.max_epochs}"
        )
    grid = _evaluate_temperatures(shares, 0.0, 1.0, epochs)
    wanted_entropy = target.entropy * grid[0].entropy

    def may_rise(point: Temperature) -> bool:
        return point.entropy >= wanted_entropy or point.most_epochs > target.max_epochs

    if may_rise(grid[-1]):
        return grid[-1]
    for job in range(_BISECTION_JOBS):
        if job:
            grid = _evaluate_temperatures(
                shares, grid[0].exponent, grid[-1].exponent, epochs
            )
        while len(grid) > 2:
            middle = len(grid) // 2
            grid = grid[middle:] if may_rise(grid[middle]) else grid[: middle + 1]
    low, high = grid
    return low if low.most_epochs <= target.max_epochs else high


def _assign_blocks(rows: DataFrame, block_docs: int, seed: int) -> DataFrame:
    """Add `block`, the source and a hashed number. As a struct it can be joined on with nulls."""
    rows = rows.withColumn("source_hash", F.xxhash64("source"))
    sizes = rows.groupBy("source_hash").agg(
        F.ceil(F.count("*") / block_docs).alias("blocks")
    )
    number = F.pmod(F.xxhash64(F.lit(seed), "id", "tokens"), F.col("blocks"))
    block = F.struct("source", number.alias("number")).alias("block")
    sized = rows.join(materialize_lookup(sizes, "source-sizes"), "source_hash")
    return sized.select("row", "id", "tokens", block)


def _compute_quotas(blocks: DataFrame, target: MixTarget) -> DataFrame:
    """Return each source's tokens, weight and share of the budget."""
    sources = blocks.groupBy("source").agg(F.sum("block_tokens").alias("source_tokens"))
    sources = storage.materialize(sources, "source-tokens")
    total = sources.agg(F.sum("source_tokens")).first()[0]
    budget = (total or 0) if target.budget_tokens is None else target.budget_tokens
    sources = sources.withColumn("share", F.col("source_tokens") / (total or 1))
    natural = Temperature(1.0, 1.0, math.nan, math.nan)
    found = bisect_temperature(sources, budget / total, target) if total else natural
    weight = F.pow("share", found.exponent) / found.normaliser
    return sources.select(
        "source",
        "source_tokens",
        F.lit(found.exponent).alias("exponent"),
        weight.alias("weight"),
        F.round(weight * budget).cast("bigint").alias("quota"),
    )


def _schedule_blocks(blocks: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Return each use of a block, with the `block_start` at which its source's stream takes it."""
    last_epoch = F.expr("(quota - 1) div source_tokens")
    uses = (
        blocks.join(
            _compute_quotas(blocks, target).filter(F.col("quota") > 0), "source"
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
        .withColumn("number", F.col("block.number"))
        .withColumn("turn", F.xxhash64(F.lit(seed), "epoch", "block"))
    )
    uses = storage.materialize(uses, "block-uses")
    start = ordered.preceding_sum(F.col("block_tokens"))
    uses = ordered.scan(
        uses, ["source"], ["epoch", "turn", "number"], block_start=start
    )
    uses = uses.fillna(0, "block_start").filter(F.col("block_start") < F.col("quota"))
    return uses.select("block", "epoch", "block_start", "quota", "weight", "exponent")


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    target: MixTarget = MixTarget(),
    block_docs: int = 256,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Draw documents so that each source fills its share of the budget, give or take half of one.

    `tokens` is the size of a document. The result has a row per draw, with these columns added or
    replaced: `epoch`, from 0; `position`, from 0 to 1, by which to sort so that the sources
    interleave evenly; the source's `weight`; and the `exponent`. The draws depend on `seed`, not on
    the order or partitioning of the input.

    A null source is a source of its own, and repeated rows and rows without an id are documents
    like any other. Rows that tie in source, id and size are ordered by a hash of their content. A
    document with no or null tokens is never drawn, and an empty table gives no draws.
    """
    source = F.struct(F.col(source_column).alias("name"))
    size = F.greatest(tokens.cast("bigint"), F.lit(0))
    rows = docs.select(F.struct("*"), id_column, source, size)
    rows = _assign_blocks(rows.toDF("row", "id", "source", "tokens"), block_docs, seed)

    blocks = rows.groupBy("block").agg(F.sum("tokens").alias("block_tokens"))
    blocks = blocks.filter(F.col("block_tokens") > 0).withColumn(
        "source", F.col("block.source")
    )
    schedule = _schedule_blocks(storage.materialize(blocks, "blocks"), target, seed)

    hashable = [
        field.name for field in docs.schema if "map<" not in field.simpleString()
    ]
    content = F.xxhash64(*(F.col("row")[name] for name in hashable))
    turn = F.xxhash64(F.lit(seed), "epoch", "id", "tokens")
    in_block = Window.partitionBy("block", "epoch").orderBy(turn, content)
    end = F.sum("tokens").over(
        in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    middle = F.col("block_start") + end - F.col("tokens") / 2
    draws = (
        rows.join(schedule, "block")
        .withColumn("position", F.when(F.col("tokens") > 0, middle / F.col("quota")))
        .filter(F.col("position") < 1)
    )

    added = ["epoch", "position", "weight", "exponent"]
    name = unique_column_name(docs, "draw")
    draws = draws.select("row.*", F.struct(*added).alias(name))
    return draws.withColumns({column: F.col(name)[column] for column in added}).drop(
        name
    )
