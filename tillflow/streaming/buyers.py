"""Per-buyer state for purchase streams."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import to_micros
from tillflow.operators.idle import split_blocks_with_timeout
from tillflow.operators.ordered import overall_sum, running_max, running_sum, scan
from tillflow.operators.spend import BLOCK_SIZE, full_blocks
from tillflow.streaming.carry import is_before, max_timestamp_micros, union_with_state
from tillflow.streaming.job import Batch, Job

_CARRIED_FIRST = ["is_new", "seq"]


class BuyerPurchaseState:
    """Numbers each buyer's qualifying purchases across batches, keeping the last `memory` in state.

    The oldest retained row also aggregates all earlier purchases: `weight` is a row's contribution
    to the buyer's purchase count, and `spend` is its contribution to the running total.
    """

    def __init__(self, job: Job, memory: int):
        job.pin(remembered_purchases=memory)
        self._memory = memory
        self._recent = job.keyed_state(
            "recent_purchases",
            "uid bigint, seq bigint, amount double, weight bigint, spend double",
            ["uid"],
        )

    def advance(self, batch: Batch, purchases: DataFrame) -> DataFrame:
        """Return new and retained purchases with `purchase_no`, `total` and `is_new` columns."""
        new_df = batch.cache(purchases.select("uid", "seq", "amount"))
        df = union_with_state(
            new_df.withColumns({"weight": F.lit(1), "spend": F.col("amount")}),
            self._recent.lookup(new_df.select("uid"), before=batch.id),
        )
        numbered_df = scan(
            df,
            ["uid"],
            _CARRIED_FIRST,
            purchase_no=running_sum(F.col("weight")),
            total=running_sum(F.col("spend")),
            last_no=overall_sum(F.col("weight")),
        )
        batch.save(self._to_remember(batch.cache(numbered_df)), self._recent)
        return numbered_df.select(
            "uid", "seq", "amount", "purchase_no", "total", "is_new"
        )

    def _to_remember(self, numbered_df: DataFrame) -> DataFrame:
        offset_from_last = F.col("last_no") - F.col("purchase_no")
        is_oldest = offset_from_last == self._memory - 1
        return numbered_df.filter(offset_from_last < self._memory).withColumns(
            {
                "weight": F.when(is_oldest, F.col("purchase_no")).otherwise(1),
                "spend": F.when(is_oldest, F.col("total")).otherwise(F.col("amount")),
            }
        )


class BlockAverages:
    """Averages each buyer's qualifying purchases in fixed-size tumbling blocks, across batches."""

    def __init__(self, job: Job, size: int = BLOCK_SIZE):
        self._size = size
        self._ledger = BuyerPurchaseState(job, memory=max(size - 1, 1))

    def advance(
        self, batch: Batch, purchases: DataFrame, *extra_aggs: Column
    ) -> DataFrame:
        """Return the blocks completed by these purchases, including any `extra_aggs`."""
        df = self._ledger.advance(batch, purchases)
        is_new = F.max("is_new").alias("is_new")
        return (
            full_blocks(df, is_new, *extra_aggs, size=self._size)
            .filter("is_new")
            .drop("is_new")
        )


class TimedBlockAverages:
    """Averages purchases in blocks that also close on a per-buyer idle timeout, in arrival time."""

    def __init__(self, job: Job, idle: timedelta, size: int = BLOCK_SIZE):
        job.pin(block_size=size, idle=idle)
        self._idle = idle
        self._size = size
        self._idle_before = job.bookmark("idle_before", initial=-math.inf)
        self._last_blocks = job.keyed_state(
            "last_blocks",
            "uid bigint, window_no bigint, weight bigint, amount double, arrived_at timestamp",
            ["uid"],
        )

    def advance(self, batch: Batch) -> DataFrame:
        """Return newly closed blocks. Rows missing `uid` or `amount` only advance the watermark."""
        batch_df = batch.cache(batch.rows)
        prev_watermark = self._idle_before.get(before=batch.id)
        watermark = self._idle_before.set(
            batch.id,
            lambda: max(
                prev_watermark,
                max_timestamp_micros(batch_df, "arrived_at") - to_micros(self._idle),
            ),
        )
        was_idle = is_before("arrived_at", prev_watermark)
        is_idle = is_before("arrived_at", watermark)
        has_purchases = F.col("weight") > 0
        new_df = batch_df.dropna(subset=["uid", "amount"]).withColumn(
            "weight", F.lit(1)
        )
        state_df = self._last_blocks.read_unsettled(before=batch.id)
        timed_out_df = state_df.filter(has_purchases & is_idle & ~was_idle)
        buyers = new_df.select("uid").union(timed_out_df.select("uid"))
        df = batch.cache(
            union_with_state(new_df, self._last_blocks.lookup(buyers, before=batch.id))
        )
        closed_by = F.when(F.col("weight") == self._size, "count").when(is_idle, "idle")
        blocks = split_blocks_with_timeout(df, self._size, self._idle).withColumn(
            "closed_by", closed_by
        )
        batch.save(self._to_remember(batch.cache(blocks)), self._last_blocks)
        return blocks.filter(has_purchases & F.isnotnull("closed_by")).select(
            "uid",
            "window_no",
            F.col("weight").cast("int").alias("purchases"),
            (F.col("amount") / F.col("weight")).alias("average"),
            "closed_by",
        )

    @staticmethod
    def _to_remember(blocks: DataFrame) -> DataFrame:
        """Return each buyer's last block as state. If closed, it keeps its number but no totals."""
        is_open = F.isnull("closed_by")
        return blocks.groupBy("uid").agg(
            F.max("window_no").alias("window_no"),
            F.sum(F.when(is_open, F.col("weight")).otherwise(0)).alias("weight"),
            F.sum(F.when(is_open, F.col("amount"))).alias("amount"),
            F.max("arrived_at").alias("arrived_at"),
        )


class ProductHistory:
    """Summarizes each buyer's purchase history from a running count per buyer and product."""

    def __init__(self, job: Job):
        self._counts = job.keyed_state(
            "product_counts",
            "uid bigint, product string, weight bigint",
            ["uid", "product"],
        )
        self._summaries = job.keyed_state(
            "history_summaries",
            "uid bigint, weight bigint, new_products bigint, product string, times_bought bigint",
            ["uid"],
        )

    def advance(self, batch: Batch) -> DataFrame:
        """Return the buyer's running summary for each `uid, product, seq` row in the batch."""
        purchases = self._count_products(batch)
        df = union_with_state(
            purchases.withColumn(
                "new_products", (F.col("times_bought") == 1).cast("bigint")
            ),
            self._summaries.lookup(purchases.select("uid"), before=batch.id),
        )
        # Break ties in favor of the product that reached the count first.
        ranking_key = F.struct("times_bought", F.bitwise_not("seq"), "product")
        summaries = scan(
            df,
            ["uid"],
            _CARRIED_FIRST,
            history_size=running_sum(F.col("weight")),
            distinct_products=running_sum(F.col("new_products")),
            top=running_max(ranking_key),
            final_size=overall_sum(F.col("weight")),
        ).filter("is_new")
        summaries = batch.cache(
            summaries.select(
                "uid",
                "seq",
                "history_size",
                "distinct_products",
                F.col("top.product").alias("top_product"),
                F.col("top.times_bought").alias("top_count"),
                (F.col("history_size") == F.col("final_size")).alias("is_last"),
            )
        )
        latest_summaries = summaries.filter("is_last").withColumnsRenamed(
            {
                "history_size": "weight",
                "distinct_products": "new_products",
                "top_product": "product",
                "top_count": "times_bought",
            }
        )
        batch.save(latest_summaries, self._summaries)
        return summaries.drop("is_last")

    def _count_products(self, batch: Batch) -> DataFrame:
        keys = self._counts.keys
        new_df = batch.cache(batch.rows).withColumn("weight", F.lit(1))
        df = union_with_state(
            new_df, self._counts.lookup(new_df.select(keys), before=batch.id)
        )
        running_counts = scan(
            df, keys, _CARRIED_FIRST, times_bought=running_sum(F.col("weight"))
        )
        purchases = batch.cache(running_counts.filter("is_new").drop("is_new"))
        latest_counts = purchases.groupBy(keys).agg(
            F.max("times_bought").alias("weight")
        )
        batch.save(latest_counts, self._counts)
        return purchases
