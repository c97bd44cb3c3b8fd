"""Process the user and purchase topic backlog, recording progress after each batch."""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.plans.orders.service import (
    AverageBranch,
    OrderBranch,
    open_averages_table,
    create_folder_order_branch,
    serve,
)
from tillflow.records import PURCHASE, USER
from tillflow.sinks.keyed import KeyedTable
from tillflow.sources.tables import read_archived_topics, stream_archived_topics
from tillflow.streaming.job import Batch, Job

NUM_BATCHES = 5
PAUSE_AFTER_BATCH = 2

PROGRESS_SCHEMA = (
    "batch_no bigint, user_offset bigint, purchase_offset bigint, messages_left bigint, "
    "orders bigint, stored_buyers bigint, mean_average double"
)
_OFFSET_TOPICS = {"user_offset": USER.topic, "purchase_offset": PURCHASE.topic}


class ProgressTracker:
    """Records one row of cumulative progress metrics for each non-empty batch."""

    def __init__(self, job: Job, orders: OrderBranch, averages: KeyedTable):
        self.table = job.table("progress", PROGRESS_SCHEMA)
        self._latest = job.bookmark("progress", initial={"batch_no": 0, "orders": 0})
        self._orders = orders.orders
        self._averages = averages

    def record(self, batch: Batch) -> int:
        """Write the batch's progress row and return its batch number."""
        metrics = self._latest.set(batch.id, lambda: self._measure(batch))
        one_row = batch.rows.sparkSession.range(1, numPartitions=1)
        batch.emit(
            one_row.withColumns({name: F.lit(metrics[name]) for name in metrics}),
            self.table,
        )
        return metrics["batch_no"]

    def _measure(self, batch: Batch) -> dict:
        previous = self._latest.get(before=batch.id)

        def latest_offset(name: str) -> Column:
            batch_max = F.max(
                F.when(F.col("topic") == _OFFSET_TOPICS[name], F.col("seq"))
            )
            return F.greatest(batch_max, F.lit(previous.get(name))).alias(name)

        buyer_aggs = F.count("*").alias("stored_buyers"), F.avg("average").alias(
            "mean_average"
        )
        return {
            "batch_no": previous["batch_no"] + 1,
            **batch.rows.agg(*map(latest_offset, _OFFSET_TOPICS)).first().asDict(),
            "messages_left": batch.rows_left,
            "orders": previous["orders"] + self._orders.read_write(batch.id).count(),
            **self._averages.read().agg(*buyer_aggs).first().asDict(),
        }


def catch_up(
    job: Job, messages: DataFrame, pause_after: int | None = None
) -> DataFrame:
    """Run the full service and return its progress, cancelling after batch `pause_after` if set."""
    orders = create_folder_order_branch(job, "every")
    averages = open_averages_table(job)
    progress = ProgressTracker(job, orders, averages)

    def record_progress(batch: Batch) -> None:
        if progress.record(batch) == pause_after:
            job.cancel()

    serve(job, messages, orders, AverageBranch(job, averages), record_progress)
    return progress.table.read()


def order_backlog_catch_up(
    spark: SparkSession,
    data_dir: str,
    job_folder: str | None = None,
    batches: int = NUM_BATCHES,
    pause_after: int = PAUSE_AFTER_BATCH,
) -> DataFrame:
    """Process the archived topics in batches (five by default) and return per-batch progress.

    The job is cancelled after `pause_after` batches and then resumed, without affecting the result.
    """
    folder = job_folder or storage.new_work_folder(spark, "job")

    def compute_batch_sizes() -> str:
        topics = read_archived_topics(
            spark, data_dir, *_OFFSET_TOPICS.values()
        ).groupBy("topic")
        sizes = {
            topic: math.ceil(count / batches)
            for topic, count in topics.count().collect()
        }
        return json.dumps(dict.fromkeys(_OFFSET_TOPICS.values(), 1) | sizes)

    sizes = json.loads(Job(spark, folder).remember("batch_rows", compute_batch_sizes))
    messages = stream_archived_topics(spark, data_dir, *_OFFSET_TOPICS.values())
    catch_up(Job(spark, folder, batch_rows=sizes), messages, pause_after)
    return catch_up(Job(spark, folder, batch_rows=sizes), messages)
