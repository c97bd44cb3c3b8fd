"""Stream-stream joins of the user and purchase feeds.

Each class takes a batch of the merged feeds, as returned by `operators.pairing.arrivals`. The feeds
advance independently, so a batch may contain today's purchases with yesterday's users.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import to_micros
from tillflow.operators.pairing import (
    ARRIVAL_SCHEMA,
    join_all_pairs,
    first_pair_orders,
    join_within_horizon,
    select_purchases,
    assign_shipping_status,
    select_users,
    with_first_pair,
)
from tillflow.records import PURCHASE, USER
from tillflow.sinks.keyed import LogTable
from tillflow.streaming.carry import backdate_state, union_with_state
from tillflow.streaming.clocks import Watermarks, WatermarkTracker
from tillflow.streaming.job import Batch, Job


def _buffer_pending_rows(
    batch: Batch, df: DataFrame, buffer: LogTable, until: Column
) -> None:
    """Append the rows for which `until` is still false to `buffer`.

    Releasing rows never rewrites the buffer: the saved watermarks identify the released ones.
    """
    batch.save(df.filter(~until), buffer, replace=batch.is_last, keep=~until)


def _release_ready_rows(
    batch: Batch,
    new_df: DataFrame,
    buffer: LogTable,
    previous: Watermarks,
    current: Watermarks,
) -> DataFrame:
    """Return the new and buffered rows that both watermarks pass in this batch; buffer the rest."""
    _buffer_pending_rows(batch, new_df, buffer, until=current.both_passed())
    buffered_df = buffer.read(before=batch.id).filter(~previous.both_passed())
    return new_df.unionByName(buffered_df).filter(current.both_passed())


class AllPairsJoin:
    """Emits an order for every user record and purchase pair of an account, with no time bound.

    Any row may match again later, so state is never evicted. Each side of a batch looks up only
    its own join keys in the other side's state, and skew handling uses the batch's actual hot keys.
    """

    columns = "user_seq bigint, purchase_seq bigint, uid bigint, address string, product string"
    holds_rows_back = False

    def __init__(self, job: Job):
        user_schema = "uid bigint, user_seq bigint, user_at timestamp, address string"
        purchase_schema = (
            "uid bigint, purchase_seq bigint, purchase_at timestamp, product string"
        )
        self._users = job.state("users", user_schema, lookup_key="uid")
        self._purchases = job.state("purchases", purchase_schema, lookup_key="uid")

    def advance(self, batch: Batch, merged_df: DataFrame) -> DataFrame:
        users_df = select_users(merged_df)
        purchases_df = select_purchases(merged_df)
        stored_users_df = batch.cache(
            self._users.lookup(purchases_df.select("uid"), before=batch.id)
        )
        stored_purchases_df = batch.cache(
            self._purchases.lookup(users_df.select("uid"), before=batch.id)
        )
        batch.save(users_df, self._users)
        batch.save(purchases_df, self._purchases)
        orders_df = join_all_pairs(users_df.unionByName(stored_users_df), purchases_df)
        if stored_purchases_df.isEmpty():
            return orders_df
        return orders_df.unionByName(join_all_pairs(users_df, stored_purchases_df))


class FirstPairJoin:
    """Joins an account's first user record and first purchase, re-emitting on each arrival."""

    columns = "trigger_topic string, trigger_seq bigint, uid bigint, address string, product string"
    holds_rows_back = True

    def __init__(self, job: Job):
        self._clocks = WatermarkTracker(job)
        self._held = job.state("held", ARRIVAL_SCHEMA)
        self._firsts = job.keyed_state("firsts", ARRIVAL_SCHEMA, ["uid", "is_purchase"])

    def advance(self, batch: Batch, merged_df: DataFrame) -> DataFrame:
        watermarks = self._clocks.advance(batch, merged_df)
        self._clocks.set_alarm(batch)
        ready_df = batch.cache(
            _release_ready_rows(batch, merged_df, self._held, *watermarks)
        )
        state_df = backdate_state(
            self._firsts.lookup(ready_df.select("uid"), before=batch.id)
        )
        new_df = batch.cache(
            with_first_pair(union_with_state(ready_df, state_df)).filter("is_new")
        )
        first_seq = F.when(F.col("is_purchase"), F.col("first_purchase.seq")).otherwise(
            F.col("first_user.seq")
        )
        batch.save(new_df.filter(F.col("seq") == first_seq), self._firsts)
        topic = F.when(F.col("is_purchase"), PURCHASE.topic).otherwise(USER.topic)
        return first_pair_orders(new_df).withColumn("trigger_topic", topic)


class BufferedAddressJoin:
    """Joins each purchase to the account's address as of the purchase's arrival.

    If there is none yet, the purchase is buffered for up to `patience` until the first one arrives.
    """

    def __init__(self, job: Job, patience: timedelta):
        job.pin(patience=patience)
        self._patience = patience
        self._clocks = WatermarkTracker(job)
        self._held = job.state("held", ARRIVAL_SCHEMA)
        self._waiting = job.state("waiting", ARRIVAL_SCHEMA)
        self._addresses = job.keyed_state("addresses", ARRIVAL_SCHEMA, ["uid"])

    def advance(self, batch: Batch, merged_df: DataFrame) -> DataFrame:
        """Return the `assign_shipping_status` output for purchases whose status is now final."""
        previous, current = self._clocks.advance(batch, merged_df)
        ready_df = _release_ready_rows(batch, merged_df, self._held, previous, current)
        buffered_df = self._waiting.read(before=batch.id).filter(
            ~previous.both_passed(self._patience)
        )
        keys_df = ready_df.unionByName(buffered_df).select("uid")
        addresses_df = batch.cache(self._addresses.lookup(keys_df, before=batch.id))
        self._save_addresses(
            batch,
            union_with_state(ready_df.filter(~F.col("is_purchase")), addresses_df),
        )

        unshipped_df = buffered_df.join(addresses_df, "uid", "left_anti")
        state_df = unshipped_df.unionByName(addresses_df).unionByName(
            backdate_state(addresses_df)
        )
        status_df = batch.cache(
            assign_shipping_status(union_with_state(ready_df, state_df), self._patience)
        )
        is_unmatched = F.col("status") == "expired"
        is_timed_out = current.both_passed(self._patience)
        _buffer_pending_rows(
            batch,
            status_df.filter(is_unmatched & F.col("is_new")),
            self._waiting,
            until=is_timed_out,
        )
        if not batch.is_last:
            deadline = F.unix_micros(F.min("arrived_at")) + to_micros(self._patience)
            pending_df = status_df.filter(is_unmatched & ~is_timed_out)
            self._clocks.set_alarm(batch, pending_df.agg(deadline).first()[0])
        return status_df.filter(~is_unmatched | is_timed_out)

    def _save_addresses(self, batch: Batch, users_df: DataFrame) -> None:
        latest = F.max_by(
            F.struct(*users_df.columns), F.struct("arrived_at", "seq")
        ).alias("latest")
        latest_df = users_df.groupBy("uid").agg(latest).select("latest.*")
        batch.save(latest_df.filter("is_new"), self._addresses)


class IntervalJoin:
    """Joins user records to purchases up to `horizon` later, then evicts both from state.

    A match is emitted as soon as both rows arrive, so waiting for an idle feed adds no latency.
    """

    def __init__(self, job: Job, horizon: timedelta):
        job.pin(horizon=horizon)
        self.held = job.state("held", ARRIVAL_SCHEMA)
        self._clocks = WatermarkTracker(job, waits_for_quiet_feed=True)
        self._horizon = horizon

    def advance(self, batch: Batch, merged_df: DataFrame) -> DataFrame:
        new_df = batch.cache(merged_df)
        previous, current = self._clocks.advance(batch, new_df)
        buffered_df = self.held.read(before=batch.id).filter(~self._is_done(previous))
        _buffer_pending_rows(batch, new_df, self.held, until=self._is_done(current))
        pairs_df = join_within_horizon(
            select_users(new_df.unionByName(buffered_df)),
            select_purchases(new_df),
            self._horizon,
        )
        if select_users(new_df).isEmpty():
            return pairs_df
        return pairs_df.unionByName(
            join_within_horizon(
                select_users(new_df), select_purchases(buffered_df), self._horizon
            )
        )

    def _is_done(self, watermarks: Watermarks) -> Column:
        is_evictable_purchase = F.col("is_purchase") & watermarks.purchases_passed()
        return watermarks.users_passed() & (
            is_evictable_purchase | watermarks.purchases_passed(self._horizon)
        )
