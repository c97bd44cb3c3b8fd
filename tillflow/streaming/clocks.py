"""Watermarks of the user and purchase feeds, for jobs that merge them by arrival time.

A feed's watermark is its latest arrival time: it may still deliver rows at that time, but no
earlier ones. On an unbounded input, an idle feed would block the other indefinitely, so it is
assumed to be at most a fixed *lag* behind the current stream time. Stream time is the latest
arrival time of either feed plus the processing time elapsed since a row was last received.
"""

import math
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import to_micros
from tillflow.streaming.carry import is_before
from tillflow.streaming.job import QUIET_TIME, Batch, Job

_MIN_TIME = -math.inf
_INITIAL_FEED_STATE = {"newest": _MIN_TIME, "heard_at": None, "clock": _MIN_TIME}


class Watermarks(NamedTuple):
    """The times, in epoch microseconds, before which each feed is complete."""

    users: float
    purchases: float

    def users_passed(self) -> Column:
        return is_before("arrived_at", self.users)

    def purchases_passed(self, delay: timedelta = timedelta()) -> Column:
        return is_before("arrived_at", self.purchases - to_micros(delay))

    def both_passed(self, delay: timedelta = timedelta()) -> Column:
        """Return whether both watermarks are more than `delay` past a row's arrival time."""
        return is_before("arrived_at", min(self) - to_micros(delay))


class WatermarkTracker:
    """Advances the feed watermarks with each batch.

    If set, the job's `max_feed_lag` applies whether or not a feed is idle. Otherwise, a feed's
    watermark advances with processing time once it has been idle for `QUIET_TIME`, unless
    `waits_for_quiet_feed` is set. On a bounded input or during a backlog, only new rows advance it.
    """

    def __init__(self, job: Job, waits_for_quiet_feed: bool = False):
        self._job = job
        self._bookmark = job.bookmark(
            "clocks", initial=[_INITIAL_FEED_STATE, _INITIAL_FEED_STATE]
        )
        self._lag = to_micros(
            QUIET_TIME if job.max_feed_lag is None else job.max_feed_lag
        )
        if job.max_feed_lag is not None:
            self._silence = 0
        else:
            self._silence = math.inf if waits_for_quiet_feed else to_micros(QUIET_TIME)

    def advance(self, batch: Batch, rows: DataFrame) -> tuple[Watermarks, Watermarks]:
        """Update the watermarks from `rows` and return their values before and after the batch."""
        previous_feeds = self._bookmark.get(before=batch.id)
        previous = Watermarks(*(feed["clock"] for feed in previous_feeds))
        if batch.is_last:
            return previous, Watermarks(math.inf, math.inf)
        feeds = self._bookmark.set(
            batch.id, lambda: self._moved(batch, rows, previous_feeds)
        )
        return previous, Watermarks(*(feed["clock"] for feed in feeds))

    def set_alarm(self, batch: Batch, deadline: int | None = None) -> None:
        """Set a timer for when both watermarks would pass all rows if the feeds stayed idle.

        If they already have, the timer targets `deadline` instead. A scheduled run waits for it
        only if `max_feed_lag` is set or a feed delivered no rows. While both feeds are active, the
        lagging one will continue in the next run.
        """
        if batch.is_last:
            return
        feeds = self._bookmark.get()
        max_arrival, last_seen_at = (
            max(feed[key] for feed in feeds) for key in ("newest", "heard_at")
        )
        if (
            max_arrival > _MIN_TIME
            and min(feed["clock"] for feed in feeds) <= max_arrival
        ):
            deadline = max_arrival
        if deadline is not None:
            batch.wake_at = last_seen_at + deadline - max_arrival + self._lag + 1
            has_idle_feed = any(feed["heard_at"] < last_seen_at for feed in feeds)
            batch.waits_for_wake = self._job.max_feed_lag is not None or has_idle_feed

    def _moved(
        self, batch: Batch, rows: DataFrame, previous_feeds: list[dict]
    ) -> list[dict]:
        is_purchase = F.col("is_purchase")
        arrival = F.unix_micros("arrived_at")
        now = batch.started_at
        max_arrivals_df = rows.agg(
            F.max(F.when(~is_purchase, arrival)), F.max(F.when(is_purchase, arrival))
        )
        feeds = [
            dict(feed, heard_at=feed["heard_at"] or now) for feed in previous_feeds
        ]
        for feed, max_arrival in zip(feeds, max_arrivals_df.first()):
            if max_arrival is not None:
                feed.update(newest=max(feed["newest"], max_arrival), heard_at=now)

        max_arrival, last_seen_at = (
            max(feed[key] for feed in feeds) for key in ("newest", "heard_at")
        )
        is_caught_up = not self._job.will_end and not batch.rows_left
        for feed in feeds:
            should_extrapolate = (
                is_caught_up and now - feed["heard_at"] >= self._silence
            )
            extrapolated = (
                max_arrival + now - last_seen_at - self._lag
                if should_extrapolate
                else _MIN_TIME
            )
            feed["clock"] = max(feed["clock"], feed["newest"], extrapolated)
        return feeds
