"""Retry helper for idempotent operations."""

import logging
import time
from collections.abc import Callable

logger = logging.getLogger(__name__)


def with_retries(
    action: Callable[[], None],
    retryable_errors: tuple[type[Exception], ...],
    max_retries: int,
    delay_seconds: float,
) -> None:
    """Run `action`, retrying up to `max_retries` times on any of `retryable_errors`."""
    for attempt in range(1, max_retries + 1):
        try:
            action()
            return
        except retryable_errors as error:
            logger.warning("Retry %d of %d after: %s", attempt, max_retries, error)
            time.sleep(delay_seconds)
    action()
