"""Business rules and defaults shared by all jobs."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property

DEFAULT_HUB = "BLR"

# Trailing windows, shortest first. Each looks back this far from the calculation time and has no upper bound.
WINDOWS = {
    "24h": timedelta(hours=24),
    "7d": timedelta(days=7),
    "30d": timedelta(days=30),
}
DEFAULT_WINDOW = "30d"

ON_TIME_MINUTES = 15
MIN_RANKED_FLIGHTS = 5

# Weights of the composite score.
ARRIVAL_WEIGHT = 0.4
DEPARTURE_WEIGHT = 0.3
DELAY_WEIGHT = 0.3

# Menu option that disables the airline filter.
ALL_AIRLINES = "All Airlines"

POLL_INTERVAL = timedelta(seconds=60)
SNAPSHOT_INTERVAL = timedelta(minutes=15)


@dataclass(frozen=True)
class PaginationConfig:
    """Feed pagination settings: records per page, attempts per page, and pages per direction (None for no limit).

    ``directions`` selects the lists to poll: 0 for the hub's departures and 1 for its arrivals. The poller
    and the job that loads its responses must use the same settings.
    """

    page_size: int = 100
    max_attempts: int = 5
    max_pages: int | None = None
    directions: tuple[int, ...] = (0, 1)

    def __post_init__(self) -> None:
        if (
            self.page_size < 1
            or self.max_attempts < 1
            or (self.max_pages is not None and self.max_pages < 1)
        ):
            raise ValueError(f"paging limits must be positive: {self}")
        if self.directions not in ((0,), (1,), (0, 1)):
            raise ValueError(
                f"the feed's directions are 0, 1 or both, not {self.directions}"
            )


@dataclass(frozen=True)
class SnapshotSchedule:
    """Calculation times from ``start`` to ``end`` inclusive, at intervals of ``step``."""

    start: datetime
    end: datetime
    step: timedelta = SNAPSHOT_INTERVAL

    def __post_init__(self) -> None:
        if self.step <= timedelta(0) or self.end < self.start:
            raise ValueError(
                f"can't step from {self.start} to {self.end} by {self.step}"
            )

    @cached_property
    def times(self) -> list[datetime]:
        return [
            self.start + index * self.step
            for index in range((self.end - self.start) // self.step + 1)
        ]


def utc_now() -> datetime:
    """Return the current time as naive UTC, the convention for all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
