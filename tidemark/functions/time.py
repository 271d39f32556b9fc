"""Event-time arithmetic on epoch milliseconds, independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WINDOW_MS = 6 * HOUR_MS

# The first and last millisecond of the years 1 to 9999.
EARLIEST_MS = -62135596800000
LATEST_MS = 253402300799999


def floor_to(ms: str, step_ms: int) -> Column:
    """Round ``ms`` down to a multiple of ``step_ms``, including for timestamps before 1970."""
    return F.expr(f"({ms}) - pmod({ms}, {step_ms}L)")


def time_sort_key(ms: str, tie_breaker: str) -> Column:
    """Pack a timestamp and a 64-bit tie-breaker into a single numeric sort key.

    A numeric key lets Spark use hash aggregation, whereas a struct forces sort aggregation.
    """
    return F.expr(f"CAST({ms} AS DECIMAL(17, 0)) * {2**64}BD + ({tie_breaker})")


def utc_date(ms: str) -> Column:
    """Convert ``ms`` to a UTC date."""
    return F.expr(
        f"date_from_unix_date(int((({ms}) - pmod({ms}, {DAY_MS})) div {DAY_MS}))"
    )


def format_utc_date(ms: str) -> Column:
    """Format the UTC date of ``ms`` as ``yyyy-MM-dd``."""
    return utc_date(ms).cast("string")


def arrival_day(ms: str = "arrival_ms") -> Column:
    """Return the UTC arrival date as a string, or ``unknown`` if the queue did not record it."""
    return F.coalesce(format_utc_date(ms), F.lit("unknown"))


@dataclass(frozen=True)
class Windows:
    """Tumbling event-time windows, aligned to the epoch, with an exclusive end.

    A window closes once time has reached its end plus ``grace_ms``.
    """

    length_ms: int = WINDOW_MS
    grace_ms: int = 0

    def __post_init__(self) -> None:
        if self.length_ms < 1 or self.grace_ms < 0:
            raise ValueError(
                f"windows need a positive length and no negative grace: {self}"
            )

    @property
    def lifetime_ms(self) -> int:
        """The time from a window's start until it closes, including the grace period."""
        return self.length_ms + self.grace_ms

    def start(self, ms: str = "ts_ms") -> Column:
        """Return the start of the window containing ``ms``."""
        return floor_to(ms, self.length_ms)

    def closed_at(self, now_ms: Column, ms: str = "ts_ms") -> Column:
        """Check whether the window containing ``ms`` is closed at ``now_ms`` (false if null)."""
        return F.coalesce(self.start(ms) + self.lifetime_ms <= now_ms, F.lit(False))


SIX_HOURS = Windows()
