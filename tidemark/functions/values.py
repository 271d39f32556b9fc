"""Column expressions for a reading's 32-bit value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The expected value range for a healthy sensor.
NORMAL_MIN = 0
NORMAL_MAX = 99

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

BUCKETS = 4
BAND_WIDTH = 10


def is_normal(value: str = "value") -> Column:
    """Check whether the value is within the normal range."""
    return F.expr(f"{value} >= {NORMAL_MIN} AND {value} <= {NORMAL_MAX}")


def clamp_to_normal(value: Column) -> Column:
    """Clamp the value to the normal range."""
    return F.greatest(F.least(value, F.lit(NORMAL_MAX)), F.lit(NORMAL_MIN))


def bucket(value: str = "value") -> Column:
    """Return the remainder after dividing by four, preserving the sign: -7 gives -3."""
    return F.expr(f"{value} % {BUCKETS}")


def band(value: str = "value") -> Column:
    """Bin the value into bands of ten, with underflow and overflow bands for abnormal values."""
    return F.expr(
        f"IF({value} < {NORMAL_MIN}, -1, int(least({value}, {NORMAL_MAX + 1}) div {BAND_WIDTH}))"
    )


def wrap_to_int(total: str) -> Column:
    """Convert ``total`` to a signed 32-bit integer, wrapping around on overflow."""
    return F.expr(f"int(shiftright(shiftleft({total}, 32), 32))")
