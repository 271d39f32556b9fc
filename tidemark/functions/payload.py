"""Encode and parse reading payloads in the wire format ``<value> <epoch milliseconds>``."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.time import EARLIEST_MS, LATEST_MS
from tidemark.functions.values import INT_MAX, INT_MIN

# An optional sign, any leading zeros and at most 18 more digits, which always fit in 64 bits.
# A cast alone would accept surrounding whitespace and is very slow on invalid input.
_INTEGER_PATTERN = r"\A[+-]?(?=[0-9])0*+[0-9]{0,18}+\z"

# Separators that producers send: spaces, tabs, newlines, NUL, no-break spaces, byte order marks.
_WHITESPACE_PATTERN = r"[ \t\r\n\x00\xA0\uFEFF]+"


def encode(value: str = "value", ts_ms: str = "ts_ms") -> Column:
    """Encode a reading as a binary payload."""
    return F.expr(f"binary(concat({value}, ' ', {ts_ms}))")


def normalize_payload(payload: str = "payload") -> Column:
    """Normalize the payload to ASCII digits and single spaces. Invalid UTF-8 becomes null.

    The decimal digits of every script in the Basic Multilingual Plane are recognised.
    """
    unicode_digits = "".join(filter(str.isdecimal, map(chr, range(0x10000))))
    ascii_digits = "".join(str(unicodedata.decimal(digit)) for digit in unicode_digits)
    text = F.translate(
        F.try_validate_utf8(F.col(payload).cast("string")), unicode_digits, ascii_digits
    )
    return F.trim(F.regexp_replace(text, _WHITESPACE_PATTERN, " ")).cast("binary")


def token(position: int, payload: str = "payload") -> Column:
    """Return the token at the 1-based ``position``, or the last token if there are fewer.

    Every space is a delimiter. Splitting operates on bytes, so the rest of the payload need not
    be valid text.
    """
    return F.expr(
        f"substring_index(substring_index(string({payload}), ' ', {position}), ' ', -1)"
    )


def parse_integer(text: str) -> Column:
    """Parse a signed ASCII integer, returning null if invalid or over 18 significant digits."""
    return F.expr(
        f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"
    )


def rejection_reason(
    payload: str = "payload", value: str = "value", ts_ms: str = "ts_ms"
) -> Column:
    """Return the first validation failure for a parsed payload, or null if it is valid."""
    return F.expr(f"""CASE
            WHEN {payload} IS NULL OR length({payload}) = 0 THEN 'empty'
            WHEN NOT contains(string({payload}), ' ') THEN 'one_token'
            WHEN {value} IS NULL OR {value} < {INT_MIN} OR {value} > {INT_MAX} THEN 'bad_value'
            WHEN {ts_ms} IS NULL OR {ts_ms} < {EARLIEST_MS} OR {ts_ms} > {LATEST_MS} THEN 'bad_time'
        END""")
