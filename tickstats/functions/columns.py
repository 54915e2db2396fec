"""Column expressions: epoch arithmetic for tumbling windows, z-scores, delays, JSON typing
and the text forms of times used on the wire. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from math import gcd
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# Accepted spellings of a price given as JSON text: optional sign, digits, optional point and
# fraction, optional exponent, with surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
# Textual NaN and infinities, which name a number but not a finite one.
NON_FINITE_TEXT = r"^\s*[+-]?(?i:nan|inf|infinity)\s*$"
# Accepted message times: ISO with 'T', optional fraction and Z or +00:00; or a plain
# 'yyyy-MM-dd HH:mm:ss' meaning UTC.
MESSAGE_TIME_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)$"
    r"|^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
)

# Time text formats on the wire (session time zone is UTC).
MILLIS_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Timestamp as integer microseconds since the Unix epoch."""
    return F.unix_micros(col_of(ts))


def window_end_micros(us: Column, length_us: int | Column) -> Column:
    """End of the epoch-aligned tumbling window [end - length, end) that holds ``us``.
    A time on a boundary belongs to the later window."""
    length = F.lit(length_us) if isinstance(length_us, int) else length_us
    return us - F.pmod(us, length) + length


def base_seconds(windows) -> int:
    """Greatest common divisor of the window lengths: every window is a whole number of
    base buckets, so statistics can be rolled up from per-bucket partial aggregates."""
    return reduce(gcd, [int(sec) for _, sec in windows])


def zscore(price: Column, avg: Column, std: Column) -> Column:
    """(price - avg) / std; NULL when the deviation is NULL or 0."""
    return F.when(std != 0, (price - avg) / std)


def rounded_seconds(delay_us: Column) -> Column:
    """A microsecond delay in seconds, rounded half up to three decimals."""
    return F.floor((delay_us + F.lit(500)) / F.lit(1000)) / F.lit(1000.0)


def json_type(v: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DOUBLE, DECIMAL(..), OBJECT<..>,
    ARRAY<..>, BOOLEAN or VOID (JSON null); NULL when the value is absent."""
    return F.schema_of_variant(v)


def variant_field(v: Column, field: str) -> Column:
    """A top-level field of a variant object (NULL when absent or ``v`` is not an object)."""
    return F.try_variant_get(v, f"$.{field}", "variant")


def is_json_object_text(text: Column, parsed: Column) -> Column:
    """Whether ``text`` is a JSON object: it parsed, and valid JSON whose first non-blank
    character is '{' is an object. Cheaper than typing the parsed value, which builds a
    type description of the whole document."""
    return parsed.isNotNull() & F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def is_json_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(
        t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
        | t.startswith("DECIMAL"),
        F.lit(False),
    )


def is_json_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def parse_message_time(text: Column) -> Column:
    """Parse a message timestamp in one of the accepted forms to a UTC timestamp; NULL for
    any other form or an impossible date."""
    return F.when(text.rlike(MESSAGE_TIME_TEXT), text.try_cast("timestamp"))


def millis_utc_text(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss.SSSZ in UTC, truncated to milliseconds."""
    return F.date_format(ts, MILLIS_UTC_FORMAT)


def micros_utc_text(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss.ffffff+00:00, without the fraction when the microseconds are 0."""
    whole = F.pmod(micros(ts), F.lit(MICROS)) == 0
    return F.concat(
        F.when(whole, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
            F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        ),
        F.lit("+00:00"),
    )
