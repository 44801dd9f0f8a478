"""Column expressions shared by the operators.

Everything here builds JVM-side expressions, so callers stay inside whole-stage
code generation; nothing runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from retainlens.schema import DRIVERS, RISK_TIERS, TIER_BOUNDS

SEED = 42
_TWO_32 = 4294967296.0
_MICROS_PER_HOUR = 3_600_000_000.0


# ---------------------------------------------------------------- clock helpers


def as_utc(value) -> dt.datetime:
    """Turn a datetime or ISO 8601 text into an aware UTC datetime.

    Naive values and texts without an offset are taken as UTC, so a job's clock
    never depends on the session time zone.
    """
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant given as datetime or ISO text."""
    return F.lit(as_utc(value)).cast("timestamp")


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant, counted in UTC."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_week_start(ts: Column) -> Column:
    """The Monday (UTC) of the week holding an instant.

    1970-01-01 was a Thursday, so a day number d lies (d + 3) mod 7 days after
    its Monday.
    """
    day = utc_day_number(ts)
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def week_start_of(value) -> dt.date:
    """The Monday of the UTC week holding a Python instant."""
    d = as_utc(value).date()
    return d - dt.timedelta(days=d.weekday())


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``, not truncated."""
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / F.lit(
        _MICROS_PER_HOUR
    )


# ------------------------------------------------------------- numeric helpers


def round_half_up(col: Column, scale: int, precision: int = 38) -> Column:
    """Round half up to ``scale`` places, on decimals so ties are exact.

    Doubles go through their shortest decimal text first, the way a person
    would read them, then round as a decimal.
    """
    as_dec = col.try_cast(f"decimal({precision},12)")
    return F.round(as_dec, scale)


def round_double(col: Column, scale: int) -> Column:
    """Round half up and return a double."""
    return round_half_up(col, scale).cast("double")


def mean_half_up(value: Column, scale: int) -> Column:
    """The mean of a decimal column, rounded half up once: the exact sum is divided by the count."""
    return F.round(F.try_divide(F.sum(value), F.count(value).cast("decimal(20,0)")), scale)


def keyed_uniform(salt: str, *keys: Column) -> Column:
    """A uniform number in [0, 1) fixed by a salt and a key.

    It is the first 8 hex digits of md5('42|salt|key...') over 2^32, so it does
    not depend on row order or partitioning and reruns give the same value.
    """
    text = F.concat_ws("|", F.lit(str(SEED)), F.lit(salt), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(_TWO_32)


def stable_id(salt: str, *keys: Column) -> Column:
    """A positive 63-bit id derived only from a salt and natural keys.

    A retried job derives the same id, which is what makes appends idempotent.
    """
    return F.xxhash64(F.lit(salt), *keys).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


# --------------------------------------------------------------- risk helpers


def tier_of(p: Column) -> Column:
    """Risk tier of a probability: [0,.3) Low, [.3,.5) Medium, [.5,.7) High,
    anything else (0.7 and above, NaN, negative) Critical; NULL stays NULL."""
    low, medium, high = TIER_BOUNDS
    pd = p.cast("double")
    return (
        F.when(pd.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(pd), F.lit("Critical"))
        .when((pd >= 0) & (pd < low), F.lit("Low"))
        .when((pd >= low) & (pd < medium), F.lit("Medium"))
        .when((pd >= medium) & (pd < high), F.lit("High"))
        .otherwise(F.lit("Critical"))
    )


def tier_rank(tier: Column) -> Column:
    """1-based position of a tier in the declared order, 0 when unknown."""
    return F.array_position(F.array(*[F.lit(t) for t in RISK_TIERS]), tier).cast("int")


# ------------------------------------------------------------- driver helpers


def parse_drivers(text: Column) -> Column:
    """Parse a stored driver list: a JSON array of {driver, impact} objects.

    NULL, empty text and anything that is not one JSON array give NULL. The text
    is read as the only element of an outer list, which shows text after it.
    """
    outer = F.concat(F.lit("["), text, F.lit("]"))
    parsed = F.from_json(outer, ArrayType(DRIVERS), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when((F.size(parsed) == 1) & F.trim(text).startswith("["), parsed[0])


def drivers_valid(text: Column) -> Column:
    """True when the text is a JSON list whose elements all carry driver and impact."""
    parsed = parse_drivers(text)
    return parsed.isNotNull() & F.forall(
        parsed, lambda e: e.isNotNull() & e["driver"].isNotNull() & e["impact"].isNotNull()
    )


def drivers_json(drivers: Column) -> Column:
    """Driver array back to JSON text; NULL stays NULL."""
    return F.when(drivers.isNotNull(), F.to_json(drivers))


# --------------------------------------------------------------- text helpers


def html_escape(text: Column) -> Column:
    """Escape &, <, >, double and single quotes for an HTML body."""
    out = F.replace(text.cast("string"), F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out


def first_name(name: Column) -> Column:
    """Text before the first space, or the whole name when that part is empty."""
    head = F.substring_index(name, " ", 1)
    return F.when(head == F.lit(""), name).otherwise(head)


def plain_decimal(value: Column, scale: int) -> Column:
    """A number as plain decimal text with ``scale`` places and no grouping commas."""
    return round_half_up(value, scale).cast(f"decimal(38,{scale})").cast("string")
