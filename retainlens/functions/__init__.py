"""Column expressions shared by the operators."""

from retainlens.functions.columns import (
    as_utc,
    drivers_json,
    drivers_valid,
    first_name,
    hours_between,
    html_escape,
    keyed_uniform,
    mean_half_up,
    parse_drivers,
    plain_decimal,
    round_double,
    round_half_up,
    stable_id,
    tier_of,
    tier_rank,
    ts_lit,
    utc_date,
    utc_week_start,
    week_start_of,
)

__all__ = [
    "as_utc",
    "drivers_json",
    "drivers_valid",
    "first_name",
    "hours_between",
    "html_escape",
    "keyed_uniform",
    "mean_half_up",
    "parse_drivers",
    "plain_decimal",
    "round_double",
    "round_half_up",
    "stable_id",
    "tier_of",
    "tier_rank",
    "ts_lit",
    "utc_date",
    "utc_week_start",
    "week_start_of",
]
