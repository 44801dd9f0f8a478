"""The scoring export: every account as the model's input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlens.schema import FLAG_COLUMNS


class EmptyExportError(RuntimeError):
    """Raised when there is nothing to score."""


def scoring_export(accounts: DataFrame, check_empty: bool = True) -> DataFrame:
    """id, name, fifteen model inputs, plan and platform tier; flags as 0/1.

    An empty accounts table is an error, found with a one-row probe rather
    than a full count.
    """
    if check_empty and accounts.isEmpty():
        raise EmptyExportError("the accounts table is empty; nothing to score")
    return accounts.select(
        "id",
        "name",
        F.col("tenure_months").cast("int").alias("tenure_months"),
        F.col("monthly_charges").cast("double").alias("monthly_charges"),
        F.col("annual_revenue").cast("double").alias("annual_revenue"),
        F.col("days_since_last_login").cast("int").alias("days_since_last_login"),
        "events_per_month_trend",
        F.col("support_ticket_velocity").cast("double").alias("support_ticket_velocity"),
        *[F.col(c).cast("int").alias(c) for c in FLAG_COLUMNS],
        "plan_type",
        "platform_tier",
    )
