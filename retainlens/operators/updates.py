"""Table updates as pure functions from old tables and changes to new tables.

Parquet tables are immutable, so every update here returns the rows of a new
snapshot (or the rows to append). Ids of new rows are hashed from natural keys
and the run clock, so a retried job produces the same rows and an anti-join on
id makes appends idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.functions import (
    drivers_json,
    parse_drivers,
    round_half_up,
    stable_id,
    ts_lit,
)
from retainlens.operators.alerts import alert_condition, driver_label
from retainlens.schema import DRIVERS
from retainlens.sources.tables import new_output_dir, write_snapshot

_WHOLE = r"^[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _strip(col: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


class NoValidRowsError(RuntimeError):
    """Raised when an input file has no usable row; nothing is written."""


# ------------------------------------------------------------ score updates


def normalize_scores(score_file: DataFrame, as_of) -> DataFrame:
    """Typed score updates from the raw nightly file.

    Rows whose trimmed account id is not a whole number are dropped; a bad
    probability is 0, an empty tier is Low, empty or malformed drivers are
    NULL, an empty time is ``as_of``, and an empty name is NULL.
    """
    aid = _strip(F.col("account_id"))
    p_text = _strip(F.col("churn_probability"))
    p = p_text.try_cast("double")
    finite = p_text.rlike(_NUMBER) & p.isNotNull() & (F.abs(p) < F.lit(float("inf")))
    prob = F.coalesce(F.when(finite, round_half_up(p, 4).try_cast("decimal(6,4)")), F.lit(0).cast("decimal(6,4)"))
    tier = F.when(F.col("risk_tier").isNull() | (F.col("risk_tier") == ""), F.lit("Low")).otherwise(
        F.col("risk_tier")
    )
    t_text = _strip(F.col("last_scored_at"))
    when_ = F.when(t_text.isNull() | (t_text == ""), ts_lit(as_of)).otherwise(t_text.try_cast("timestamp"))
    return score_file.filter(aid.rlike(_WHOLE) & aid.try_cast("bigint").isNotNull()).select(
        aid.try_cast("bigint").alias("account_id"),
        F.when(F.col("name") == "", F.lit(None).cast("string")).otherwise(F.col("name")).alias("name"),
        prob.alias("churn_probability"),
        tier.alias("risk_tier"),
        parse_drivers(F.col("churn_drivers")).alias("churn_drivers"),
        when_.alias("last_scored_at"),
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when a frame is empty (probed with one row, not a count)."""
    if df.isEmpty():
        raise NoValidRowsError(f"no valid {what}; nothing written")
    return df


def track_tier(old_tier: Column, new_tier: Column, old_previous: Column) -> Column:
    """Previous tier after a rescore: the old tier when the tier changed, else kept."""
    return F.when(~old_tier.eqNullSafe(new_tier), old_tier).otherwise(old_previous)


def latest_per_account(updates: DataFrame) -> DataFrame:
    """One update per account: latest time, then higher probability.

    ``max_by`` combines map-side, so an account with many updates does not
    load one task.
    """
    return updates.groupBy("account_id").agg(
        F.max_by(
            F.struct("churn_probability", "risk_tier", "churn_drivers", "last_scored_at"),
            F.struct("last_scored_at", "churn_probability"),
        ).alias("u")
    )


def apply_scores(accounts: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """New accounts snapshot with the updates written on matching ids.

    Matched accounts take probability, tier, drivers (a NULL clears old ones)
    and score time, with ``updated_at = as_of`` and tier tracking; unmatched
    accounts keep every column. Updates for unknown ids insert nothing.
    Drivers are stored as JSON text, as in the table.
    """
    win = latest_per_account(updates)
    j = accounts.join(win, accounts["id"] == win["account_id"], "left")
    hit = F.col("account_id").isNotNull()
    cols = []
    for c in accounts.columns:
        if c == "churn_probability":
            cols.append(F.when(hit, F.col("u.churn_probability")).otherwise(F.col(c)).alias(c))
        elif c == "risk_tier":
            cols.append(F.when(hit, F.col("u.risk_tier")).otherwise(F.col(c)).alias(c))
        elif c == "previous_risk_tier":
            cols.append(
                F.when(hit, track_tier(F.col("risk_tier"), F.col("u.risk_tier"), F.col(c))).otherwise(F.col(c)).alias(c)
            )
        elif c == "churn_drivers":
            cols.append(F.when(hit, drivers_json(F.col("u.churn_drivers"))).otherwise(F.col(c)).alias(c))
        elif c == "last_scored_at":
            cols.append(F.when(hit, F.col("u.last_scored_at")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, ts_lit(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def score_columns(accounts: DataFrame) -> DataFrame:
    """The score state of each account, drivers parsed (NULL when malformed)."""
    return accounts.select(
        "id",
        "churn_probability",
        "risk_tier",
        "previous_risk_tier",
        parse_drivers(F.col("churn_drivers")).cast(DRIVERS).alias("churn_drivers"),
        "last_scored_at",
        "updated_at",
    )


# ------------------------------------------------------------ alert writes


def intervention_id(account_id: Column, as_of) -> Column:
    """Intervention id derived only from the account and the run clock."""
    return stable_id("intervention", account_id, F.unix_micros(ts_lit(as_of)))


def not_in(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows whose id the table doesn't hold yet, so that a repeated append adds nothing."""
    return new.join(existing.select("id"), "id", "left_anti")


def open_interventions(routed: DataFrame, existing: DataFrame, as_of) -> DataFrame:
    """One Active intervention per alert; ids already present are not added."""
    now = ts_lit(as_of)
    new = routed.select(
        intervention_id(F.col("id"), as_of).alias("id"),
        F.col("id").alias("account_id"),
        "csm_id",
        F.col("risk_tier").alias("trigger_risk_tier"),
        F.col("annual_revenue").cast("decimal(12,2)").alias("trigger_arr"),
        "strategy",
        F.lit("Active").alias("status"),
        F.lit(None).cast("string").alias("outcome"),
        F.lit(None).cast("string").alias("notes"),
        now.alias("started_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    return not_in(new, existing)


def log_outreach(outbox: DataFrame, existing: DataFrame, as_of) -> DataFrame:
    """The first outreach email of each alert, recorded as Sent."""
    now = ts_lit(as_of)
    new = outbox.withColumn("intervention_id", intervention_id(F.col("account_id"), as_of)).select(
        stable_id("message", F.col("intervention_id")).alias("id"),
        "intervention_id",
        "account_id",
        F.lit("Email").alias("channel"),
        "subject",
        "body_html",
        F.col("recipient").alias("recipient_email"),
        F.lit("Sent").alias("status"),
        F.lit(None).cast("string").alias("sentiment_detected"),
        F.lit(False).alias("is_followup"),
        F.lit(None).cast("string").alias("external_message_id"),
        now.alias("sent_at"),
        F.lit(None).cast("timestamp").alias("opened_at"),
        F.lit(None).cast("timestamp").alias("replied_at"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    return not_in(new, existing)


def _detail() -> Column:
    return F.format_string(
        "Churn probability %s. Main driver: %s.",
        F.coalesce(F.col("churn_probability").cast("string"), F.lit("not scored")),
        driver_label(F.col("top_driver")),
    )


def create_tasks(routed: DataFrame, existing: DataFrame, as_of) -> DataFrame:
    """One open follow-up task per alert, due in three days."""
    now = ts_lit(as_of)
    new = routed.withColumn("intervention_id", intervention_id(F.col("id"), as_of)).select(
        stable_id("task", F.col("intervention_id")).alias("id"),
        "intervention_id",
        F.col("id").alias("account_id"),
        F.col("csm_id").alias("assigned_to"),
        F.format_string("Retention follow-up: %s (%s risk, %s)", F.col("name"), F.col("risk_tier"), F.col("strategy")).alias(
            "title"
        ),
        _detail().alias("description"),
        F.col("task_priority").alias("priority"),
        F.lit("Open").alias("status"),
        (now + F.expr("INTERVAL 3 DAYS")).alias("due_date"),
        F.lit(None).cast("timestamp").alias("completed_at"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    return not_in(new, existing)


def open_cases(routed: DataFrame, existing: DataFrame, as_of) -> DataFrame:
    """An escalation case per alert that needs one."""
    now = ts_lit(as_of)
    new = routed.filter("case_needed").withColumn("intervention_id", intervention_id(F.col("id"), as_of)).select(
        stable_id("case", F.col("intervention_id")).alias("id"),
        "intervention_id",
        F.col("id").alias("account_id"),
        F.col("csm_id").alias("assigned_to"),
        F.format_string("Escalation: %s (annual revenue %s)", F.col("name"), F.col("annual_revenue").cast("string")).alias(
            "title"
        ),
        _detail().alias("description"),
        F.lit("Critical").alias("priority"),
        F.lit("Open").alias("status"),
        F.lit(None).cast("string").alias("resolution"),
        now.alias("escalated_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    return not_in(new, existing)


def mark_intervened(accounts: DataFrame, as_of) -> DataFrame:
    """Accounts snapshot with the alerted ones Active; all else unchanged."""
    alerted = alert_condition(accounts)
    return accounts.withColumns(
        {
            "intervention_status": F.when(alerted, F.lit("Active")).otherwise(F.col("intervention_status")),
            "updated_at": F.when(alerted, ts_lit(as_of)).otherwise(F.col("updated_at")),
        }
    )


# ---------------------------------------------------------------- managers


def upsert_managers(managers: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Managers upserted on exact email: a known email changes only the name.

    New emails get an id hashed from the email, calendar NULL and active.
    Within a batch, the last name given for an email wins (by batch order
    column ``seq`` when present, else any).
    """
    now = ts_lit(as_of)
    b = batch.groupBy("email").agg(
        (F.max_by("name", "seq") if "seq" in batch.columns else F.first("name")).alias("_new_name")
    )
    j = managers.join(b, "email", "full")
    known = F.col("id").isNotNull()
    return j.select(
        "email",
        F.when(known, F.col("id")).otherwise(stable_id("manager", F.col("email"))).alias("id"),
        F.coalesce(F.col("_new_name"), F.col("name")).alias("name"),
        F.when(known, F.col("calendar_id")).alias("calendar_id"),
        F.when(known, F.col("is_active")).otherwise(F.lit(True)).alias("is_active"),
        F.when(known, F.col("created_at")).otherwise(now).alias("created_at"),
        F.when(F.col("_new_name").isNotNull(), now).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def resolve_manager(new_accounts: DataFrame, managers: DataFrame) -> DataFrame:
    """A manager per new account that wants one.

    With ``csm_email`` given: the active manager with that email; without: a
    default active manager (the one with the smallest email); no match NULL.
    Accounts that do not want a manager get NULL.
    """
    active = managers.filter(F.col("is_active"))
    default = active.agg(F.min_by("id", "email").alias("_default"))
    m = active.select(F.col("email").alias("_memail"), F.col("id").alias("_mid"))
    j = new_accounts.join(m, new_accounts["csm_email"] == m["_memail"], "left").crossJoin(default)
    wants = F.coalesce(F.col("has_dedicated_csm"), F.lit(False))
    resolved = F.when(~wants, F.lit(None).cast("bigint")).when(
        F.col("csm_email").isNull() | (F.col("csm_email") == ""), F.col("_default")
    ).otherwise(F.col("_mid"))
    return j.select(*new_accounts.columns, resolved.alias("csm_id"))


# ------------------------------------------------------------------ removal


#: What a table's rows depend on: the account, and the intervention with what happens to a row that loses it.
DEPENDENTS = {
    "accounts": ("id", None),
    "score_history": ("account_id", None),
    "interventions": ("account_id", None),
    "outreach_messages": ("account_id", "delete"),
    "tasks": ("account_id", "clear"),
    "cases": ("account_id", "clear"),
}


def mark_removed(tables: dict[str, DataFrame], emails: list[str]) -> dict[str, DataFrame]:
    """All rows of the tables around accounts, with `removed` telling which ones go with the accounts of some emails.

    Emails match exactly. Messages also go with their intervention; tasks and cases of
    other accounts stay, with `intervention_id` set NULL. The ids of removed accounts and
    interventions are written first, so that Spark knows how few they are and every table
    is read just once, without moving its rows.
    """
    accounts, interventions = tables["accounts"], tables["interventions"]
    output = new_output_dir(accounts.sparkSession, "removed-ids")
    gone = write_snapshot(accounts.where(F.col("email").isin(*emails)).select(F.col("id").alias("_account")).distinct(), f"{output}/accounts")
    ended = interventions.join(gone, F.col("account_id") == F.col("_account"), "left_semi").select(F.col("id").alias("_intervention")).distinct()
    ended = write_snapshot(ended, f"{output}/interventions")
    marked = {}
    for name, (account, on_loss) in DEPENDENTS.items():
        rows = tables[name].join(gone, F.col(account) == F.col("_account"), "left")
        removed = F.col("_account").isNotNull()
        if on_loss:
            rows = rows.join(ended, F.col("intervention_id") == F.col("_intervention"), "left")
        if on_loss == "delete":
            removed = removed | F.col("_intervention").isNotNull()
        if on_loss == "clear":
            rows = rows.withColumn("intervention_id", F.when(F.col("_intervention").isNull(), F.col("intervention_id")))
        marked[name] = rows.select(*tables[name].columns, removed.alias("removed"))
    return marked
