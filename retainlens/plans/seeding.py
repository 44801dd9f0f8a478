"""Seeding and onboarding: from scored subscribers to loaded account rows.

Seeding scores every subscriber with the bundle, projects seed rows (a
generated name and email, the trend as text, scores, drivers as JSON, status
'None'), conforms them to account rows, recovers platform tier and flags from
the raw subscriber file by customer id (defaults where no row matches), and
loads accounts with an initial Completed run. Onboarding appends new, unscored
accounts with a resolved manager.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlens.functions import as_utc, drivers_json, keyed_uniform, parse_drivers, round_half_up, stable_id, tier_of, ts_lit
from retainlens.operators import aggregates, features, model, updates
from retainlens.operators.ranking import global_rank
from retainlens.plans.clock import report_clock
from retainlens.plans.nightly import RUN_SCHEMA, run_id_for
from retainlens.plans.training import current_bundle
from retainlens.schema import ENUMS, FEATURES, FLAG_COLUMNS
from retainlens.sources.tables import new_output_dir, read_table, write_snapshot

# Prefix of generated account names and the domain of generated emails.
NAME_PREFIX = "Account"
EMAIL_DOMAIN = "example.com"
TREND_TEXT = {-1: "Declining", 0: "Stable", 1: "Increasing"}
RECOVERED_FLAGS = [
    "payment_auto", "paperless_billing", "senior_citizen", "has_partner", "has_dependents",
    "online_security", "online_backup", "streaming_tv",
]


def scored_subscribers(spark: SparkSession, tables_dir: str, bundle: model.Bundle, as_of) -> DataFrame:
    """Every mapped subscriber row with its probability, tier and top drivers.

    The mapped columns ride through the scoring batches under other names, so
    each row is scored in place without a key or a join back.
    """
    mapped = features.map_subscribers(features.subscriber_scan(read_table(spark, tables_dir, "subscriber_file")))
    carried = [c for c in mapped.columns if c not in ("customer_id", "churned")]
    src = mapped.select("*", *[F.col(c).alias(f"_src_{c}") for c in carried])
    keep = ["customer_id", "churned", *[f"_src_{c}" for c in carried]]
    feats = features.training_features(src, extra=keep[2:]).fillna(0.0, subset=list(FEATURES))
    scored = model.model_outputs(feats.select(*keep, *bundle.features), bundle, attributions=True, keep=keep)
    drivers = model.top_driver_column(F.col("attributions"), bundle.features, 3)
    return scored.select(
        "customer_id",
        "churned",
        *[F.col(f"_src_{c}").alias(c) for c in carried],
        round_half_up(F.col("probability"), 4).cast("decimal(6,4)").alias("churn_probability"),
        tier_of(F.col("probability")).alias("risk_tier"),
        drivers.alias("drivers"),
    )


def seed_projection(scored: DataFrame) -> DataFrame:
    """Seed rows: generated name and email, trend text, scores, drivers JSON, status 'None'."""
    return scored.select(
        F.col("customer_id"),
        F.concat(F.lit(f"{NAME_PREFIX} "), F.col("customer_id")).alias("name"),
        F.concat(F.lower(F.col("customer_id")), F.lit(f"@{EMAIL_DOMAIN}")).alias("email"),
        "annual_revenue",
        "plan_type",
        "tenure_months",
        "monthly_charges",
        (F.col("has_dedicated_csm") == 1).alias("has_dedicated_csm"),
        F.lit(None).cast("string").alias("csm_name"),
        F.lit(None).cast("string").alias("csm_email"),
        F.lit(0).alias("days_since_last_login"),
        F.lit("Stable").alias("events_per_month_trend"),
        F.lit(0.0).cast("decimal(5,2)").alias("support_ticket_velocity"),
        "churn_probability",
        "risk_tier",
        drivers_json(F.col("drivers")).alias("churn_drivers"),
        F.lit("None").alias("intervention_status"),
    )


def normalize_accounts(seed: DataFrame) -> DataFrame:
    """Seed rows conformed to account columns.

    A numeric trend becomes text (unknown is Stable), invalid driver JSON
    becomes NULL, absent flags are false and a missing status is 'None'.
    """
    trend_map = F.create_map(*[x for k, v in TREND_TEXT.items() for x in (F.lit(str(k)), F.lit(v))])
    trend = F.col("events_per_month_trend").cast("string")
    trend_text = F.when(trend.isin(*TREND_TEXT.values()), trend).otherwise(
        F.coalesce(F.try_element_at(trend_map, F.regexp_replace(trend, r"\.0+$", "")), F.lit("Stable"))
    )
    flags = [
        (F.coalesce(F.col(c).cast("boolean"), F.lit(False)) if c in seed.columns else F.lit(False)).alias(c)
        for c in FLAG_COLUMNS
    ]
    return seed.select(
        *[c for c in ("customer_id",) if c in seed.columns],
        "name",
        "email",
        F.col("annual_revenue").cast("decimal(12,2)").alias("annual_revenue"),
        F.col("monthly_charges").cast("decimal(10,2)").alias("monthly_charges"),
        F.coalesce(F.col("plan_type"), F.lit("Starter")).alias("plan_type"),
        F.coalesce(F.col("tenure_months").cast("int"), F.lit(0)).alias("tenure_months"),
        *flags,
        F.coalesce(F.col("days_since_last_login").cast("int"), F.lit(0)).alias("days_since_last_login"),
        trend_text.alias("events_per_month_trend"),
        F.col("support_ticket_velocity").cast("decimal(5,2)").alias("support_ticket_velocity"),
        F.col("churn_probability").cast("decimal(6,4)").alias("churn_probability"),
        "risk_tier",
        F.when(parse_drivers(F.col("churn_drivers")).isNotNull(), F.col("churn_drivers")).alias("churn_drivers"),
        F.coalesce(F.col("intervention_status"), F.lit("None")).alias("intervention_status"),
    )


def recover_attributes(accounts: DataFrame, raw_subscribers: DataFrame) -> DataFrame:
    """Platform tier and eight flags recovered from the raw file by customer id.

    Of repeated customer ids in the raw file, the row with the largest values
    counts, as a whole; an account with no matching row keeps its defaults
    (Basic, flags false).
    """
    mapped = features.map_subscribers(features.subscriber_scan(raw_subscribers))
    whole = F.struct(F.col("platform_tier").alias("_tier"), *[F.col(c).alias(f"_{c}") for c in RECOVERED_FLAGS])
    one = mapped.groupBy("customer_id").agg(F.max(whole).alias("_row")).select("customer_id", "_row.*")
    j = accounts.join(one, "customer_id", "left")
    cols = []
    for c in accounts.columns:
        if c in RECOVERED_FLAGS:
            cols.append(F.coalesce(F.col(f"_{c}") == 1, F.col(c), F.lit(False)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols, F.coalesce(F.col("_tier"), F.lit("Basic")).alias("platform_tier"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests for new accounts that carry all required values and only declared ones."""
    required = ("name", "email", "annual_revenue", "monthly_charges", "plan_type", "tenure_months", "platform_tier")
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in required])
    enums = {"plan_type": "plan_type", "platform_tier": "platform_tier", "events_per_month_trend": "event_trend"}
    declared = [F.col(c).isNull() | F.col(c).isin(*ENUMS[enum]) for c, enum in enums.items()]
    return requests.filter(reduce(Column.__and__, declared, complete))


def onboard_accounts(new_rows: DataFrame, managers: DataFrame, as_of) -> DataFrame:
    """New, unscored accounts: last login from idle days and a resolved manager."""
    now = ts_lit(as_of)
    resolved = updates.resolve_manager(new_rows, managers)
    key = ["request_id"] if "request_id" in new_rows.columns else ["email", "name"]
    return resolved.select(
        stable_id("account", *map(F.col, key), F.unix_micros(now)).alias("id"),
        "name",
        "email",
        "company_name",
        F.col("annual_revenue").cast("decimal(12,2)").alias("annual_revenue"),
        F.col("monthly_charges").cast("decimal(10,2)").alias("monthly_charges"),
        "plan_type",
        F.col("tenure_months").cast("int").alias("tenure_months"),
        "platform_tier",
        "csm_id",
        *[
            (F.coalesce(F.col(c), F.lit(False)) if c in new_rows.columns else F.lit(False)).alias(c)
            for c in FLAG_COLUMNS
        ],
        F.col("days_since_last_login").cast("int").alias("days_since_last_login"),
        (now - F.make_dt_interval(F.coalesce(F.col("days_since_last_login"), F.lit(0)))).alias("last_login_at"),
        (F.col("events_created_this_month") if "events_created_this_month" in new_rows.columns else F.lit(0))
        .cast("int").alias("events_created_this_month"),
        "events_per_month_trend",
        F.col("support_ticket_velocity").cast("decimal(5,2)").alias("support_ticket_velocity"),
        (F.col("attendee_engagement_score") if "attendee_engagement_score" in new_rows.columns else F.lit(0))
        .cast("decimal(5,2)").alias("attendee_engagement_score"),
        F.lit(None).cast("decimal(6,4)").alias("churn_probability"),
        F.lit(None).cast("string").alias("risk_tier"),
        F.lit(None).cast("string").alias("previous_risk_tier"),
        F.lit(None).cast("string").alias("churn_drivers"),
        F.lit(None).cast("timestamp").alias("last_scored_at"),
        F.lit("None").alias("intervention_status"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )


def run_resolve_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manager of each requested account."""
    requests, managers = (read_table(spark, tables_dir, t) for t in ("account_requests", "csm_managers"))
    resolved = updates.resolve_manager(requests, managers)
    return resolved.select("request_id", "email", "has_dedicated_csm", "csm_email", "csm_id")


def run_onboard_accounts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Append the valid requests to accounts and return the new accounts."""
    requests, managers, accounts = (read_table(spark, tables_dir, t) for t in ("account_requests", "csm_managers", "accounts"))
    out = new_output_dir(spark, "onboarding")
    new = write_snapshot(onboard_accounts(valid_requests(requests), managers, report_clock(accounts, as_of)), f"{out}/new")
    load_accounts(spark, tables_dir, updates.not_in(new, accounts), out)
    return new


def run_load_accounts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The accounts table with the valid requests appended."""
    requests, managers, accounts = (read_table(spark, tables_dir, t) for t in ("account_requests", "csm_managers", "accounts"))
    new = onboard_accounts(valid_requests(requests), managers, report_clock(accounts, as_of))
    return load_accounts(spark, tables_dir, updates.not_in(new, accounts), new_output_dir(spark, "load"))


def run_seed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored subscribers projected into seed rows."""
    bundle = current_bundle(spark, tables_dir)
    clock = report_clock(read_table(spark, tables_dir, "accounts"))
    return seed_projection(scored_subscribers(spark, tables_dir, bundle, clock))


def run_normalize_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seed file conformed to account rows."""
    return normalize_accounts(read_table(spark, tables_dir, "seed_file"))


def run_recover_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of the seed file with tier and flags recovered from the raw subscriber file."""
    seeded = run_normalize_accounts(spark, tables_dir)
    return recover_attributes(seeded, read_table(spark, tables_dir, "subscriber_file"))


def one_account_each(seeded: DataFrame, managers: DataFrame, as_of) -> DataFrame:
    """One account for each customer id, with a drawn manager where it has a dedicated one.

    Of several rows for a customer the one with the highest churn probability counts.
    Rows without a customer id can't be told apart and make no account.
    """
    now = ts_lit(as_of)
    others = [c for c in seeded.columns if c not in ("customer_id", "churn_probability")]
    known = seeded.filter(F.trim("customer_id") != "").groupBy("customer_id")
    one = known.agg(F.max(F.struct("churn_probability", *others)).alias("_row")).select("customer_id", "_row.*")
    accounts = one.select(
        stable_id("account", F.col("customer_id")).alias("id"),
        "churn_probability",
        *others,
        F.when(F.col("churn_probability").isNotNull(), now).alias("last_scored_at"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    return with_managers(accounts, managers.filter("is_active"))


def run_seed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed: score subscribers, project, conform, recover, load accounts, managers and an initial run."""
    clock = report_clock(read_table(spark, tables_dir, "accounts"))
    managers = read_table(spark, tables_dir, "csm_managers")
    out = new_output_dir(spark, "seed")
    seeded = normalize_accounts(run_seed_projection(spark, tables_dir))
    complete = recover_attributes(seeded, read_table(spark, tables_dir, "subscriber_file"))
    written = write_snapshot(one_account_each(complete, managers, clock), f"{out}/accounts")
    write_snapshot(managers, f"{out}/csm_managers")
    scores = aggregates.run_metrics(written, clock).first()
    tiers = dict(scores["tier_distribution"] or {})
    metrics = (scores["earliest_score"], scores["latest_score"], tiers)
    now, version = as_utc(clock), current_bundle(spark, tables_dir).model_version
    run = (run_id_for(clock), "Completed", now, now, sum(tiers.values()), version, None, metrics, now)
    write_snapshot(spark.createDataFrame([run], RUN_SCHEMA), f"{out}/scoring_runs")
    return written


def with_managers(accounts: DataFrame, managers: DataFrame) -> DataFrame:
    """Accounts with `csm_id`: a manager for each one that has a dedicated manager, drawn by a keyed uniform.

    Managers are numbered with a distributed rank; each account picks number
    ``floor(u * n) + 1``. The numbered manager table is joined by Spark's
    size-based strategy (it is broadcast when small).
    """
    numbered = global_rank(managers.select(F.col("id").alias("_mid")), [F.col("_mid").asc()], "_n")
    n = numbered.agg(F.max("_n").alias("_count"))
    pick = (F.floor(keyed_uniform("manager", F.col("id")) * F.col("_count")) + 1).cast("long")
    wants = accounts.crossJoin(F.broadcast(n)).withColumn("_pick", F.when(F.col("has_dedicated_csm"), pick))
    j = wants.join(numbered, wants["_pick"] == numbered["_n"], "left")
    return j.select(*[c for c in accounts.columns if c != "csm_id"], F.col("_mid").cast("bigint").alias("csm_id"))


def assign_managers(accounts: DataFrame, managers: DataFrame) -> DataFrame:
    """The manager drawn for each account, NULL for one without a dedicated manager."""
    return with_managers(accounts.select("id", "has_dedicated_csm"), managers).select("id", "csm_id")


def run_assign_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A drawn manager for every account that has a dedicated one."""
    return assign_managers(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "csm_managers"))


def load_accounts(spark: SparkSession, tables_dir: str, batch: DataFrame, output_dir: str, replace: bool = False) -> DataFrame:
    """Append a conformed batch to accounts, or replace all nine tables' rows.

    Appending writes a new accounts snapshot holding the old rows and the
    batch; replacing writes the other eight tables empty (same schemas) and
    the batch as the only accounts.
    """
    from retainlens.sources.tables import TABLES

    accounts = read_table(spark, tables_dir, "accounts")
    conformed = batch.select(
        *[
            (F.col(c) if c in batch.columns else F.lit(None)).cast(accounts.schema[c].dataType).alias(c)
            for c in accounts.columns
        ]
    )
    if replace:
        for t in TABLES:
            if t != "accounts":
                empty = read_table(spark, tables_dir, t).limit(0)
                write_snapshot(empty, f"{output_dir}/{t}")
        return write_snapshot(conformed, f"{output_dir}/accounts")
    return write_snapshot(accounts.unionByName(conformed), f"{output_dir}/accounts")
