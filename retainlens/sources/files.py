"""CSV files, JSON API payloads and payload batches.

CSV follows the usual spreadsheet rules: a header line, values holding a
comma, quote or line break are quoted with inner quotes doubled, and NULL is
written empty. JSON payloads of the accounts API are either a bare list of
records or an object holding the list under ``accounts``, ``data`` or
``results``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainlens.functions import parse_drivers, plain_decimal
from retainlens.schema import DRIVERS, FLAG_COLUMNS, SUBSCRIBER_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    # Keep surrounding spaces of names and other texts exactly as stored.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write text columns as CSV with a header; returns the rows written.

    The count comes from an ``observe`` metric of the write itself, so the
    data is not read twice.
    """
    from pyspark.sql import Observation

    obs = Observation("csv_rows")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").options(**{**CSV_OPTIONS, "quoteAll": "false"}).csv(path)
    return int(obs.get["rows"])


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV written by ``write_csv`` back as text columns."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def account_score_text(accounts: DataFrame, session_tz: str) -> DataFrame:
    """The account score columns as text, ready for a CSV file."""
    ts = F.date_format(F.to_utc_timestamp(F.col("last_scored_at"), session_tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return accounts.select(
        F.col("id").cast("string").alias("id"),
        "name",
        "email",
        "company_name",
        plain_decimal(F.col("churn_probability"), 4).alias("churn_probability"),
        "risk_tier",
        "churn_drivers",
        ts.alias("last_scored_at"),
        "intervention_status",
    )


# Fields of an account in API payloads that scoring reads, and its contact.
API_ACCOUNT = (
    "struct<id: bigint, name: string, email: string, tenure_months: int, monthly_charges: double, "
    "annual_revenue: double, days_since_last_login: int, events_per_month_trend: string, "
    "support_ticket_velocity: double, plan_type: string, platform_tier: string, "
    + ", ".join(f"{flag}: boolean" for flag in FLAG_COLUMNS)
    + ">"
)
ACCOUNTS_PAYLOAD_KEYS = ["accounts", "data", "results"]


def json_payload_records(payloads: DataFrame, record_schema: str, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of landed API payloads, whatever the envelope.

    A bare list is used as is; otherwise the first non-empty list among the
    envelope keys. Each payload is one row, so the work spreads over files. Columns of
    the payload named in `keep` come first in each record.
    """
    return payloads.select(*keep, F.explode(record_list(F.col(column), record_schema)).alias("r")).select(*keep, "r.*")


def record_list(payload: Column, record_schema: str) -> Column:
    """The records of a payload: a bare list, or the first non-empty list among the envelope keys."""
    text = F.trim(payload)
    as_list = F.from_json(text, f"array<{record_schema}>")
    envelope = F.from_json(text, f"struct<{', '.join(f'{k}: array<{record_schema}>' for k in ACCOUNTS_PAYLOAD_KEYS)}>")
    pick = F.when(text.startswith("["), as_list)
    for k in ACCOUNTS_PAYLOAD_KEYS:
        pick = pick.when(F.size(envelope[k]) > 0, envelope[k])
    return pick


def latest_api_accounts(payloads: DataFrame) -> DataFrame:
    """One row per account of landed API pages (`payload_id`, `landed_at`, `body`), the newest record.

    Fields that a record leaves out are NULL; records without an id are dropped.
    """
    page = ("landed_at", "payload_id")
    records = json_payload_records(payloads, API_ACCOUNT, "body", page).filter(F.col("id").isNotNull())
    record = F.struct(*[c for c in records.columns if c not in page])
    newest = F.max_by(record, F.struct(*page, record)).alias("r")
    return records.groupBy("id").agg(newest).select("r.*")


# Account columns that the accounts API delivers.
API_COLUMNS = [
    "id", "name", "email", "annual_revenue", "monthly_charges", "plan_type", "tenure_months", "platform_tier", "payment_auto", "paperless_billing",
    "has_dedicated_csm", "days_since_last_login", "events_per_month_trend", "support_ticket_velocity", "senior_citizen", "has_partner",
    "has_dependents", "online_security", "online_backup", "streaming_tv",
]


def newest_api_records(payloads: DataFrame) -> DataFrame:
    """The newest record of each account id in landed API pages, and every record without a usable id.

    Returns `payload_id`, `position` in the page's list and `fields`, a map of values as text.
    Of records of one time, the one of the higher page counts, then the later one in the list.
    """
    records = payloads.select("landed_at", "payload_id", F.posexplode(record_list(F.col("body"), "map<string,string>")).alias("position", "fields"))
    keyed = records.withColumn("_id", F.try_element_at("fields", F.lit("id")).try_cast("bigint"))
    source = F.struct("payload_id", "position", "fields")
    newest = keyed.where("_id is not null").groupBy("_id").agg(F.max_by(source, F.struct("landed_at", "payload_id", "position")).alias("r"))
    return newest.select("r.*").unionByName(keyed.where("_id is null").select("payload_id", "position", "fields"))


def score_payloads(accounts: DataFrame, batch_size: int = 500) -> DataFrame:
    """Scored accounts grouped into request bodies of at most ``batch_size``.

    Accounts are spread over buckets by a hash of their id, and each bucket is cut into
    bodies, so every group is bounded by construction and records move once. Bodies have
    unique numbers, not consecutive ones. NULL values are written as JSON null.
    """
    scored = accounts.filter(F.col("churn_probability").isNotNull())
    tz = accounts.sparkSession.conf.get("spark.sql.session.timeZone")
    rec = scored.select(
        "id",
        F.struct(
            F.col("id").alias("id"),
            F.col("churn_probability").cast("double").alias("churn_probability"),
            F.col("risk_tier").alias("risk_tier"),
            parse_drivers(F.col("churn_drivers")).cast(DRIVERS).alias("churn_drivers"),
            F.date_format(F.to_utc_timestamp(F.col("last_scored_at"), tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias(
                "last_scored_at"
            ),
        ).alias("rec"),
    )
    buckets = int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rec.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("id")) - 1
    grouped = keyed.withColumn("_cut", F.floor(place / batch_size)).groupBy("_bucket", "_cut").agg(F.collect_list("rec").alias("items"))
    body = F.to_json(F.struct(F.col("items").alias("accounts")), {"ignoreNullFields": "false"})
    return grouped.select(
        (F.col("_cut") * buckets + F.col("_bucket") + 1).cast("int").alias("payload_no"),
        F.size("items").cast("int").alias("n_accounts"),
        body.alias("body"),
    )


def read_subscriber_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw subscriber file from CSV, with its declared schema.

    TotalCharges stays text here; ``operators.features.subscriber_scan``
    coerces it. Numeric columns that do not parse become NULL.
    """
    return spark.read.schema(SUBSCRIBER_SCHEMA).options(**CSV_OPTIONS).option("mode", "PERMISSIVE").csv(path)
