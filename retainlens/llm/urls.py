"""URL filtering by host and path rules.

Each rule is indexed by its rarest literal token. Only the rules fetched by a URL's own
tokens are compared with it, by regular expression, so the work for a URL does not
grow with the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: What the words of rules and URLs are made of, for the index.
_TOKEN = r"[^./]+"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _whole_tokens(host: str, path: str) -> list[str]:
    """The rule's tokens that its URLs hold whole; where the path breaks off, theirs may go on."""
    return re.findall(_TOKEN, host) + re.findall(rf"{_TOKEN}(?=[./])", path)


def _rule_table(pages: DataFrame, rules: Sequence[tuple[str, str]], tokens: DataFrame) -> DataFrame:
    """`rule`, `decision`, `pattern` and `token`, the literal token found in the fewest URLs."""
    rows = [(rule, decision, rf"^(?s:(?:[^/]*\.)?{re.escape(host)}{re.escape('/' + path)}.*)$", _whole_tokens(host, path) or [""]) for decision, rule in rules for host, _, path in [rule.partition("/")]]
    table = pages.sparkSession.createDataFrame(rows, "rule string, decision string, pattern string, tokens array<string>")
    used = sorted({token for *_, own in rows for token in own})
    counts = tokens.where(F.col("token").isin(used)).groupBy("token").count()
    literal = table.select("rule", "decision", "pattern", F.explode("tokens").alias("token")).join(F.broadcast(counts), "token", "left")
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token"))
    return literal.groupBy("rule", "decision", "pattern").agg(rarest.alias("token"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], otherwise: str = ALLOW) -> DataFrame:
    """Allow or block each page by the longest rule that fits its URL.

    `rules` are pairs of a decision and a rule `host/path`. A rule fits its host and all
    subdomains where the URL's path starts with `/` and the rule's path. Of equally long
    rules a blocking one wins. Without a fitting rule the verdict is `otherwise`.

    Returns `page_id`, `host`, `path`, `rule` (null where none fits) and `verdict` for
    each row. A null URL, or one without `://`, has an empty host and path and fits no
    rule. Repeated rows are judged alike; other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    places = parts.where("host <> ''").select("host", "path").distinct()
    words = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({_TOKEN})"), F.lit(1)))
    tokens = places.select("host", "path", F.explode(words).alias("token"))
    table = F.broadcast(_rule_table(pages, rules, tokens))
    fits = F.expr("concat(host, path) rlike pattern")
    order = F.struct(F.length("rule"), F.col("decision") == BLOCK, "rule")
    best = tokens.join(table, "token").where(fits).groupBy("host", "path").agg(F.max_by(F.struct("rule", "decision"), order).alias("best"))
    return parts.join(best, ["host", "path"], "left").select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.decision", F.lit(otherwise)).alias("verdict"))
