"""Checking rows against their declared table, and fitting raw records to it.

All rules come from `retainlens.tables`. Every row is marked with what it breaks and
written once, sound rows apart from the others, so that one pass over a table gives both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.functions import drivers_valid, round_half_up, ts_lit
from retainlens.sources.tables import write_snapshot
from retainlens.tables import NOW, TABLES

#: Rules that need the row alone, and those that look at other rows.
ROW_RULES, LINK_RULES = ("not_null", "enum", "length", "json"), ("foreign_key", "unique")
_BROKEN = "array<struct<rule:string,column:string>>"


def _mark(wrong: Column, rule: str, column: str) -> Column:
    return F.when(wrong, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column")))


def row_marks(name: str, columns: list[str], rules: tuple[str, ...] = ROW_RULES) -> list[Column]:
    """For each rule that some column has, the rule and column if a row breaks it, else NULL."""
    marks = []
    for column in columns:
        declared, value = TABLES[name].get(column), F.col(column)
        if declared is None:
            continue
        wrong = {
            "not_null": value.isNull() if declared.required else None,
            "enum": ~value.isin(*declared.values) if declared.values else None,
            "length": F.char_length(value) > declared.most if declared.most else None,
            "json": value.isNotNull() & ~drivers_valid(value) if declared.drivers else None,
        }
        marks += [_mark(wrong[rule], rule, column) for rule in rules if rule in wrong and wrong[rule] is not None]
    return marks


def odd_values(name: str, tables: dict[str, DataFrame]) -> DataFrame | None:
    """`rule`, `column` and `value` (text) of references that lead nowhere and of values that may not repeat but do.

    They are found among the distinct values, so busy accounts don't load one task, and
    are few when the table is sound.
    """
    rows, found = tables[name], []
    for column, declared in TABLES[name].items():
        if declared.parent:
            missing = rows.select(column).where(F.col(column).isNotNull()).distinct()
            found.append(("foreign_key", column, missing.join(tables[declared.parent].select(F.col("id").alias(column)), column, "left_anti")))
        if declared.unique:
            found.append(("unique", column, rows.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")))
    each = [values.select(F.lit(rule).alias("rule"), F.lit(column).alias("column"), F.col(column).cast("string").alias("value")) for rule, column, values in found]
    return reduce(DataFrame.unionByName, each)


def check_table(name: str, tables: dict[str, DataFrame], output_dir: str, rules: tuple[str, ...] = ROW_RULES + LINK_RULES) -> tuple[DataFrame, DataFrame]:
    """The rows of a table that break no rule, and `id`, `rule` and `column` of every violation, listed once.

    `tables` has the table itself and those that it refers to. The odd values are written
    first, so that Spark knows how few they are when it joins them with the whole rows.
    """
    rows = tables[name]
    odd = write_snapshot(odd_values(name, tables), f"{output_dir}/odd-values")
    marks = row_marks(name, rows.columns, rules)
    marked = rows
    for column, declared in TABLES[name].items():
        for rule, applies in (("foreign_key", declared.parent), ("unique", declared.unique)):
            if applies and rule in rules:
                values = odd.where((F.col("rule") == rule) & (F.col("column") == column)).select(F.col("value").alias(f"_{rule}_{column}"))
                marked = marked.join(values, F.col(column).cast("string") == values[0], "left")
                marks.append(_mark(values[0].isNotNull(), rule, column))
    broken = F.array_compact(F.array(*marks)).cast(_BROKEN)
    checked = marked.select(*[rows[column] for column in rows.columns], broken.alias("_broken")).withColumn("_sound", F.size("_broken") == 0)
    written = write_snapshot(checked, f"{output_dir}/rows", partition_by=["_sound"])
    violations = written.where(~F.col("_sound")).select("id", F.explode("_broken").alias("x")).select("id", "x.rule", "x.column").distinct()
    return written.where("_sound").select(*rows.columns), violations


def _typed(text: Column, kind: str) -> Column:
    """A value given as text in a column's type, NULL if it doesn't fit; decimals are rounded half up."""
    if kind.startswith("decimal"):
        return round_half_up(text, int(kind[:-1].split(",")[1])).try_cast(kind)
    if kind in ("int", "bigint"):
        exact = text.try_cast("decimal(38,12)")
        return F.when(exact == F.floor(exact), exact.try_cast(kind))
    return text.try_cast(kind)


def fit_records(records: DataFrame, name: str, columns: list[str], as_of=None) -> DataFrame:
    """Turn records of unknown quality into typed columns of a table, with an array `broken` of the rules they break.

    `records` has a map `fields` from names to values as text. Fields that a record lacks take
    the declared default, an explicit null stays NULL, unknown fields are ignored. A value
    that doesn't fit its column's type breaks the rule `type`. Other columns are kept.
    """
    typed, marks = {}, []
    for column in columns:
        declared, text = TABLES[name][column], F.try_element_at("fields", F.lit(column))
        default = ts_lit(as_of) if declared.default is NOW else F.lit(declared.default)
        value = _typed(text, declared.type)
        typed[column] = F.when(F.map_contains_key("fields", column), value).otherwise(default.cast(declared.type))
        marks.append(_mark(text.isNotNull() & value.isNull(), "type", column))
    misfits = records.withColumn("_misfits", F.array_compact(F.array(*marks)).cast(_BROKEN)).withColumns(typed)
    others = F.array_compact(F.array(*row_marks(name, columns))).cast(_BROKEN)
    known = F.filter(others, lambda x: ~F.exists("_misfits", lambda y: y.column == x.column))
    return misfits.withColumn("broken", F.concat("_misfits", known)).drop("_misfits")
