"""Declarative data-quality rules, evaluated as Spark aggregations.

A rule names a model, a column, a check (``not_null`` or ``unique``) and a
severity. All not-null rules on one model are evaluated in a single
aggregation; each uniqueness rule is one grouped count. The report grades
every rule ``pass`` when nothing fails, otherwise its severity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["model", "column_name", "rule", "severity", "failures", "status"]


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    check: str = "not_null"
    severity: str = "error"


class DataQualityError(RuntimeError):
    """Raised after the report is written when an error-severity rule fails."""


def not_null(model: str, *columns: str, severity: str = "error") -> list[Rule]:
    return [Rule(model, c, "not_null", severity) for c in columns]


def unique(model: str, column: str, severity: str = "error") -> Rule:
    return Rule(model, column, "unique", severity)


def _not_null_report(df: DataFrame, rules: list[Rule], counted: dict[str, Column]) -> DataFrame:
    counts = df.agg(*[F.coalesce(counted.get(r.column, F.count_if(F.col(r.column).isNull())), F.lit(0)).alias(f"r{i}")
                      for i, r in enumerate(rules)])
    entries = F.array(*[
        F.struct(F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"),
                 F.lit(r.check).alias("rule"), F.lit(r.severity).alias("severity"),
                 F.col(f"r{i}").cast("bigint").alias("failures"))
        for i, r in enumerate(rules)])
    return counts.select(F.explode(entries).alias("e")).select("e.*")


def _unique_report(df: DataFrame, rule: Rule) -> DataFrame:
    c = F.col(rule.column)
    repeated = (df.where(c.isNotNull()).groupBy(c).count()
                  .where(F.col("count") > F.lit(1)))
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(rule.model).alias("model"), F.lit(rule.column).alias("column_name"),
        F.lit(rule.check).alias("rule"), F.lit(rule.severity).alias("severity"), "failures")


def validate(models: dict[str, DataFrame], rules: list[Rule],
             counted: dict[str, dict[str, Column]] | None = None) -> DataFrame:
    """One report row per rule: model, column_name, rule, severity, failures, status.

    A model may be given by a table that already counts its NULLs: ``counted`` then holds,
    for the model and column, the aggregate that adds them up.
    """
    parts = []
    for model, df in models.items():
        nn = [r for r in rules if r.model == model and r.check == "not_null"]
        if nn:
            parts.append(_not_null_report(df, nn, (counted or {}).get(model, {})))
        for r in rules:
            if r.model == model and r.check == "unique":
                parts.append(_unique_report(df, r))
    unknown = {r.model for r in rules} - set(models)
    if unknown:
        raise KeyError(f"rules name models that were not given: {sorted(unknown)}")
    report = reduce(DataFrame.unionByName, parts)
    status = F.when(F.col("failures") == F.lit(0), F.lit("pass")).otherwise(F.col("severity"))
    return report.withColumn("status", status).select(*REPORT_COLUMNS)


def raise_on_error(report: DataFrame) -> None:
    """Fail when any rule graded ``error``; call after the report is stored."""
    failed = report.where(F.col("status") == F.lit("error")).select(
        "model", "column_name", "rule", "failures").collect()
    if failed:
        detail = ", ".join(f"{r.model}.{r.column_name} {r.rule} ({r.failures})" for r in failed)
        raise DataQualityError(f"{len(failed)} data-quality rule(s) failed: {detail}")


def failing_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per (input row, not-null rule it breaks), with the rule's
    column and severity appended."""
    broken = F.filter(
        F.array(*[F.when(F.col(r.column).isNull(),
                         F.struct(F.lit(r.column).alias("failed_column"),
                                  F.lit(r.severity).alias("severity")))
                  for r in rules if r.check == "not_null"]),
        lambda x: x.isNotNull())
    return (df.select("*", F.explode(broken).alias("_rule"))
              .select(*df.columns, "_rule.failed_column", "_rule.severity"))


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Per column: table_name, column_name, total_rows and null_count."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"c{i}").cast("bigint").alias("null_count"))
                        for i, c in enumerate(columns)])
    return counts.select(F.lit(table_name).alias("table_name"),
                         F.col("_n").cast("bigint").alias("total_rows"),
                         F.explode(entries).alias("e")).select(
        "table_name", "e.column_name", "total_rows", "e.null_count")


def grain_check(df: DataFrame, model: str, keys: list[str]) -> DataFrame:
    """Rows, distinct key tuples (NULL equal to NULL) and key tuples that occur
    more than once, for a model and its documented grain."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("_n") > F.lit(1)).cast("bigint").alias("duplicated_keys"),
    ).select(
        F.lit(model).alias("model"), F.lit(", ".join(keys)).alias("grain"),
        "rows", "distinct_keys", "duplicated_keys",
        F.when(F.col("duplicated_keys") == F.lit(0), F.lit("pass"))
         .otherwise(F.lit("error")).alias("status"))
