"""Compare two versions of a table, and pick the rows of given keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, keys: list[str], ignored: tuple[str, ...] = ()) -> DataFrame:
    """``keys`` and ``change`` of every row that differs between two versions of a table.

    Rows correspond when equal in ``keys``, which name a row within a version; NULL equals
    NULL, there and in the other columns. ``change`` is 'added', 'removed', or 'changed' when a
    column outside ``keys`` and ``ignored`` differs. The versions are stacked and grouped, which
    treats NULL keys like others and moves each row once.
    """
    compared = [c for c in new.columns if c not in keys and c not in ignored]
    values = F.struct(F.lit(True).alias("_there"), *compared)
    nothing = F.lit(None)
    stacked = old.select(*keys, values.alias("_old"), nothing.cast(_type(new, values)).alias("_new")).unionByName(
        new.select(*keys, nothing.cast(_type(old, values)).alias("_old"), values.alias("_new")))
    both = stacked.groupBy(*keys).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed"))
    return both.select(*keys, change.alias("change")).where(F.col("change").isNotNull())


def keys_join(df: DataFrame, keys: DataFrame, pairs: list[tuple[str, str]], how: str) -> DataFrame:
    """Semi or anti join on (column of ``df``, column of ``keys``) pairs, NULL equal to NULL."""
    k = keys.select(*[F.col(right).alias(f"_k_{left}") for left, right in pairs]).distinct()
    return df.join(k, [F.col(left).eqNullSafe(F.col(f"_k_{left}")) for left, _ in pairs], how)


def _type(df: DataFrame, column):
    return df.select(column).schema[0].dataType
