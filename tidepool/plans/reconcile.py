"""One spelling per site and species across the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import clean_name
from tidepool.plans.density import mart_location
from tidepool.protocol import RAW_COLUMNS, STATE_TABLES
from tidepool.sources.tables import intermediate_table, publish_raw_tables, raw_union


def tidy_name(c: str | Column) -> Column:
    """No white space around a text and single spaces within it (any Unicode white space)."""
    return F.regexp_replace(clean_name(c), r"[\s\x{0B}\x{85}\p{Z}]+", " ")


def changed_spellings(df: DataFrame, column: str, within: list[str]) -> DataFrame:
    """Values of ``column`` that are not in the tidy form most rows of their group have, with that ``spelling``.

    Values are grouped when their tidy forms are equal in lower case, apart for each
    combination of the ``within`` columns. Ties go to the first form in code-point order.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(*within, column).count()
    forms = counts.withColumn("_form", tidy_name(column)).withColumn("_group", F.lower("_form"))
    best = (forms.groupBy(*within, "_group", "_form").agg(F.sum("count").alias("_n"))
            .groupBy(*within, "_group")
            .agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("_form").alias("form"))).alias("_best")))
    spelling = forms.join(best, [*within, "_group"]).select(*within, column, F.col("_best.form").alias("spelling"))
    return spelling.where(F.col("spelling") != F.col(column))


def respelled(df: DataFrame, spellings: DataFrame, column: str, within: list[str]) -> DataFrame:
    """``df`` with the values of ``column`` that ``spellings`` lists replaced."""
    return df.join(spellings, [*within, column], "left").withColumn(column, F.coalesce("spelling", column)).select(df.columns)


def reconcile_tables(spark: SparkSession, data_dir: str, table_root: str | None = None) -> str:
    """Store the raw tables with one spelling per site and species; returns their folder.

    Sites are matched within a state, species over all three tables. The tables are stored
    together under ``reconciled_tables``, under the names every job reads, so any job takes
    their folder as its data folder. The original ones stay as they are.
    """
    raw = raw_union(spark, data_dir)
    # Found once for all three tables. Stored, the few changes have a known size, so that the
    # raw rows need not be gathered by species, of which some have a large part of all rows.
    with (intermediate_table(changed_spellings(raw, "Classcode", [])) as species,
          intermediate_table(changed_spellings(raw, "Site", ["state"])) as sites):
        tables = {state: respelled(respelled(raw_union(spark, data_dir, (state,)), species, "Classcode", []), sites, "Site", ["state"])
                  .select(*RAW_COLUMNS) for state in STATE_TABLES}
        return publish_raw_tables(tables, mart_location(spark, table_root, "reconciled_tables", data_dir))


def reconciled_raw_tables(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Store the raw tables with one spelling per site and species; return their rows."""
    return raw_union(spark, reconcile_tables(spark, data_dir, table_root))
