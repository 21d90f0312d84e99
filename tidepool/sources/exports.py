"""Survey exports: plain CSV files with a header line and ``NA`` for missing values."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidepool.protocol import RAW_SCHEMA
from tidepool.sources.tables import _fs, _read_text

# What a number looks like; a cast alone would also take texts such as "30d".
_NUMBERS = {
    LongType(): r"^[+-]?[0-9]+\z",
    DoubleType(): r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z",
}
# Stands for a field without any text between its commas; cannot occur in a survey file.
_NOTHING = "\u0000"


def _plain(spark: SparkSession, uri: str) -> str:
    """A file's path as readers take it, from the encoded form in which Spark reports it."""
    return spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()


def _with_breaks_in_fields(spark: SparkSession, path: str) -> set[str]:
    """The files under ``path`` in which a record may take more than one line.

    A line that ends inside a quoted field has an odd number of quotes, or the one after it has.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    breaks = (quotes % 2 == 1) | F.instr(F.regexp_replace(line, "\\r$", ""), "\r").cast("boolean")
    files = spark.read.option("lineSep", "\n").text(path).where(breaks).select("_metadata.file_path").distinct()
    return {_plain(spark, r.file_path) for r in files.toLocalIterator()}


def _headers(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    """The column names in the first line of every file under ``path``."""
    files = [_plain(spark, f) for f in spark.read.text(path).inputFiles()]
    lines = {f: (_read_text(spark, f) or "").removeprefix("\ufeff") for f in files}
    return {f: tuple(next(csv.reader([line]), ())) for f, line in lines.items()}


def _typed(field: StructField, null_value: str) -> Column:
    """A field's text as its column's type; a text that does not fit fails the job."""
    text = F.coalesce(F.col(f"`{field.name}`"), F.lit(""))
    known = text != F.lit(null_value)
    if isinstance(field.dataType, StringType):
        return F.when(known, text).alias(field.name)
    value = F.when(text.rlike(_NUMBERS[field.dataType]), text.try_cast(field.dataType))
    wrong = F.raise_error(F.concat(F.lit(f"column {field.name} cannot hold the text "), text)).cast(field.dataType)
    return F.when(known, F.coalesce(value, wrong)).alias(field.name)


def read_survey_csv(spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA, null_value: str = "NA") -> DataFrame:
    """Rows of a survey CSV file, or of all files in a folder, with the columns of ``schema``.

    Values bind to columns by the names in each file's own header, in any order; other
    columns are ignored. ``null_value`` means NULL in every column, quoted or not. All other
    text is kept as written: white space, doubled quotes, backslashes and line breaks in quoted
    fields, and empty text. A header that lacks a column or repeats one fails at once; a line
    with too few or too many fields, or a value that does not fit its column, fails the job.
    Many tasks share a large file, unless it has line breaks within fields: then one task reads it.
    """
    wanted = schema.fieldNames()
    orders: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    whole = _with_breaks_in_fields(spark, path)
    for file, names in _headers(spark, path).items():
        unusable = [c for c in wanted if names.count(c) != 1]
        if unusable:
            raise ValueError(f"{file}: the header must name {', '.join(unusable)} exactly once")
        orders.setdefault((names, file in whole), []).append(file)
    parts = []
    for (names, breaks), files in orders.items():
        # Columns that are not wanted may share a name, so they are read under numbers.
        texts = StructType([StructField(n if n in wanted else f"_{i}", StringType()) for i, n in enumerate(names)])
        read = (spark.read.schema(texts).option("header", True).option("multiLine", breaks).option("escape", '"')
                .option("nullValue", _NOTHING).option("mode", "FAILFAST").option("columnPruning", False).csv(files))
        parts.append(read.select(*[_typed(field, null_value) for field in schema]))
    if not parts:
        raise FileNotFoundError(f"no survey files at {path}")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows
