"""Survey CSV files delivered to the landing zone, parsed with Spark expressions.

Each delivery row carries one whole CSV file as text. Parsing stays inside
the JVM: the text is split into lines (``posexplode``), each line into
fields with a CSV-aware regular expression, fields bind to columns by the
header's names, and every value is validated with a pattern before a safe
cast. Lines and files that fail are not dropped silently; they come back
as quarantine rows with a reason.

Rules:

* a leading U+FEFF is ignored; lines end in LF or CRLF; blank lines are skipped;
* line 1 is the header; it must name exactly the eleven raw columns, in any
  order, or the whole file is rejected (reason ``header``);
* a field may be double-quoted, holding commas and doubled quotes; ``NA``
  means NULL; other text is kept as written;
* a line must have eleven fields (reason ``field_count``) and every value
  must parse (reason ``bad_value``, naming the first failing column in the
  standard column order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidepool.protocol import RAW_COLUMNS, RAW_SCHEMA

LANDED_SCHEMA = StructType([
    StructField("delivery_id", LongType()),
    StructField("path", StringType()),
    StructField("state", StringType()),
    StructField("received_at", TimestampType()),
    StructField("content", StringType()),
])

# Target raw table of a landed file, from the second segment of its path.
PATH_STATES = {"ca": "CA", "or": "OR", "wa": "WA"}

_BOM = "\ufeff"
# One CSV field: a quoted field with doubled quotes inside, or unquoted text.
# Possessive, so that long fields need no stack; text with other quotes stays as written.
_QUOTED = r'"(?:[^"]|"")*+"'
_FIELD = rf'{_QUOTED}(?=,|\z)|[^,]*+'
# A whole well-formed line: fields separated by commas.
_LINE = rf'\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z'
# Each field, found after the start of the line or after a comma.
_FIELD_AT = rf'(?<=^|,)({_FIELD})'

_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_SHORT_INTEGER = r"^[+-]?[0-9]{1,18}\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_KIND = {
    "Site": "text", "Latitude": "decimal", "Longitude": "decimal", "Year": "integer",
    "Date": "date", "Depth_ft": "decimal", "Transect": "integer", "Classcode": "text",
    "Amount": "integer", "Stipes": "integer", "Distance": "decimal",
}

PARSED_COLUMNS = ["delivery_id", "path", "line_number", *RAW_COLUMNS]
QUARANTINE_COLUMNS = ["delivery_id", "path", "line_number", "reason", "column_name", "line"]


def parse_partitions(df: DataFrame) -> int:
    """Partition count for the CPU-bound parse: at least the cluster's cores.

    Parsing cost is per line, not per shuffled byte, so the count is not left
    to adaptive coalescing (CSV text compresses well and would collapse into
    very few tasks).
    """
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, configured)


def distinct_deliveries(landed: DataFrame) -> DataFrame:
    """Each delivery once: repeated rows of a delivery id are identical copies.

    ``dropDuplicates`` removes copies map-side before its shuffle, so even a
    delivery repeated millions of times never lands whole in one task. The
    distinct deliveries are then spread round-robin over every core for the
    CPU-bound parse.
    """
    return landed.dropDuplicates(["delivery_id"]).repartition(parse_partitions(landed))


def target_state(path: str | Column = "path") -> Column:
    """State code of the raw table a landed path belongs to (NULL if none)."""
    p = F.col(path) if isinstance(path, str) else path
    segment = F.lower(F.get(F.split(p, "/"), F.lit(1)))
    out = None
    for seg, state in PATH_STATES.items():
        cond = segment == F.lit(seg)
        out = F.when(cond, F.lit(state)) if out is None else out.when(cond, F.lit(state))
    return out


def latest_deliveries(landed: DataFrame) -> DataFrame:
    """The delivery each path resolves to: greatest received_at, ties broken by
    the greatest delivery id. Only the small key columns are shuffled."""
    latest = (landed.groupBy("path")
                    .agg(F.max(F.struct("received_at", "delivery_id")).alias("_v"))
                    .select(F.col("_v.delivery_id").alias("delivery_id")))
    return distinct_deliveries(landed.join(latest, on="delivery_id", how="left_semi"))


def _strip_bom(content: Column) -> Column:
    return F.regexp_replace(content, r"^\x{FEFF}", "")


def _fields(line: Column) -> Column:
    """Array of the field texts of one CSV line, quotes removed.

    Lines without a double quote (nearly all) take a plain ``split``; quoted
    lines are split with the CSV pattern and unquoted. Lines that are not
    well-formed CSV give NULL. ``NA`` is kept here and turned into NULL when a
    field is bound to its column.
    """
    quoted = F.transform(F.regexp_extract_all(line, F.lit(_FIELD_AT), 1), _unquote)
    return (F.when(F.instr(line, '"') == F.lit(0), F.split(line, ",", -1))
             .when(line.rlike(_LINE), quoted))


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.rlike(rf"\A{_QUOTED}\z")
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)


def _na_to_null(v: Column) -> Column:
    return F.when(v == F.lit("NA"), F.lit(None).cast("string")).otherwise(v)


def _header_ok(header: Column) -> Column:
    want = F.array_sort(F.array(*[F.lit(c) for c in RAW_COLUMNS]))
    return F.coalesce(F.array_sort(header) == want, F.lit(False))


def split_lines(deliveries: DataFrame) -> DataFrame:
    """One row per physical line of each delivery, with the file's header facts.

    Columns: delivery_id, path, state, received_at, line_number, line (no line
    ending, no byte-order mark), fields (parsed values; NULL when the line is
    not well-formed CSV), is_header, header (field names), header_ok,
    standard_order, has_bom, crlf.

    Lines are parsed inside the generator (``inline`` over a ``transform`` of
    the file's lines), so every line is split into fields exactly once and
    later filters cannot re-inline the parse.
    """
    content = F.col("content")
    body = _strip_bom(content)
    first = F.substring_index(body, "\n", 1)
    header = F.transform(_fields(F.regexp_replace(first, "\r$", "")), _na_to_null)
    std = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    files = deliveries.select(
        "delivery_id", "path", "state", "received_at",
        content.startswith(_BOM).alias("has_bom"),
        first.endswith("\r").alias("crlf"),
        header.alias("header"),
        F.split(body, "\n").alias("_lines"),
    ).withColumn("header_ok", _header_ok(F.col("header"))).withColumn(
        "standard_order", F.coalesce(F.col("header") == std, F.lit(False)))

    def one_line(raw: Column, i: Column) -> Column:
        line = F.regexp_replace(raw, "\r$", "")
        return F.struct(
            (i + F.lit(1)).cast("bigint").alias("line_number"),
            line.alias("line"),
            _fields(line).alias("fields"),
        )

    return files.select(
        "delivery_id", "path", "state", "received_at", "header", "header_ok",
        "standard_order", "has_bom", "crlf",
        F.inline(F.transform("_lines", one_line)),
    ).withColumn("is_header", F.col("line_number") == F.lit(1))


def _check(kind: str, v: Column) -> Column:
    """True when a non-NULL field value is acceptable for its column kind.

    The patterns alone decide for decimals and for integers of up to 18
    digits (those always convert); only longer integers and calendar dates
    need a trial conversion.
    """
    if kind == "text":
        return F.lit(True)
    if kind == "decimal":
        return v.rlike(_DECIMAL)
    if kind == "integer":
        return v.rlike(_SHORT_INTEGER) | (v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull())
    return v.rlike(_DATE) & v.try_cast("date").isNotNull()


def _materialize(df: DataFrame, cols: list[Column]) -> DataFrame:
    """Add ``cols`` as plain attributes computed exactly once per row.

    A one-row ``inline`` is a boundary the optimizer neither collapses nor
    pushes filters through, so later expressions that use these columns
    several times stay small (and inside the JIT's method-size limit).
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines (non-blank, after the header) with their verdict.

    Adds ``reason`` (NULL when accepted), ``column_name`` (first failing
    column for ``bad_value``) and the eleven raw columns typed as the raw
    schema (meaningful on accepted lines).
    """
    data = lines.where(~F.col("is_header") & ~F.col("line").rlike(r"^\s*$"))
    # One short expression for all columns: code generated for each of them in turn would
    # outgrow what the JIT compiles, and every line would then be interpreted.
    named = F.transform(F.array(*[F.lit(c) for c in RAW_COLUMNS]),
                        lambda c: F.get("fields", F.array_position("header", c).cast("int") - F.lit(1)))
    data = _materialize(data, [F.transform(named, _na_to_null).alias("_values")])
    data = _materialize(data, [F.get("_values", F.lit(i)).alias(f"_v_{c}") for i, c in enumerate(RAW_COLUMNS)])
    first_bad = None
    for c in RAW_COLUMNS:
        v = F.col(f"_v_{c}")
        ok = v.isNull() | _check(_KIND[c], v)
        first_bad = (F.when(~ok, F.lit(c)) if first_bad is None
                     else first_bad.when(~ok, F.lit(c)))
    n_fields = F.coalesce(F.size("fields"), F.lit(-1))
    data = _materialize(data, [first_bad.alias("_bad"), n_fields.alias("_n")])
    well_formed = F.col("header_ok") & (F.col("_n") == F.lit(11))
    reason = (F.when(~F.col("header_ok"), F.lit("header"))
               .when(F.col("_n") != F.lit(11), F.lit("field_count"))
               .when(F.col("_bad").isNotNull(), F.lit("bad_value")))
    data = _materialize(data, [reason.alias("reason"),
                               F.when(well_formed, F.col("_bad")).alias("column_name")])
    # Values are NULL on rejected lines. Besides being right, this keeps
    # strict casts that later jobs apply (dates) away from unparsable text
    # when the optimizer moves their filters below the verdict.
    accepted = F.col("reason").isNull()
    typed = [F.col(f"_v_{f.name}").try_cast(f.dataType) if f.name != "Date"
             else F.col("_v_Date") for f in RAW_SCHEMA.fields]
    return data.select(
        "delivery_id", "path", "state", "received_at", "line_number", "line",
        "reason", "column_name",
        *[F.when(accepted, t).alias(f.name) for t, f in zip(typed, RAW_SCHEMA.fields)],
    )


def parse_landed(deliveries: DataFrame) -> DataFrame:
    """Every classified data line of the given deliveries (deduplicate first)."""
    return classify_lines(split_lines(deliveries))


def accepted_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
