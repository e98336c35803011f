"""Unify trip layouts whose column names and types drifted over the years.

Each output column is declared by a :class:`Rule` over case-insensitive
aliases. For one layout, every alias is resolved against its schema at plan
time: a present alias becomes a column reference, an absent one a typed NULL
literal that the optimizer folds away. The resulting per-layout projections
are unioned by name, so Parquet column pruning and filter pushdown still
reach every scan and no row passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabspark.functions.columns import (
    file_month,
    glued_text,
    json_text,
    number_text,
    round_to_long,
    summed_or_zero,
    trip_date,
)
from cabspark.sources.files import columns_with_nulls
from cabspark.sources.trips import FILE_NAME

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


@dataclass(frozen=True)
class Rule:
    """How one output column derives from a layout's aliases.

    kinds: ``file_month`` (from ``file_name``), ``first`` (first non-NULL alias
    cast to ``type``), ``first_date`` (calendar date of the first non-NULL
    alias), ``round_long`` (rounded half away from zero), ``glue`` (text
    concatenation, NULL as empty), ``sum`` (addition, NULL as 0) and ``json``
    (the value's JSON text keeping its own type).
    """

    name: str
    kind: str
    aliases: tuple[str, ...] = ()
    type: str = "string"


def _rules(*specs: tuple) -> tuple[Rule, ...]:
    return tuple(Rule(name, kind, tuple(aliases), *rest) for name, kind, aliases, *rest in specs)


# Canonical 11-column trips layout: first non-NULL alias wins, left to right.
TRIP_RULES = _rules(
    ("start_date", "file_month", ()),
    ("pickup_datetime", "first_date", ("tpep_pickup_datetime", "trip_pickup_datetime", "pickup_datetime")),
    ("dropoff_datetime", "first_date", ("tpep_dropoff_datetime", "trip_dropoff_datetime", "dropoff_datetime")),
    ("passenger_count", "round_long", ("passenger_count",)),
    ("trip_distance", "first", ("trip_distance",), "double"),
    ("start_lon", "first", ("start_lon", "pickup_longitude"), "double"),
    ("start_lat", "first", ("start_lat", "pickup_latitude"), "double"),
    ("end_lon", "first", ("end_lon", "dropoff_longitude"), "double"),
    ("end_lat", "first", ("end_lat", "dropoff_latitude"), "double"),
    ("pulocationid", "round_long", ("pulocationid",)),
    ("dolocationid", "round_long", ("dolocationid",)),
)

# Wide 27-column layout: glued text, summed amounts and JSON-typed codes.
WIDE_RULES = _rules(
    ("start_date", "file_month", ()),
    ("vendor_id", "glue", ("vendor_id", "vendorid")),
    ("vendor_name", "first", ("vendor_name",), "string"),
    ("tpep_pickup_datetime", "glue", ("tpep_pickup_datetime", "trip_pickup_datetime", "pickup_datetime")),
    ("tpep_dropoff_datetime", "glue", ("tpep_dropoff_datetime", "trip_dropoff_datetime", "dropoff_datetime")),
    ("passenger_count", "round_long", ("passenger_count",)),
    ("trip_distance", "first", ("trip_distance",), "double"),
    ("store_and_fwd_flag", "glue", ("store_and_fwd_flag", "store_and_forward")),
    ("start_lon", "sum", ("start_lon", "pickup_longitude")),
    ("start_lat", "sum", ("start_lat", "pickup_latitude")),
    ("end_lon", "sum", ("end_lon", "dropoff_longitude")),
    ("end_lat", "sum", ("end_lat", "dropoff_latitude")),
    ("pulocationid", "round_long", ("pulocationid",)),
    ("dolocationid", "round_long", ("dolocationid",)),
    ("fare_amount", "sum", ("fare_amount", "fare_amt")),
    ("extra", "first", ("extra",), "double"),
    ("mta_tax", "first", ("mta_tax",), "double"),
    ("tip_amount", "sum", ("tip_amount", "tip_amt")),
    ("tolls_amount", "sum", ("tolls_amount", "tolls_amt")),
    ("improvement_surcharge", "first", ("improvement_surcharge",), "double"),
    ("total_amount", "sum", ("total_amount", "total_amt")),
    ("congestion_surcharge", "first", ("congestion_surcharge",), "double"),
    ("airport_fee", "json", ("airport_fee",)),
    ("payment_type", "json", ("payment_type",)),
    ("surcharge", "first", ("surcharge",), "double"),
    ("rate_code", "json", ("rate_code",)),
    ("ratecodeid", "json", ("ratecodeid",)),
)

TRIP_COLUMNS = tuple(r.name for r in TRIP_RULES)
WIDE_COLUMNS = tuple(r.name for r in WIDE_RULES)


def resolve_fields(df: DataFrame) -> dict[str, T.StructField]:
    """Lower-cased name -> field; an exact lower-case match beats other cases.

    Columns stored with the NULL type count as absent.
    """
    fields: dict[str, T.StructField] = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.NullType):
            continue
        key = f.name.lower()
        if key not in fields or f.name == key:
            fields[key] = f
    return fields


def as_text(field: T.StructField) -> str:
    """SQL for a column's text: numbers in shortest form, timestamps to the second."""
    c, dtype = f"`{field.name}`", field.dataType
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return number_text(f"CAST({c} AS DOUBLE)")
    if isinstance(dtype, T.TimestampNTZType):
        # The value's own text cut to the second; date_format would go through the session zone.
        return f"substring(CAST({c} AS STRING), 1, 19)"
    if isinstance(dtype, T.TimestampType):
        return f"date_format({c}, 'yyyy-MM-dd HH:mm:ss')"
    return f"CAST({c} AS STRING)"


def _rule_column(rule: Rule, fields: dict[str, T.StructField]) -> Column:
    present = [fields[a] for a in rule.aliases if a in fields]
    refs = [(F.col(f"`{f.name}`"), f.dataType) for f in present]
    if rule.kind == "file_month":
        return file_month(F.col(FILE_NAME))
    if rule.kind == "first":
        if not refs:
            return F.lit(None).cast(rule.type)
        casted = [c.cast(rule.type) if not isinstance(t, T.StringType) or rule.type != "string" else c for c, t in refs]
        return casted[0] if len(casted) == 1 else F.coalesce(*casted)
    if rule.kind == "first_date":
        if not refs:
            return F.lit(None).cast("date")
        dates = [trip_date(c) for c, _ in refs]
        return dates[0] if len(dates) == 1 else F.coalesce(*dates)
    if rule.kind == "round_long":
        if not refs:
            return F.lit(None).cast("bigint")
        values = [c.cast("bigint") if isinstance(t, _INTEGRAL) else round_to_long(c.cast("double")) for c, t in refs]
        return values[0] if len(values) == 1 else F.coalesce(*values)
    if rule.kind == "glue":
        return glued_text([F.expr(as_text(f)) for f in present])
    if rule.kind == "sum":
        return summed_or_zero([c for c, _ in refs])
    if rule.kind == "json":
        if not refs:
            return F.lit(None).cast("string")
        texts = [json_text(c) for c, _ in refs]
        return texts[0] if len(texts) == 1 else F.coalesce(*texts)
    raise ValueError(f"unknown rule kind {rule.kind}")


def project_layout(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``rules`` to one layout; ``keep`` passes extra columns through by name."""
    fields = resolve_fields(df)
    cols = [_rule_column(r, fields).alias(r.name) for r in rules]
    cols += [F.col(k) for k in keep]
    return df.select(*cols)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unify_trips(layouts: Sequence[DataFrame], keep_file_name: bool = False) -> DataFrame:
    """The canonical 11-column trips relation over all layouts.

    One row per input row: nothing is filtered or de-duplicated.
    """
    keep = (FILE_NAME,) if keep_file_name else ()
    return union_all([project_layout(df, TRIP_RULES, keep) for df in layouts])


def unify_trips_wide(layouts: Sequence[DataFrame], keep_file_name: bool = False) -> DataFrame:
    """The 27-column wide trips relation: merged aliases, read in place."""
    keep = (FILE_NAME,) if keep_file_name else ()
    return union_all([project_layout(df, WIDE_RULES, keep) for df in layouts])


def pickup_time(layout: DataFrame) -> Column:
    """Pickup time of day kept: the first non-NULL pickup alias as a zone-less timestamp."""
    fields = resolve_fields(layout)
    names = ("tpep_pickup_datetime", "trip_pickup_datetime", "pickup_datetime")
    refs = [F.col(f"`{fields[n].name}`").cast("timestamp_ntz") for n in names if n in fields]
    if not refs:
        return F.lit(None).cast("timestamp_ntz")
    return refs[0] if len(refs) == 1 else F.coalesce(*refs)


# --- widened scan and schema inference -------------------------------------------------


def widen(a: T.DataType, b: T.DataType) -> T.DataType:
    """Common type of two column types: integers to bigint, with doubles to double, else text."""
    if a == b:
        return a
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return T.LongType()
    if isinstance(a, _INTEGRAL + _FRACTIONAL) and isinstance(b, _INTEGRAL + _FRACTIONAL):
        return T.DoubleType()
    if isinstance(a, _TIMESTAMPS) and isinstance(b, _TIMESTAMPS):
        return T.TimestampNTZType()
    return T.StringType()


def widened_schema(layouts: Sequence[DataFrame]) -> list[tuple[str, T.DataType]]:
    """Lower-cased columns in order of first appearance with their widened types."""
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for df in layouts:
        for key, field in resolve_fields(df).items():
            if key == FILE_NAME:
                continue
            if key not in types:
                order.append(key)
                types[key] = field.dataType
            else:
                types[key] = widen(types[key], field.dataType)
    return [(k, types[k]) for k in order]


def _widened_columns(layout: DataFrame, target: Sequence[tuple[str, T.DataType]]) -> list[str]:
    """SQL for every column of ``target`` over one layout; NULL where it lacks the column."""
    fields, columns = resolve_fields(layout), []
    for key, dtype in target:
        if key not in fields:
            value = f"CAST(NULL AS {dtype.simpleString()})"
        elif isinstance(dtype, T.StringType):
            value = as_text(fields[key])
        else:
            value = f"CAST(`{fields[key].name}` AS {dtype.simpleString()})"
        columns.append(f"{value} AS `{key}`")
    return columns


def scan_drifting(layouts: Sequence[DataFrame]) -> DataFrame:
    """All layouts as one relation: ``file_name`` plus every column lower-cased, types widened.

    A row lacking a column holds NULL there; values keep their meaning (an
    integer count becomes the same double where the column widens).
    """
    target = widened_schema(layouts)
    name = f"CAST({FILE_NAME} AS STRING) AS {FILE_NAME}"
    return union_all([df.selectExpr(name, *_widened_columns(df, target)) for df in layouts])


def infer_schema(layouts: Sequence[DataFrame], paths: Sequence[str] | None = None) -> DataFrame:
    """``column_name, type, nullable, n_files`` over all files of all layouts.

    Each distinct ``file_name`` is one file holding its layout's columns. A
    column is nullable when some file lacks it or some row holds NULL in it.
    With the ``paths`` that the layouts were read from, their Parquet footers tell which
    columns hold NULLs, so the scan reads the file names and only columns without such counts.
    """
    target = dict(widened_schema(layouts))
    per_file = []
    for df, path in zip(layouts, paths or [None] * len(layouts), strict=True):
        fields = resolve_fields(df)
        keys = [k for k in fields if k != FILE_NAME]
        known = columns_with_nulls(df.sparkSession, path) if path else {}
        has_null = [F.lit(known[k]) if k in known else F.col(f"`{fields[k].name}`").isNull() for k in keys]
        flags = [F.max(c).alias(f"n{i}") for i, c in enumerate(has_null)]
        files = df.groupBy(F.col(FILE_NAME).alias("f")).agg(*flags)
        entries = [F.struct(F.lit(FILE_NAME).alias("column_name"), F.lit(False).alias("has_null"))]
        entries += [F.struct(F.lit(k).alias("column_name"), F.col(f"n{i}").alias("has_null")) for i, k in enumerate(keys)]
        per_file.append(files.select("f", F.explode(F.array(*entries)).alias("c")).select("f", "c.column_name", "c.has_null"))
    type_names = F.create_map(*[x for k, t in target.items() for x in (F.lit(k), F.lit(t.simpleString()))])
    per_column = union_all(per_file).groupBy("column_name").agg(
        F.countDistinct("f").alias("n_files"), F.max("has_null").alias("any_null")
    )
    # The grouped rows number the table's columns, so one window over them is bounded.
    total = F.max(F.when(F.col("column_name") == FILE_NAME, F.col("n_files"))).over(Window.partitionBy())
    return (
        per_column.withColumn("total", total)
        .where(F.col("column_name") != FILE_NAME)
        .select(
            "column_name",
            type_names[F.col("column_name")].alias("type"),
            ((F.col("n_files") < F.col("total")) | F.col("any_null")).alias("nullable"),
            F.col("n_files").cast("bigint").alias("n_files"),
        )
    )


def schema_template(columns: DataFrame) -> DataFrame:
    """One row: a JSON array of column descriptors ordered by ``column_name``.

    The input has one row per column of a table, so the folded array is
    bounded by the table's width, not by its data.
    """
    entry = F.struct("column_name", "type", "nullable", "n_files")
    return columns.agg(F.to_json(F.sort_array(F.collect_list(entry))).alias("template"))


def view_columns(df: DataFrame) -> DataFrame:
    """``position, column_name, type`` of a relation, to report a view's layout."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, type string")


def table_definition(layouts: Sequence[DataFrame], name: str) -> str:
    """A statement that defines all files of all layouts as view ``name``, in any session.

    Columns are those of :func:`infer_schema`. The view reads the files present now where
    they are; it names each of them, so files that arrive later are not part of it.
    """
    target, selects = widened_schema(layouts), []
    for df in layouts:
        columns = ", ".join(_widened_columns(df, target))
        folders: dict[str, list[str]] = {}
        for uri in df.inputFiles():
            folder, file = unquote(uri).rsplit("/", 1)
            folders.setdefault(folder, []).append(file)
        for folder, files in folders.items():
            files = files[0] if len(files) == 1 else "{" + ",".join(sorted(files)) + "}"
            selects.append(f"SELECT {columns} FROM parquet.`{folder}/{files}`")
    return f"CREATE OR REPLACE VIEW {name} AS\n" + "\nUNION ALL ".join(selects)


def filled_columns(table: DataFrame) -> DataFrame:
    """``column_name, type, non_null_rows`` of a table, counted for all columns in one pass."""
    fields = table.schema.fields
    counts = table.agg(*(F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)))
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"c{i}").alias("non_null_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))
