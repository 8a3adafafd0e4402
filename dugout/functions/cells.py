"""Cleaning and typing of raw CSV cells.

Tracking files are read with every cell as text. A cell is *missing* when it
is null, blank, or one of the usual spreadsheet/pandas missing-value markers
(compared without case). A present cell converts to its column type or is
*bad*; bad cells are reported, never silently stored.

The rules are written once as SQL expression text: the wide projections over
150 columns are then built with a single ``selectExpr`` call instead of
thousands of small expression objects, and the same text serves the
single-column ``Column`` helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts read as "missing" (compared lower-cased, after trimming): the default
# missing-value markers of pandas' CSV reader.
MISSING_MARKERS = (
    "#n/a", "#n/a n/a", "#na", "-1.#ind", "-1.#qnan", "-nan", "1.#ind",
    "1.#qnan", "<na>", "n/a", "na", "nan", "null", "none",
)

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

_MARKER_LIST = ", ".join("''" if m == "" else "'" + m.replace("'", "''") + "'" for m in ("",) + MISSING_MARKERS)


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_missing(name: str) -> str:
    c = q(name)
    return f"({c} IS NULL OR lower(trim({c})) IN ({_MARKER_LIST}))"


def sql_double(name: str) -> str:
    # Numeric casts ignore surrounding blanks; the only markers that parse as
    # a number are NaN spellings, which become null.
    return f"nanvl(try_cast({q(name)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def sql_int(name: str) -> str:
    # Files sometimes write integers as ``3.0``; ``3.5`` does not convert.
    d = sql_double(name)
    return (f"(CASE WHEN {d} = floor({d}) AND {d} BETWEEN {INT_MIN} AND {INT_MAX} "
            f"THEN CAST({d} AS INT) END)")


def sql_date(name: str) -> str:
    return f"try_to_date(trim({q(name)}), 'yyyy-MM-dd')"


def sql_text(name: str, also_undefined: bool = False) -> str:
    cond = sql_missing(name)
    if also_undefined:
        cond = f"({cond} OR {q(name)} = 'Undefined')"
    return f"(CASE WHEN {cond} THEN CAST(NULL AS STRING) ELSE {q(name)} END)"


SQL_CONVERTERS = {"double": sql_double, "int": sql_int, "date": sql_date}


def sql_convert(name: str, kind: str, also_undefined: bool = False) -> str:
    if kind == "string":
        return sql_text(name, also_undefined)
    return SQL_CONVERTERS[kind](name)


def sql_bad(name: str, kind: str) -> str:
    """A present cell whose converted value is null did not convert."""
    return f"({SQL_CONVERTERS[kind](name)} IS NULL AND NOT {sql_missing(name)})"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True for null, blank and marker cells."""
    if isinstance(c, str):
        return F.expr(sql_missing(c))
    return c.isNull() | F.lower(F.trim(c)).isin("", *MISSING_MARKERS)


def clean_text(c, also_undefined: bool = False) -> Column:
    """The cell as written, or null when missing (and for ``Undefined`` if asked)."""
    if isinstance(c, str):
        return F.expr(sql_text(c, also_undefined))
    cond = is_missing(c)
    if also_undefined:
        cond = cond | (c == F.lit("Undefined"))
    return F.when(cond, F.lit(None).cast("string")).otherwise(c)


def to_double(c) -> Column:
    if isinstance(c, str):
        return F.expr(sql_double(c))
    return F.nanvl(c.try_cast("double"), F.lit(None).cast("double"))


def to_int(c) -> Column:
    if isinstance(c, str):
        return F.expr(sql_int(c))
    d = to_double(c)
    return F.when((d == F.floor(d)) & (d >= F.lit(INT_MIN)) & (d <= F.lit(INT_MAX)), d.cast("int"))


def to_date(c) -> Column:
    if isinstance(c, str):
        return F.expr(sql_date(c))
    return F.try_to_date(F.trim(c), "yyyy-MM-dd")


CONVERTERS = {"double": to_double, "int": to_int, "date": to_date}


def is_bad(raw, converted: Column) -> Column:
    return converted.isNull() & ~is_missing(raw)


def converts(c: str, spark_type: str) -> Column:
    """False only for a present cell that does not convert to ``spark_type``."""
    return F.expr(f"NOT {sql_bad(c, spark_type)}")


def _clean_value(c: Column, data_type, sentinel: bool) -> Column:
    """Blank text, NaN and (for sentinel columns) ``Undefined``/``nan`` to null, recursively."""
    from pyspark.sql import types as T
    if isinstance(data_type, T.StringType):
        cond = F.trim(c) == F.lit("")
        if sentinel:
            cond = cond | (c == F.lit("Undefined")) | (F.lower(c) == F.lit("nan"))
        return F.when(cond, F.lit(None).cast("string")).otherwise(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None).cast(data_type)).otherwise(c)
    if isinstance(data_type, T.StructType):
        cleaned = F.struct(*[_clean_value(c.getField(f.name), f.dataType, sentinel).alias(f.name)
                             for f in data_type.fields])
        return F.when(c.isNull(), F.lit(None).cast(data_type)).otherwise(cleaned)
    if isinstance(data_type, T.ArrayType):
        return F.transform(c, lambda x: _clean_value(x, data_type.elementType, sentinel))
    if isinstance(data_type, T.MapType):
        return F.transform_values(c, lambda k, v: _clean_value(v, data_type.valueType, sentinel))
    return c


def clean_missing(df, sentinel_cols=()):
    """``df`` with empty text and NaN made null at any nesting depth.

    In ``sentinel_cols`` the text ``Undefined`` (exact case) and ``nan`` (any
    case) also become null.
    """
    return df.select(*[_clean_value(F.col(f.name), f.dataType, f.name in sentinel_cols).alias(f.name)
                       for f in df.schema.fields])
