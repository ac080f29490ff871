"""JSON record parsing and value conversion.

A raw record is parsed once (``from_json``) into a struct holding the text of
every key a manifest path such as ``$['userId']`` names, in its own projection
so the parse is not repeated per field.
Values are read as text first and converted to the column type afterwards,
so a quoted number such as ``"39"`` converts while text such as ``"x"`` is
reported instead of silently becoming NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions.time import epoch_millis_to_timestamp

# A manifest path that names one top-level key: $['name'].
BRACKET_PATH = re.compile(r"^\$\['([^'\\]+)'\]$")
BRACKET_PATH_SQL = r"^\$\['([^'\\]+)'\]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_of_path(path: str) -> str | None:
    """The key named by a bracket path, or None when the path has another form."""
    m = BRACKET_PATH.match(path or "")
    return m.group(1) if m else None


def bracket_path(key: str) -> str:
    return f"$['{key}']"


PARSED = "__record"
#: Key of the item that closes a parsed record.
END_KEY = "__end"


def parse_fields(text: Column | str, keys: list[str]) -> Column:
    """Parse JSON text once into a struct with one text field per key (matched exactly).

    String values come unescaped, other values as JSON text; a missing key or
    JSON null gives NULL.  The struct is NULL unless the text is exactly one
    valid JSON object.  Spark stops reading where a value ends, so the text is
    read as the first item of an array that an item with the text's hash closes:
    that one is only reached if nothing but the object comes before it.
    """
    fields = ", ".join("`" + k.replace("`", "``") + "`: string" for k in dict.fromkeys([*keys, END_KEY]))
    mark = F.xxhash64(_col(text)).cast("string")
    closed = F.concat(F.lit("["), _col(text), F.lit(f',{{"{END_KEY}":"'), mark, F.lit('"}]'))
    items = F.from_json(closed, f"array<struct<{fields}>>", {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(items) == 2) & (F.get(items, F.lit(1))[END_KEY] == mark), F.get(items, F.lit(0)))


def is_json_object(text: Column | str, parsed: Column) -> Column:
    """True when the text is one valid JSON object."""
    return parsed.isNotNull() & _col(text).rlike(r"^\s*\{")


def is_blank(text: Column | str) -> Column:
    return _col(text).rlike(r"^\s*$")


def field_text(parsed: Column, key: str) -> Column:
    """Value of ``key`` as text (from a struct made by :func:`parse_fields`)."""
    return parsed[key]


def number_as_written(text: Column | str, key: str) -> Column:
    """The literal text of an unquoted numeric value of a top-level key, or NULL."""
    pattern = '"' + re.escape(key) + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)'
    return F.nullif(F.regexp_extract(_col(text), pattern, 1), F.lit(""))


def _integral(trimmed: Column, data_type: T.DataType) -> Column:
    """Integer text, or numeric text with no fractional part, as ``data_type``; else NULL."""
    plain = F.when(trimmed.rlike(r"^[+-]?\d+(\.0*)?$"),
                   F.regexp_replace(trimmed, r"\..*", "").try_cast(data_type))
    # with an exponent of at least 0, 18 decimal places hold all digits of the fraction
    scaled = F.when(trimmed.rlike(r"^[+-]?\d(\.\d{1,18})?[eE]\+?\d{1,2}$"), trimmed.try_cast("decimal(38,18)"))
    return F.coalesce(plain, F.when(scaled == F.floor(scaled), scaled.try_cast(data_type)))


def convert_text(raw: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """Convert extracted text to ``data_type``.

    Returns ``(value, ok)``.  Text columns keep the text as is ('' stays '').
    In numeric columns '' (or blanks) gives NULL and is fine; any other text
    that does not convert exactly, including integers beyond 32 bits in an
    int column, gives ``ok = false``.  Timestamps take epoch milliseconds and
    must be integers.
    """
    if isinstance(data_type, T.StringType):
        return raw, F.lit(True)
    trimmed = F.nullif(F.trim(raw), F.lit(""))
    if isinstance(data_type, T.TimestampNTZType):
        millis = _integral(trimmed, T.LongType())
        value = epoch_millis_to_timestamp(millis)
        return value, trimmed.isNull() | value.isNotNull()
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        value = _integral(trimmed, data_type)
    else:
        number = trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
        value = F.when(number, trimmed.try_cast(data_type))
    return value, trimmed.isNull() | value.isNotNull()


def extract_typed(parsed: Column, keys: list[str], schema: T.StructType,
                  ) -> tuple[list[Column], list[Column], list[Column]]:
    """Read ``keys[i]`` into column ``schema[i]`` by position.

    Returns the typed values, the raw texts and per-column conversion flags.
    """
    values, raws, oks = [], [], []
    for key, fld in zip(keys, schema.fields):
        raw = field_text(parsed, key)
        value, ok = convert_text(raw, fld.dataType)
        values.append(value.cast(fld.dataType).alias(fld.name))
        raws.append(raw)
        oks.append(ok)
    return values, raws, oks


def conversion_reason(names: list[str], raws: list[Column], oks: list[Column],
                      is_object: Column) -> Column:
    """Why a record cannot load, or NULL when it can."""
    problems = [
        F.when(~ok, F.concat(F.lit(f"{name}: cannot convert '"), raw, F.lit("'")))
        for name, raw, ok in zip(names, raws, oks)
    ]
    details = F.concat_ws("; ", *problems)
    return (
        F.when(~is_object, F.lit("not a JSON object"))
        .when(details != "", details)
    )
