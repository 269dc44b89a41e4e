"""Expressions over raw API response bodies.

Bodies arrive as text.  They are parsed once into Spark's ``variant`` type and
fields are read by JSON path, which keeps the work inside the JVM.  Typed
getters apply the landing rules:

* integer columns take whole JSON numbers only (``1.0E9`` is 1000000000, ``10.7``
  is null), and a whole number too large for ``bigint`` is reported as an
  overflow so the row can be quarantined;
* text, boolean and date columns take JSON values of that type only; any other
  type reads as null;
* decimal columns are rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("error", "http_error", "empty", "ok")

# A 200 body whose JSON value is falsy in Python: [], {}, "", null, false or a
# number equal to zero, with optional JSON whitespace around it.  Matching the
# text avoids parsing every body just to classify it.
_EMPTY_JSON = (r"\A[ \t\n\r]*(\[[ \t\n\r]*\]|\{[ \t\n\r]*\}|\"\"|null|false"
               r"|-?0(\.0+)?([eE][+-]?[0-9]+)?)[ \t\n\r]*\z")
_ARRAY_START = r"\A[ \t\n\r]*\["
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def outcome(status="http_status_code", body="body") -> Column:
    """How the fetch step judges a reply: 'error', 'http_error', 'empty' or 'ok'.

    No status means the transport failed; any status but 200 is an HTTP error;
    a 200 with no body or a falsy JSON value is empty; anything else is ok,
    including JSON error objects, ``[{}]`` and text that is not JSON.
    """
    status, body = _col(status), _col(body)
    return (F.when(status.isNull(), F.lit("error"))
            .when(status != 200, F.lit("http_error"))
            .when(body.isNull() | (body == "") | body.rlike(_EMPTY_JSON), F.lit("empty"))
            .otherwise(F.lit("ok")))


def parse_body(body="body") -> Column:
    """The body as a variant, or null when it is not valid JSON."""
    return F.try_parse_json(_col(body))


def parse_array_body(body="body") -> Column:
    """The body as ``array<variant>`` when it is a JSON array, else null.

    Only bodies that start with '[' are parsed at all.
    """
    body = _col(body)
    return F.when(body.rlike(_ARRAY_START),
                  F.try_variant_get(F.try_parse_json(body), "$", "array<variant>"))


def array_length(body="body") -> Column:
    """Number of elements when the body is a JSON array, else null."""
    return F.array_size(parse_array_body(body)).cast("int")


def first_record(body="body") -> Column:
    """Element 0 of a JSON-array body as a variant (null for other bodies)."""
    return F.get(parse_array_body(body), 0)


def is_object(v: Column) -> Column:
    """True when a variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def raw_field(v: Column, key: str) -> Column:
    """The value under ``key`` as a variant (null when the key is missing)."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def raw_fields(v: Column, keys) -> list[Column]:
    """``raw_field`` for each key, aliased ``_k_<key>``; see :func:`field`."""
    return [raw_field(v, k).alias(field_name(k)) for k in keys]


def field_name(key: str) -> str:
    return f"_k_{key}"


def field(key: str) -> Column:
    """The column made by :func:`raw_fields` for ``key``.

    Extracting every key once in its own projection, and typing the
    extracted values in the next, keeps each JSON path lookup to one per row
    and keeps the generated code small.
    """
    return F.col(field_name(key))


def with_wholes(df: DataFrame, keys) -> DataFrame:
    """Add the columns of :func:`whole_field` and :func:`overflow_field` for the extracted ``keys``.

    Each value is typed once, in projections of its own, however often the
    landing rules look at it.
    """
    numbers = df.withColumns({f"_d_{k}": double_of(field(k)) for k in keys})
    return numbers.withColumns({f"_w_{k}": F.when(F.col(f"_d_{k}") % 1 == 0, _as(field(k), "bigint")) for k in keys})


def whole_field(key: str) -> Column:
    """:func:`whole_of` for a key of :func:`with_wholes`."""
    return F.col(f"_w_{key}")


def overflow_field(key: str) -> Column:
    """:func:`overflows_of` for a key of :func:`with_wholes`."""
    number = F.col(f"_d_{key}")
    return number.isNotNull() & (number % 1 == 0) & whole_field(key).isNull()


def _kind(raw: Column) -> Column:
    return F.schema_of_variant(raw)


def _is_number(kind: Column) -> Column:
    return F.substring_index(kind, "(", 1).isin(*NUMERIC_TYPES)  # a decimal's kind names its digits


def _as(raw: Column, type_name: str) -> Column:
    return F.try_variant_get(raw, "$", type_name)


def text_of(raw: Column) -> Column:
    """A JSON string value, unchanged; other types read as null."""
    return F.when(_kind(raw) == "STRING", _as(raw, "string"))


def boolean_of(raw: Column) -> Column:
    """A JSON boolean value; other types read as null."""
    return F.when(_kind(raw) == "BOOLEAN", _as(raw, "boolean"))


def double_of(raw: Column) -> Column:
    """A JSON number as double; other types read as null."""
    return F.when(_is_number(_kind(raw)), _as(raw, "double"))


def _whole(raw: Column) -> Column:
    d = double_of(raw)
    return d.isNotNull() & (d % 1 == 0)


def whole_of(raw: Column) -> Column:
    """A whole JSON number as bigint; fractions, other types and overflow read null."""
    return F.when(_whole(raw), _as(raw, "bigint"))


def overflows_of(raw: Column) -> Column:
    """True when the value is a whole number that does not fit in ``bigint``."""
    return _whole(raw) & _as(raw, "bigint").isNull()


def decimal_of(raw: Column, precision: int, scale: int) -> Column:
    """A JSON number rounded half away from zero to ``decimal(precision, scale)``.

    Values that do not fit read as null; see :func:`too_large_of` to quarantine them.
    """
    return F.when(_is_number(_kind(raw)), _as(raw, f"decimal({precision},{scale})"))


def too_large_of(raw: Column, limit: float) -> Column:
    """True when the value is a number whose magnitude is ``limit`` or more."""
    return F.coalesce(F.abs(double_of(raw)) >= F.lit(limit), F.lit(False))


def iso_date_of(raw: Column) -> Column:
    """A ``yyyy-MM-dd`` JSON string that is a valid calendar date, as a date."""
    s = text_of(raw)
    return F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def integer_text_of(raw: Column) -> Column:
    """A JSON string as is, or a JSON number written as its integer digits."""
    kind = _kind(raw)
    return (F.when(kind == "STRING", _as(raw, "string"))
            .when(_is_number(kind), _as(raw, "bigint").cast("string")))


# Path-based forms, for one-off reads of a few keys.

def text(v: Column, key: str) -> Column:
    return text_of(raw_field(v, key))


def boolean(v: Column, key: str) -> Column:
    return boolean_of(raw_field(v, key))


def double(v: Column, key: str) -> Column:
    return double_of(raw_field(v, key))


def whole(v: Column, key: str) -> Column:
    return whole_of(raw_field(v, key))


def whole_overflows(v: Column, key: str) -> Column:
    return overflows_of(raw_field(v, key))


def decimal(v: Column, key: str, precision: int, scale: int) -> Column:
    return decimal_of(raw_field(v, key), precision, scale)


def too_large(v: Column, key: str, limit: float) -> Column:
    return too_large_of(raw_field(v, key), limit)


def iso_date(v: Column, key: str) -> Column:
    return iso_date_of(raw_field(v, key))


def integer_text(v: Column, key: str) -> Column:
    return integer_text_of(raw_field(v, key))
