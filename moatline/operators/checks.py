"""Data checks applied before a table is published.

Each check is one aggregate that returns a single summary row to the driver;
data rows are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, VarcharType


class CheckFailed(RuntimeError):
    """A table failed a data check."""


def require_columns(columns: list[str], required=("Symbol", "Security")) -> None:
    """Fail, naming the missing columns, unless every required column is present."""
    missing = [c for c in required if c not in columns]
    if missing:
        raise CheckFailed(f"missing required columns: {', '.join(missing)}")


def load_summary(df: DataFrame, key: str) -> dict:
    """Row count and null-key count in one pass."""
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys")).first()
    return {"rows": row["rows"], "null_keys": row["null_keys"]}


def check_not_empty(df: DataFrame) -> int:
    """Fail on an empty table; return the row count."""
    rows = df.count()
    if rows == 0:
        raise CheckFailed("no rows to load")
    return rows


def check_not_null(df: DataFrame, key: str) -> None:
    """Fail when any row has a null ``key``."""
    nulls = df.agg(F.count_if(F.col(key).isNull())).first()[0]
    if nulls:
        raise CheckFailed(f"{nulls} rows have a null {key}")


def dedup_keep_first(df: DataFrame, key: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The first row per ``key`` in ``order``, and a one-row count of the rows removed.

    Unlike ``dropDuplicates`` (which keeps an arbitrary row), the kept row is
    fixed by ``order``, whatever the partitioning.
    """
    from moatline.operators.universe import first_in_order

    first = first_in_order(df, key, order)
    removed = first.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("removed"))
    return first.drop("_copies"), removed


def check_not_empty_not_null(df: DataFrame, key: str) -> int:
    """Fail on an empty table or a null key; return the row count."""
    summary = load_summary(df, key)
    if summary["rows"] == 0:
        raise CheckFailed("no rows to load")
    if summary["null_keys"]:
        raise CheckFailed(f"{summary['null_keys']} rows have a null {key}")
    return summary["rows"]


def find_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Every row whose key occurs more than once, with the number of occurrences; null keys are equal."""
    counts = (df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in key])
              .agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1"))
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key]
    return df.join(counts, same).select(*df.columns, "occurrences")


def check_unique(df: DataFrame, key: list[str]) -> None:
    """Fail when any key value repeats."""
    dup = df.groupBy(*key).count().filter("count > 1").limit(1).count()
    if dup:
        raise CheckFailed(f"duplicate values of {', '.join(key)}")


def row_count(df: DataFrame) -> int:
    return df.count()


class ReconcileError(CheckFailed):
    """The stored row count differs from the count the job produced."""


def reconcile_load(stored: DataFrame, expected: int, table: str = "table") -> int:
    """Fail unless ``stored`` holds exactly ``expected`` rows; return the count."""
    actual = stored.count()
    if actual != expected:
        raise ReconcileError(f"{table}: stored {actual} rows, expected {expected}")
    return actual


def conform_schema(df: DataFrame, declared: StructType, key: list[str] | None = None) -> DataFrame:
    """``df`` in the declared columns and types, with the ``broken_columns`` of each row.

    A column is broken where its text is longer than declared (in characters,
    as stored), its value does not fit the declared type, or it is null
    though a value is required.  With ``key``, every row of a repeated key
    breaks the key's columns.  Declared columns that ``df`` lacks are null.
    Nothing is dropped: the caller keeps rows without broken columns and
    stores or refuses the rest.
    """
    values, broken = {}, []
    for field in declared:
        given = F.col(field.name) if field.name in df.columns else F.lit(None)
        text = isinstance(field.dataType, (StringType, VarcharType))
        value = given.cast("string") if text else given.try_cast(field.dataType)
        wrong = value.isNull() if not field.nullable else given.isNotNull() & value.isNull()
        if isinstance(field.dataType, VarcharType):
            wrong = wrong | F.coalesce(F.length(value) > field.dataType.length, F.lit(False))
        values[field.name] = value.alias(field.name)
        broken.append(F.when(wrong, F.lit(field.name)))
    if key:
        repeated = F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1
        broken += [F.when(repeated, F.lit(k)) for k in key]
    named = F.array_distinct(F.filter(F.array(*broken), lambda c: c.isNotNull()))
    return df.select(*values.values(), named.alias("broken_columns"))
