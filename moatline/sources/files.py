"""CSV sources and sinks: universe ticker files and exported reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moatline.functions.text import normalize_ticker

UNIVERSE_SCHEMA = "Ticker string"


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    """Read universe CSV files (one ``Ticker`` column with a header) and normalise.

    Returns ``file_name, ticker_raw, ticker``.  Only an empty cell is null; no
    other token (such as ``NA``) is treated as missing.
    """
    df = (spark.read.option("header", True).option("nullValue", None)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .schema(UNIVERSE_SCHEMA).csv(path))
    return df.select(F.input_file_name().alias("file_name"), F.col("Ticker").alias("ticker_raw"),
                     normalize_ticker("Ticker").alias("ticker"))


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV folder with a header; nulls are written as empty fields.

    Leading and trailing spaces of text are kept, and quoting escapes with a
    doubled quote as spreadsheet tools expect.  Returns the written rows read
    back with the same schema.
    """
    (df.write.mode("overwrite")
       .option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "").option("emptyValue", '""')
       .csv(path))
    return read_csv(df.sparkSession, path, df.schema)


# Unquoted empty fields are nulls and quoted ones ("") are empty text.  The
# reader maps unquoted empties to this marker, which never occurs in data, so
# only real nulls compare equal to the null marker.
_NULL_MARKER = "\u0000null\u0000"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV folder written by :func:`export_csv`, keeping nulls and empty text apart."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NULL_MARKER).option("emptyValue", "")
            .schema(schema).csv(path))
