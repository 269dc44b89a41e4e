"""Redaction of the API key from request URLs and error messages."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from moatline.functions.text import WHITESPACE

# 'apikey=' and the run of characters up to '&', whitespace, a quote or ')'.
# Whitespace stands as ranges, since each part of the class is tried on every character.
_RANGES = [[ch for _, ch in run] for _, run in groupby(enumerate(map(ord, WHITESPACE)), lambda at: at[1] - at[0])]
_KEY_VALUE = "[^&\"')" + "".join("\\u%04x-\\u%04x" % (run[0], run[-1]) for run in _RANGES) + "]*"
APIKEY_PATTERN = "apikey=" + _KEY_VALUE
MASK = "apikey=***"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def redact(c, *key_sources) -> Column:
    """Replace every ``apikey=<value>`` with ``apikey=***``.

    Key values found in ``key_sources`` (for example the request URL of the
    same row) are also masked wherever else they occur in the text, so a key
    quoted without its ``apikey=`` prefix does not leak either.
    """
    out = F.regexp_replace(_col(c), APIKEY_PATTERN, MASK)
    for source in key_sources:
        key = F.regexp_extract(_col(source), "apikey=(" + _KEY_VALUE + ")", 1)
        out = F.when(key == "", out).otherwise(F.replace(out, key, F.lit("***")))
    return F.when(_col(c).isNotNull(), out)


def strip_credentials(url) -> Column:
    """Remove the ``apikey`` query parameter from a URL entirely."""
    u = F.regexp_replace(_col(url), "[?&]" + APIKEY_PATTERN + "$", "")
    return F.regexp_replace(u, "([?&])" + APIKEY_PATTERN + "&", "$1")
