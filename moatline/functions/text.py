"""Text cleaning expressions: whitespace, tickers, names and the ``a or b`` fallback."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true (29 characters).
# Ticker files and scraped cells are padded with tabs and no-break spaces, and
# Spark's trim() only removes the ASCII space, so stripping uses this set.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Strip Unicode whitespace at both ends; inner spaces and case are kept."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def clean_company_name(c) -> Column:
    """A company name stripped of Unicode whitespace at both ends; case and inner spaces kept."""
    return strip_ws(c)


def blank_to_null(c) -> Column:
    """Strip Unicode whitespace at both ends and turn empty text into null."""
    s = strip_ws(c)
    return F.when(s != "", s)


def normalize_ticker(c) -> Column:
    """Normalise a ticker symbol: strip, upper-case, '.' -> '-'; empty -> null.

    ``" brk.b "`` becomes ``BRK-B``.  Normalising twice gives the same value.
    """
    s = F.upper(strip_ws(c))
    return F.when(s != "", F.replace(s, F.lit("."), F.lit("-")))


def first_truthy(*cols, kind: str = "number") -> Column:
    """Python's ``a or b or c``: the first operand that is not null, 0 or "".

    ``kind`` is ``"number"`` (0 is falsy) or ``"text"`` ("" is falsy; "0" and
    " " are not).  When every operand falls through, the last operand is
    returned unchanged, so ``0 or None`` is null and ``None or 0`` is 0.
    """
    cols = [_col(c) for c in cols]
    zero = F.lit("") if kind == "text" else F.lit(0)
    return F.coalesce(*[F.nullif(c, zero) for c in cols[:-1]], cols[-1])
