"""Discounted-cash-flow arithmetic as column expressions.

The model is the standard two-stage discounted cash flow with a Gordon growth
terminal value::

    q          = (1 + g) / (1 + r)
    enterprise = fcf * (q + q^2 + ... + q^n + q^n * (1 + g_term) / (r - g_term))
    value      = (enterprise - net_debt) / shares

Rates may be literals or columns, so one plan values every company (or every
grid point) at once.  The reverse problems (which growth, or which discount
rate, makes the value equal the price) are solved per row by bisection inside
the JVM with Spark's ``aggregate`` higher-order function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_G = 0.05
DEFAULT_R = 0.10
DEFAULT_G_TERM = 0.025
DEFAULT_N = 5
BISECTION_STEPS = 64


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def dcf_multiple(g, r, g_term=DEFAULT_G_TERM, n: int = DEFAULT_N) -> Column:
    """Enterprise value per unit of free cash flow: sum of q^k plus the terminal term."""
    g, r, g_term = _c(g), _c(r), _c(g_term)
    q = (F.lit(1.0) + g) / (F.lit(1.0) + r)
    powers = [F.pow(q, F.lit(float(k))) for k in range(1, n + 1)]
    total = powers[0]
    for p in powers[1:]:
        total = total + p
    return total + powers[-1] * (F.lit(1.0) + g_term) / (r - g_term)


def valid_inputs(fcf, net_debt, shares, r, g_term=DEFAULT_G_TERM, mismatch=None) -> Column:
    """True when the model applies: inputs present, fcf and shares positive, r > g_term."""
    fcf, net_debt, shares, r, g_term = _c(fcf), _c(net_debt), _c(shares), _c(r), _c(g_term)
    ok = (fcf.isNotNull() & net_debt.isNotNull() & shares.isNotNull()
          & (fcf > 0) & (shares > 0) & (r > g_term))
    if mismatch is not None:
        ok = ok & ~F.coalesce(_c(mismatch), F.lit(False))
    return F.coalesce(ok, F.lit(False))


def enterprise_value(fcf, net_debt, shares, g=DEFAULT_G, r=DEFAULT_R, g_term=DEFAULT_G_TERM,
                     n: int = DEFAULT_N, mismatch=None) -> Column:
    """Enterprise value, null when the model does not apply."""
    return F.when(valid_inputs(fcf, net_debt, shares, r, g_term, mismatch),
                  _c(fcf).cast("double") * dcf_multiple(g, r, g_term, n))


def value_per_share(fcf, net_debt, shares, g=DEFAULT_G, r=DEFAULT_R, g_term=DEFAULT_G_TERM,
                    n: int = DEFAULT_N, mismatch=None) -> Column:
    """Intrinsic equity value per share, null when the model does not apply."""
    ev = enterprise_value(fcf, net_debt, shares, g, r, g_term, n, mismatch)
    return (ev - _c(net_debt).cast("double")) / _c(shares).cast("double")


def _bisect(value_at, lo: float, hi: float, target: Column, increasing: bool,
            steps: int = BISECTION_STEPS) -> Column:
    """Root of ``value_at(x) = target`` on [lo, hi] for a monotone ``value_at``.

    Returns null when the target lies outside the values at the ends.  Runs a
    fixed number of halvings, so the bracket width ends below 1e-18.
    """
    v_lo, v_hi = value_at(F.lit(lo)), value_at(F.lit(hi))
    low_end, high_end = (v_lo, v_hi) if increasing else (v_hi, v_lo)
    in_range = target.isNotNull() & v_lo.isNotNull() & v_hi.isNotNull() \
        & (target >= low_end) & (target <= high_end)

    def step(acc, _):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        below = value_at(mid) < target if increasing else value_at(mid) > target
        return F.struct(F.when(below, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(below, acc["hi"]).otherwise(mid).alias("hi"))

    start = F.struct(F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"))
    root = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step,
                       lambda acc: (acc["lo"] + acc["hi"]) / 2.0)
    return F.when(in_range, root)


def implied_growth(fcf, net_debt, shares, price, r=DEFAULT_R, g_term=DEFAULT_G_TERM,
                   n: int = DEFAULT_N, lo: float = -0.5, hi: float = 1.0, mismatch=None) -> Column:
    """Growth rate in [lo, hi] at which the value per share equals the price."""
    price = _c(price).cast("double")

    def value_at(g):
        return value_per_share(fcf, net_debt, shares, g, r, g_term, n, mismatch)

    return F.when(price > 0, _bisect(value_at, lo, hi, price, increasing=True))


def implied_discount_rate(fcf, net_debt, shares, price, g=DEFAULT_G, g_term=DEFAULT_G_TERM,
                          n: int = DEFAULT_N, lo: float = 0.03, hi: float = 0.50,
                          mismatch=None) -> Column:
    """Discount rate in [lo, hi] at which the value per share equals the price."""
    price = _c(price).cast("double")

    def value_at(r):
        return value_per_share(fcf, net_debt, shares, g, r, g_term, n, mismatch)

    return F.when(price > 0, _bisect(value_at, lo, hi, price, increasing=False))
