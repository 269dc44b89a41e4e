"""Approximate sector quantiles meet the rank rule: within ceil(0.01 n) of rank ceil(q n)."""

import math
import random

from moatline.operators.gold import approx_sector_quantiles


def test_quantile_ranks(spark):
    rng = random.Random(3)
    profiles, ratios = [], []
    sizes = {"A": 1, "B": 2, "C": 7, "D": 10, "E": 101, "F": 999}
    for sector, n in sizes.items():
        for i in range(n):
            t = f"{sector}{i}"
            profiles.append((t, sector))
            ratios.append((t, round(rng.uniform(0.5, 80.0), 6)))
    # Made-up companies; one non-positive P/E that must be ignored.
    profiles.append(("NEG", "A"))
    ratios.append(("NEG", -3.0))
    prof = spark.createDataFrame(profiles, "ticker string, sector string")
    rat = spark.createDataFrame(ratios, "ticker string, pe_ratio double")
    out = {r["sector"]: r for r in approx_sector_quantiles(rat, prof).collect()}
    values = {}
    for (t, sector), (_, pe) in zip(profiles, ratios):
        if pe > 0:
            values.setdefault(sector, []).append(pe)
    for sector, vals in values.items():
        vals.sort()
        n = len(vals)
        assert out[sector]["companies"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            rank = vals.index(out[sector][col]) + 1
            assert abs(rank - math.ceil(q * n)) <= math.ceil(0.01 * n), (sector, col, rank, n)
