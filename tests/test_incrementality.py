"""Incrementality against a pandas computation from the rollup."""

import math
import os

from promolens.operators import measure as m
from promolens.plans.measure import measure
from promolens.sources.tables import Warehouse
from promolens import spec


def test_matches_pandas(spark, data_dir):
    run = measure(spark, Warehouse(spark, os.path.join(data_dir, "sf0.01")), ["new_cust_welcome", "spring_react_email"])
    got = {(r["campaign"], r["promo_period"], r["kpi"]): r for r in m.incrementality(spark, run.rollup, run.settings).collect()}
    roll = run.rollup.toPandas()
    n_checked = 0
    for s in run.settings:
        for k in s.kpis:
            if k not in m.PROPORTION_KPIS:
                continue
            num = spec.KPI_DEFINITIONS[k][1][0]
            for period, g in roll[roll["campaign"] == s.campaign].groupby("promo_period"):
                t = g[g["test_group"] == "Test"]
                c = g[g["test_group"] == "Control"]
                pt = t[num].sum() / t["total_segment_size"].sum()
                pc = c[num].sum() / c["total_segment_size"].sum()
                r = got[(s.campaign, period, k)]
                se = math.sqrt(pt * (1 - pt) / t["total_segment_size"].sum() + pc * (1 - pc) / c["total_segment_size"].sum())
                assert math.isclose(r["difference"], pt - pc, abs_tol=1e-12)
                assert math.isclose(r["ci_high"] - r["ci_low"], 2 * 1.959963984540054 * se, abs_tol=1e-9)
                n_checked += 1
    assert n_checked == len(got) > 0
