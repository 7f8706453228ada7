"""Holiday lift against a brute-force pandas computation."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from retail_panel.operators import holidays as hol
from retail_panel.plans import reports
from retail_panel.sources.tables import read_table


def test_holiday_effect_matches_brute_force(spark, medium_dir):
    got = reports.holiday_effect(spark, medium_dir).toPandas()
    daily = reports.store_daily_totals(spark, medium_dir).toPandas()
    stores = read_table(spark, medium_dir, "stores").toPandas()
    obs = hol.observed_holidays(read_table(spark, medium_dir, "holidays_events")).toPandas()
    daily = daily[daily.sales_sum.notna()].merge(stores[["store_nbr", "city", "state"]], on="store_nbr", how="left")
    daily["ly"] = np.log1p(daily.sales_sum.clip(lower=0))
    ly = {(r.store_nbr, r.date): r.ly for r in daily.itertuples()}
    nat = set(obs[obs.locale == "National"].date)
    reg = set(zip(obs[obs.locale == "Regional"].date, obs[obs.locale == "Regional"].locale_name))
    loc = set(zip(obs[obs.locale == "Local"].date, obs[obs.locale == "Local"].locale_name))
    hits = []
    for r in daily.itertuples():
        if r.date in nat:
            hits.append((r.store_nbr, r.date, "National"))
        if (r.date, r.state) in reg:
            hits.append((r.store_nbr, r.date, "Regional"))
        if (r.date, r.city) in loc:
            hits.append((r.store_nbr, r.date, "Local"))
    holiday_days = {(s, d) for s, d, _ in hits}
    effects = {}
    for s, d, scope in hits:
        comp = [ly[(s, d + dt.timedelta(days=o))] for o in (-21, -14, -7, 7, 14, 21)
                if (s, d + dt.timedelta(days=o)) in ly and (s, d + dt.timedelta(days=o)) not in holiday_days]
        if comp:
            effects.setdefault((s, scope), []).append(ly[(s, d)] - np.mean(comp))
    want = pd.DataFrame([(s, sc, len(v), float(np.mean(v))) for (s, sc), v in effects.items()],
                        columns=["store_nbr", "scope", "n_days", "mean_log_effect"])
    merged = want.merge(got, on=["store_nbr", "scope"], suffixes=("_want", "_got"))
    assert len(merged) == len(want) == len(got) and len(got) > 0
    assert (merged.n_days_want == merged.n_days_got).all()
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
               for a, b in zip(merged.mean_log_effect_want, merged.mean_log_effect_got))
