"""Reports checked against their defining identities and brute force."""

import datetime

import pytest

from quantrail.plans import daily as daily_jobs
from quantrail.plans import reports


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_summary_balances(spark, which, request):
    root = request.getfixturevalue(which)
    rows = reports.bar_quality_summary(spark, root).collect()
    for source in ("daily", "intraday"):
        m = {r["measure"]: r["count"] for r in rows if r["source"] == source}
        rejected = sum(v for k, v in m.items() if k.startswith("rejected:"))
        assert m["rows"] - m["repeats"] == m["kept"] + m["superseded"] + rejected


def test_series_length_counts_missing_weekdays(spark, odd):
    got = {r["symbol"]: r for r in daily_jobs.series_length(spark, odd).collect()}
    series = daily_jobs.daily_series(spark, odd).select("symbol", "bar_date").collect()
    days = {}
    for r in series:
        days.setdefault(r["symbol"], set()).add(r["bar_date"])
    for sym, ds in days.items():
        lo, hi = min(ds), max(ds)
        missing, d = 0, lo + datetime.timedelta(days=1)
        while d < hi:
            if d.weekday() < 5 and d not in ds:
                missing += 1
            d += datetime.timedelta(days=1)
        assert got[sym]["missing_weekdays"] == missing
        assert got[sym]["n"] == len(ds) and got[sym]["index_ok"]
