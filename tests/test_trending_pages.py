"""Pages whose views rose most, against plain counting on random made-up views with gaps,
ties, copies and late rows."""

import datetime as dt
import random
from collections import Counter

import pytest

from lineloom.jobs.page_views import VIEW_SCHEMA, trending_pages


@pytest.mark.parametrize("seed", [1, 2])
def test_random_views(spark, tmp_path, seed):
    pick, start = random.Random(seed), dt.datetime(2026, 2, 26)
    rows = [
        (
            pick.choice(["en", "en", "en", "de", None, "EN"]),
            pick.choice([f"P{i}" for i in range(15)] + ["é", "Z", "z"]),
            pick.choice([1, 2, 3, 3, None]),
            pick.choice([0, None]),
            start + dt.timedelta(days=pick.choice([0, 1, 2, 4, 5]), hours=pick.randint(0, 2)),
        )
        for _ in range(900)
    ]
    rows += [(None, "early", 1, 0, start - dt.timedelta(days=1))] * (seed == 2)
    spark.createDataFrame(rows, VIEW_SCHEMA).repartition(5).write.parquet(f"{tmp_path}/page_views.parquet")
    views, first = Counter(), min(r[4] for r in rows).date()
    for domain, title, count, _, hour in set(rows):
        views[domain, hour.date(), title] += count or 0
    rises = {}
    for (domain, day, title), n in views.items():
        rise = n - views.get((domain, day - dt.timedelta(days=1), title), 0)
        if domain and rise > 0 and day > first:
            rises.setdefault((domain, day), []).append((-rise, -n, title.encode()))
    expected = {
        (*key, rank, title.decode(), -n, -rise) for key, found in rises.items() for rank, (rise, n, title) in enumerate(sorted(found)[:10], 1)
    }
    found = trending_pages(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
