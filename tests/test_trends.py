"""Growth rates, phases, date ranges and overlapping outbreaks against plain reckoning."""

from __future__ import annotations

import datetime
import math
import random
from itertools import combinations

import numpy as np
import pytest

from tallyspark.operators import outbreaks, sketches, trends
from tallyspark.plans import reports

DAY = datetime.date(2020, 3, 1)


def on(day: int) -> datetime.date:
    return DAY + datetime.timedelta(day)


def test_growth_rates_are_the_likeliest(spark):
    rnd = random.Random(4)
    groups = {g: {d: rnd.choice([0, 0, 1, 5, 40, 10 ** 6]) for d in rnd.sample(range(1, 32), 2 + g % 20)}
              for g in range(60)}
    groups |= {90: {3: 7}, 91: {1: 0, 2: 0}, 92: {1: 9, 2: 0, 5: 0}, 93: {1: 0, 5: 4}, 94: {4: 4, 9: 8},
               95: {1: 0, 2: 5, 3: 0}, 96: {1: 1, 31: 10 ** 7}}
    rows = [(g, d, c) for g, own in groups.items() for d, c in own.items()]
    got = {r["g"]: r for r in trends.growth_rates(
        spark.createDataFrame(rows, "g int, day int, cases bigint"), ["g"]).collect()}
    for g, own in groups.items():
        t, y = np.array(sorted(own), float), np.array([own[d] for d in sorted(own)], float)
        assert (got[g]["days"], got[g]["cases"]) == (len(t), y.sum())
        if not y.sum() or y.sum() in (y[0], y[-1]):
            assert got[g]["growth"] is None and got[g]["std_error"] is None
            continue
        b = 0.0
        for _ in range(500):  # Newton steps, kept short
            e = np.exp(b * (t - t[-1 if b > 0 else 0]))
            mean = (e * t).sum() / e.sum()
            spread = (e * (t - mean) ** 2).sum() / e.sum()
            b += float(np.clip(((y * t).sum() / y.sum() - mean) / spread, -0.5, 0.5))
        assert got[g]["growth"] == pytest.approx(b, abs=2e-6)
        assert got[g]["std_error"] == pytest.approx(1 / math.sqrt(y.sum() * spread), abs=2e-6, rel=1e-4)
    assert got[94]["growth"] == round(math.log(2) / 5, 6)


def brute_cuts(values, shortest, cost):
    def error(a, b):
        x, y = np.arange(b - a, dtype=float), np.array(values[a:b], float)
        line = np.polyfit(x, y, 1) if b - a > 1 else [0, y[0]]
        return ((y - np.polyval(line, x)) ** 2).sum()
    n = len(values)
    options = []
    for k in range(n // shortest):
        for cuts in combinations(range(1, n), k):
            ends = [*cuts, n]
            if all(b - a >= shortest for a, b in zip([0, *cuts], ends)):
                total = sum(error(a, b) for a, b in zip([0, *cuts], ends)) + cost * math.log(n) * len(ends)
                options.append((round(total, 6), len(ends), ends))
    return min(options)[2]


def test_cuts_equal_trying_all():
    rnd = random.Random(2)
    for _ in range(60):
        slopes = [rnd.choice([-3, 0, 2]) for _ in range(3)]
        values = np.cumsum(np.repeat(slopes, 5)) + [rnd.random() for _ in range(15)]
        assert trends.best_cuts(values.tolist(), 3, 0.8) == brute_cuts(values.tolist(), 3, 0.8)
    assert trends.best_cuts([7.0] * 200) == [200] and trends.best_cuts([1.0, 9.0] * 13) == [26]


def test_planted_turning_points_are_found(spark):
    # Cases rise for 40 days, stand still for 30 and fall for 30; the other country has one day.
    heights = [*range(40), *[40] * 30, *range(40, 10, -1)]
    rows = [("GT", on(i), h * h) for i, h in enumerate(heights)] + [("NA", DAY, 5)]
    got = trends.split_phases(spark.createDataFrame(
        rows, "country_code string, report_date date, cases bigint")).orderBy("country_code", "phase").collect()
    assert [r["days"] for r in got] == [40, 30, 30, 1] or [r["days"] for r in got] == [41, 30, 29, 1]
    assert got[0]["slope"] == pytest.approx(2, abs=0.05) and got[2]["slope"] == -2 and got[3]["slope"] is None
    assert got[1]["first_date"] - got[0]["last_date"] == datetime.timedelta(1)


def test_quartiles_of_date_ranges(spark):
    rnd = np.random.default_rng(3)
    rows = [(s, on(int(d)), int(v)) for s, n in (("a", 60_000), ("b", 7)) for d, v in zip(
        rnd.integers(0, 90, n), rnd.zipf(1.4, n) % 5000)]
    summaries = sketches.summarise_dates(
        spark.createDataFrame(rows, "subject string, report_date date, value bigint"))
    ranges = [(s, on(a), on(b)) for s in "ab" for a, b in ((0, 89), (3, 3), (10, 40), (200, 300))]
    got = sketches.range_quartiles(summaries, spark.createDataFrame(
        ranges, "subject string, first_date date, last_date date")).collect()
    assert {r["subject"] for r in got} == {"a", "b"} and not any(r["first_date"] == on(200) for r in got)
    for r in got:
        own = np.sort([v for s, d, v in rows if s == r["subject"] and r["first_date"] <= d <= r["last_date"]])
        assert r["n"] == len(own)
        for name, p in sketches.QUARTILES.items():
            low, high = np.searchsorted(own, r[name], "left") + 1, np.searchsorted(own, r[name], "right")
            assert low <= high and low - 0.01 * len(own) - 1 <= p * len(own) <= high + 0.01 * len(own) + 1


def test_overlaps_equal_comparing_all_pairs(spark):
    rnd = random.Random(8)
    rows = []
    for place in range(120):
        at, number = rnd.randrange(0, 80), 1
        while at < 200:
            length = rnd.choice([0, 3, 25])
            rows.append((place, number, place % 3, on(at), on(at + length)))
            at, number = at + length + rnd.choice([15, 16, 60]), number + 1
    rows.append((500, 1, 0, datetime.date(2099, 1, 1), datetime.date(2099, 1, 2)))
    rows.append((501, 1, 9, on(5), on(5)))
    frame = spark.createDataFrame(
        rows, "municipality_id bigint, outbreak bigint, department_id bigint, first_date date, last_date date")
    got = {tuple(r)[:2]: tuple(r)[5:] for r in outbreaks.count_overlaps(frame).collect()}
    for place, number, department, first, last in rows:
        others = [r for r in rows if r[2] == department and r[0] != place and r[3] <= last and r[4] >= first]
        assert got[place, number] == (
            len(others), len({r[0] for r in others}), sum(r[3] < first for r in others),
            sum(r[3] == first for r in others))
    assert len(got) == len(rows)


def test_months_and_places_add_up(spark, small_dir):
    rows = reports.case_report_levels(spark, small_dir).collect()
    total = {(r["level"], r["department_id"], r["municipality_id"]): r for r in rows if r["month"] is None}
    for measure in ("records", "cases", "deaths"):
        for key, whole in total.items():
            assert whole[measure] == sum(r[measure] for r in rows if r["month"] is not None and (
                r["level"], r["department_id"], r["municipality_id"]) == key)
        assert total["local", None, None][measure] == sum(
            r[measure] for (level, *_), r in total.items() if level == "department")


# level, department, municipality, month, name, records, cases, deaths, municipalities, peak date and cases
ODD_LEVELS = [
    ("department", 1, None, None, "NORTE", 1, 2, 0, None, None, 2),
    ("department", 1, None, None, "NORTE", 8, 19, 2, 3, on(2), 7),
    ("department", 1, None, on(0), "NORTE", 7, 17, 2, 3, on(2), 7),
    ("department", 2, None, None, "SUR", 2, 4, 1, 1, on(40), None),
    ("department", 2, None, on(31), "SUR", 2, 4, 1, 1, on(40), None),
    ("local", None, None, None, None, 1, 2, 0, None, None, 2),
    ("local", None, None, None, None, 10, 23, 3, 4, on(40), None),
    ("local", None, None, on(0), None, 7, 17, 2, 3, on(2), 7),
    ("local", None, None, on(31), None, 2, 4, 1, 1, on(40), None),
    ("municipality", 1, 10, None, "ALFA", 6, 10, 2, 2, on(0), 6),
    ("municipality", 1, 10, on(0), "ALFA", 6, 10, 2, 2, on(0), 6),
    ("municipality", 1, 11, None, "BETA", 1, 2, 0, None, None, 2),
    ("municipality", 1, 11, None, "BETA", 2, 9, 0, 1, on(2), 7),
    ("municipality", 1, 11, on(0), "BETA", 1, 7, 0, 1, on(2), 7),
    ("municipality", 2, 12, None, "GAMA", 2, 4, 1, 1, on(40), None),
    ("municipality", 2, 12, on(31), "GAMA", 2, 4, 1, 1, on(40), None),
    ("national", None, None, None, None, 1, 4, 1, 0, on(5), 4),
    ("national", None, None, on(0), None, 1, 4, 1, 0, on(5), 4),
]


def test_report_levels_of_odd_rows(spark, tmp_path):
    # Made-up tables: ALFA is stored twice, some facts lack a date, a count or a known municipality.
    tables = {
        "department": ([(1, "NORTE"), (2, "SUR")], "id bigint, name string"),
        "municipality": ([(10, "ALFA", 5, 1), (10, "ALFA", 5, 1), (11, "BETA", 5, 1), (12, "GAMA", 5, 2)],
                         "id bigint, name string, population bigint, department_id bigint"),
        "daily_record": ([(1, on(0), 3, 0, 10), (2, on(1), 3, 1, 10), (3, on(1), -1, 0, 10),
                          (4, on(2), 7, 0, 11), (5, None, 2, 0, 11), (6, on(40), None, 0, 12), (7, on(41), 4, 1, 12),
                          (8, on(5), 4, 1, None), (9, on(5), 9, 0, 99)],
                         "id bigint, report_date date, cases bigint, deaths bigint, municipality_id bigint")}
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = sorted((tuple(r) for r in reports.case_report_levels(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted(ODD_LEVELS, key=str)


def test_smoothed_rates_lie_between(spark, small_dir):
    for r in reports.smoothed_municipality_incidence(spark, small_dir).collect():
        low, high = sorted([r["per_100k"], r["department_per_100k"]])
        assert low - 1e-9 <= r["smoothed_per_100k"] <= high + 1e-9
