"""Season pace against least squares over all laps at once."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitwall.operators import pace
from pitwall.plans import strategy as strategy_plans
from pitwall.sources.tables import read_table


def plain_pace(driven: list[tuple[str, str, int, float]]) -> dict[str, tuple]:
    """Group, races, laps and pace of each driver; rows are race, driver, laps and their summed seconds."""
    races, drivers = (sorted({row[i] for row in driven}) for i in (0, 1))
    group = {d: d for d in drivers}
    for _ in drivers:
        for race in races:
            members = [row[1] for row in driven if row[0] == race]
            smallest = min(group[d] for d in members)
            group |= {d: smallest for d in members}
    design, times = np.zeros((len(driven), len(races) + len(drivers))), np.zeros(len(driven))
    for k, (race, driver, n, seconds) in enumerate(driven):
        # the mean of n laps counts as n laps do
        design[k, races.index(race)] = design[k, len(races) + drivers.index(driver)] = n ** 0.5
        times[k] = seconds / n ** 0.5
    effects = dict(zip(drivers, np.linalg.lstsq(design, times, rcond=None)[0][len(races):]))
    means = {g: np.mean([effects[d] for d in drivers if group[d] == g]) for g in group.values()}
    return {d: (group[d], sum(row[1] == d for row in driven), sum(row[2] for row in driven if row[1] == d), effects[d] - means[group[d]]) for d in drivers}


def assert_same_pace(found, expected):
    found = {r.vehicle_id: tuple(r)[1:] for r in found.collect()}
    assert {d: row[:3] for d, row in found.items()} == {d: row[:3] for d, row in expected.items()}
    assert [found[d][3] for d in sorted(found)] == pytest.approx([expected[d][3] for d in sorted(found)], abs=1e-5)


def test_pace_of_the_season(spark, sf_small):
    driven = pace.driven_races(read_table(spark, sf_small, "lap_sections"), read_table(spark, sf_small, "lap_marks"))
    rows = [tuple(r) for r in driven.collect()]
    assert len(rows) > 10
    assert_same_pace(strategy_plans.season_pace_rating(spark, sf_small), plain_pace(rows))


def test_drivers_who_never_met(spark):
    rng = random.Random(5)
    # made-up season: a chain of races that share one driver each, a race of two others, and a lone driver
    fields = {f"R{i}": [f"d{i}", f"d{i + 1}", f"e{i}"] for i in range(5)} | {"X": ["x1", "x2"], "Y": ["y"]}
    rows = []
    for race, drivers in fields.items():
        for driver in drivers:
            n = rng.randrange(1, 40)
            rows.append((race, driver, n, n * (90 + rng.random() * 10)))
    schema = "race_id string, vehicle_id string, n long, seconds double"
    found = pace.season_pace(spark.createDataFrame(rows, schema).repartition(3))
    assert_same_pace(found, plain_pace(rows))
    assert pace.season_pace(spark.createDataFrame([], schema)).isEmpty()
