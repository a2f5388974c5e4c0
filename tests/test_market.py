"""Histories, transfers, prices and skills against DuckDB and plain Python."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterlens.operators import stats
from rosterlens.plans import market, market_sql, skills
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "query",
    [
        market.player_history, market.transfer_balance_by_club, market.value_trend_by_month,
        skills.similar_to_top_players, skills.better_positions,
    ],
)
def test_matches_reference_sql(spark, data_dir, folder, query):
    root = f"{data_dir}/{folder}"
    assert_same_rows(query(spark, root).collect(), duck_rows(root, getattr(market_sql, query.__name__.upper())))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_attribute_correlations_match_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {row[:2]: row for row in map(tuple, skills.attribute_value_correlations(spark, root).collect())}
    want = {row[:2]: row for row in duck_rows(root, market_sql.ATTRIBUTE_VALUE_CORRELATIONS)}
    assert got.keys() == want.keys()
    ranked = {}
    for key, (position, _, n, r, rank) in got.items():
        assert n == want[key][2] and (r is None) == (want[key][3] is None) == (rank is None)
        if r is not None:
            assert abs(r - want[key][3]) < 1e-9
            ranked.setdefault(position, []).append((r, rank))
    for pairs in ranked.values():
        assert all(rank == 1 + sum(other > r for other, _ in pairs) for r, rank in pairs)


def test_correlation_with_a_constant_is_null_however_rows_are_dealt(spark):
    rows = [(i, 0.1, float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "i int, same double, x double").repartition(13)
    row = df.agg(stats.pearson("same", "x").alias("a"), stats.pearson("x", "same").alias("b")).first()
    assert row.a is None and row.b is None


def test_expected_values_are_the_least_squares_fit(spark, data_dir):
    rows = market.expected_value_by_player(spark, f"{data_dir}/sf0.01").collect()
    players = market._priced(spark, f"{data_dir}/sf0.01").select(*market.PRICE_FEATURES, "value").collect()
    x = np.array([[1.0, *row[:3]] for row in players])
    y = np.log([row.value for row in players])
    fitted = np.exp(x @ np.linalg.lstsq(x, y, rcond=None)[0])
    assert np.allclose(sorted(row.expected_value for row in rows), sorted(fitted), rtol=1e-9)
    assert abs(sum(math.log(row.price_ratio) for row in rows)) < 1e-6


@pytest.mark.parametrize("potential", [lambda i: 80, lambda i: 2 * (50 + i % 9) + 1])
def test_dependent_features_still_fit(spark, potential):
    rows = [(50 + i % 9, 20, potential(i), math.exp(1 + (i % 9) / 4)) for i in range(90)]
    df = spark.createDataFrame(rows, "overall int, age int, potential int, value double")
    estimate = market.fitted_logarithm(df, "value", market.PRICE_FEATURES)
    assert df.select(F.max(F.abs(estimate - F.ln("value")))).first()[0] < 1e-9
    assert df.limit(0).select(market.fitted_logarithm(df.limit(0), "value", market.PRICE_FEATURES)).count() == 0


def test_cheapest_elevens_equal_all_combinations(spark):
    random.seed(4)
    rows = [(p, position, random.randint(60, 64), float(random.randint(1, 40)))
            for p, position in enumerate(market.ELEVEN + market.ELEVEN[:7])]
    df = spark.createDataFrame([*rows, *rows[:5], (99, "CB", 90, 1.0)], "player_id long, position string, overall int, value double")
    choices = [[row for row in rows if row[1] == position] for position in market.ELEVEN]
    totals = {(sum(r[2] for r in team), sum(r[3] for r in team)) for team in itertools.product(*choices)}
    worth = {(s, c) for s, c in totals if not any((t > s and d <= c) or (t == s and d < c) for t, d in totals)}
    got = market.cheapest_elevens(df)
    assert {(strength, cost) for strength, cost, _ in got} == worth and len(got) == len(worth)
    for strength, cost, ids in got:
        team = [rows[i] for i in ids]
        assert [r[1] for r in team] == market.ELEVEN and (sum(r[2] for r in team), sum(r[3] for r in team)) == (strength, cost)
    assert market.cheapest_elevens(df.filter("position != 'GK'")) == []


def test_similar_players_are_found_across_blocks(spark, monkeypatch):
    random.seed(8)
    # Few different skills, so that distances tie; some players have several rows, some rows repeat.
    rows = [("ST", i % 70, 60 + i % 3, *random.choices(range(50, 53), k=len(skills.SKILL_COLUMNS))) for i in range(90)]
    names = ["position", "player_id", "overall", *skills.SKILL_COLUMNS]
    df = spark.createDataFrame([*rows, *rows[:9]], f"position string, player_id long, {', '.join(f'{c} int' for c in names[2:])}")
    apart = {}
    for one, other in itertools.product([row for row in rows if row[2] == 62], rows):
        if one[1] != other[1]:
            distance = sum((x - y) ** 2 for x, y in zip(one[3:], other[3:], strict=True))
            apart.setdefault(one[1], {}).setdefault(other[1], []).append(distance)
    want = set()
    for player, found in apart.items():
        least = {other: min(distances) for other, distances in found.items()}
        ranks = {other: 1 + sum(x < d for x in least.values()) for other, d in least.items()}
        want |= {("ST", player, other, least[other], rank) for other, rank in ranks.items() if rank <= 4}
    cohort = df.filter("overall = 62")
    monkeypatch.setattr(skills.roster, "top_ranked", lambda _: cohort)
    monkeypatch.setattr(skills, "BLOCK_ROWS", 12)
    monkeypatch.setattr(skills, "CELL_PAIRS", 30)
    found = skills.most_similar(df, 4)
    assert {tuple(row) for row in found.collect()} == want
    assert found.count() == len(want)


def test_a_task_keeps_only_the_closest_players():
    ids = np.arange(5000)
    table = pa.table({"position": ["ST"] * len(ids), "player_id": ids, "skills": [[int(i), 7] for i in ids]})
    pairs = skills.closest(table.slice(0, 40), table, 10)
    assert 40 * 10 <= pairs.num_rows <= 40 * 12
