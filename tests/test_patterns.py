"""Careers, squads, profiles, rank correlations, clusters and chart cells against DuckDB and plain Python."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlens.operators import cluster_choice, quality, rank_correlation, ranking
from rosterlens.plans import careers, jobs, market_sql, skills, squads
from rosterlens.sources.readers import read_players
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "query",
    [
        careers.ageing_curve, careers.top_cohort_changes_by_month, squads.best_buys_by_position, jobs.roster_profile,
        skills.attribute_rank_correlations,
    ],
)
def test_matches_reference_sql(spark, data_dir, folder, query):
    root = f"{data_dir}/{folder}"
    assert_same_rows(query(spark, root).collect(), duck_rows(root, getattr(market_sql, query.__name__.upper())))


def test_ageing_curve_is_not_flattered_by_those_who_drop_out(spark):
    # Made-up careers: everyone loses two points a year, and the weaker half stops at 31.
    rows = [(p, None if age == 30 else f"20{age}-01-01", age, 90 - p - 2 * (age - 30), f"€{100 - age}K")
            for p in range(20) for age in range(30, 34) if p < 10 or age < 32]
    history = spark.createDataFrame(rows, "player_id long, day string, age int, overall int, value string")
    history = history.withColumn("valid_from", F.to_timestamp("day"))
    got = {row.age: row for row in careers.changes_with_age(history).collect()}
    assert [(age, got[age].players, got[age].overall_total) for age in sorted(got)] == [(30, 20, -2), (31, 10, -4), (32, 10, -6)]
    assert got[32].value_total == pytest.approx(-3000)


@pytest.mark.parametrize("share", [0, 0.1, 0.25, 1 / 3, 1])
def test_top_share_equals_a_window_on_distinct_values(spark, share):
    random.seed(6)
    rows = [(random.choice("aab"), random.choice([None, random.random(), random.random() * 1e6, 5.0])) for _ in range(3000)]
    df = spark.createDataFrame([*rows, (None, 1.0), ("c", None), ("c", None)], "g string, x double")
    got = ranking.top_share(df, "g", "x", share).collect()
    groups, expected = defaultdict(list), []
    for row in df.collect():
        groups[row.g].append(-np.inf if row.x is None else row.x)
    for g, values in groups.items():
        values = np.sort(values)
        ahead = len(values) - np.searchsorted(values, values, side="right")
        expected += [(g, None if x == -np.inf else x) for x in values[ahead < share * len(values)]]
    assert sorted(map(tuple, got), key=str) == sorted(((g, x if x is None else float(x)) for g, x in expected), key=str)


def test_wide_columns_and_any_dealing_give_the_same_ranks(spark):
    rows = [(i % 7, float(i * i % 101), 3, float(i)) for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b double, same int, c double").repartition(7)
    got, joined = (
        {row[:2]: row[2] for row in map(tuple, rank_correlation.rank_correlations(df, ["c", "b", "a", "same"], most).collect())}
        for most in (10**4, 50)
    )
    ranks = {}
    for name, column in zip("abc", (0, 1, 3), strict=True):
        values = np.array([row[column] for row in rows], float)
        ranks[name] = [(values < x).sum() + ((values == x).sum() + 1) / 2 for x in values]
    for found in (got, joined):
        assert list(found) == [("a", "b"), ("a", "c"), ("a", "same"), ("b", "c"), ("b", "same"), ("c", "same")]
        assert all(found[pair] is None for pair in found if "same" in pair)
        for one, other in itertools.combinations("abc", 2):
            assert found[one, other] == pytest.approx(np.corrcoef(ranks[one], ranks[other])[0, 1], abs=1e-12)
    assert {row.rho for row in rank_correlation.rank_correlations(df.limit(0), ["a", "b"]).collect()} == {None}


def test_the_best_number_of_clusters_is_that_of_the_blobs(spark):
    numbers = np.random.default_rng(7)
    centers = [(0.1, 0.1), (0.5, 0.9), (0.9, 0.2), (0.1, 0.8)]
    points = [tuple((np.array(centers[i % 4]) + numbers.normal(0, 0.02, 2)).tolist()) for i in range(80)]
    points += points[:10]
    found = cluster_choice.cluster_counts(spark.createDataFrame(points, "x double, y double"), ["x", "y"], most=6).collect()
    assert {row.k for row in found if row.chosen} == {4}
    xy = np.array(points)
    apart = ((xy[:, None] - xy) ** 2).sum(axis=2)
    for k in range(2, 7):
        fit = sorted((row for row in found if row.k == k), key=lambda row: row.prediction)
        label = np.array([[(p[0] - c.x) ** 2 + (p[1] - c.y) ** 2 for c in fit] for p in points]).argmin(axis=1)
        assert [row.members for row in fit] == np.bincount(label, minlength=k).tolist()
        scores = []
        for i, own in enumerate(label):
            mean = [apart[i][label == other].sum() / max(1, (label == other).sum() - (other == own)) for other in range(k)]
            a, b = mean[own], min(mean[:own] + mean[own + 1 :])
            scores.append((b - a) / max(a, b) if (label == own).sum() > 1 else 0)
        assert fit[0].silhouette == pytest.approx(np.mean(scores))
    same = spark.createDataFrame(points[:1] * 5, "x double, y double")
    assert cluster_choice.cluster_counts(same, ["x", "y"]).count() == 0


def test_density_cells_hold_every_prepared_row(spark, data_dir):
    root = f"{data_dir}/odd"
    cells = jobs.scatter_density_cells(spark, root)
    assert cells.agg(F.sum("n")).first()[0] == jobs.prepare_roster(spark, root).count()


def test_strongest_eleven_equals_all_choices():
    numbers = np.random.default_rng(9)
    for _ in range(60):
        ratings = numbers.integers(-3, 9, (5, 3)).clip(-1)
        teams = [team for team in itertools.permutations(range(5), 3) if all(ratings[p, i] >= 0 for i, p in enumerate(team))]
        found = squads.strongest_eleven(ratings)
        if not teams:
            assert found is None
            continue
        strength, team = found
        assert strength == max(sum(ratings[p, i] for i, p in enumerate(team)) for team in teams)
        assert tuple(team) in teams and strength == sum(ratings[p, i] for i, p in enumerate(team))


def test_elevens_are_as_strong_as_with_the_whole_squad(spark, data_dir):
    players = read_players(spark, f"{data_dir}/sf0.01")
    merged = players.withColumn("club", F.when(F.col("club") < "M", "one club").otherwise(F.col("club")))
    got = {row.club: row for row in squads.best_elevens(merged).collect()}
    columns = [F.when(F.col("position") == "GK", F.col("overall")), *[skills.position_rating(p.lower()) for p in squads.ELEVEN[1:]]]
    squad = defaultdict(lambda: defaultdict(lambda: [-1] * 11))
    for row in merged.filter("club is not null").select("club", "player_id", F.array(*columns).alias("r")).collect():
        best = squad[row.club][row.player_id]
        best[:] = [max(old, -1 if new is None else new) for old, new in zip(best, row.r, strict=True)]
    clubs = ["one club", *sorted(got)[:10]]
    for club in clubs:
        found = squads.strongest_eleven(np.array(list(squad[club].values())))
        assert found[0] == got[club].strength
        team = got[club].player_ids
        assert len(set(team)) == 11 and sum(squad[club][p][i] for i, p in enumerate(team)) == found[0]
    assert not {club for club in squad if club not in got and squads.strongest_eleven(np.array(list(squad[club].values())))}


def test_profile_of_columns_without_values(spark):
    df = spark.createDataFrame([(None, "", 2), (None, None, 10)], "a string, b string, n int")
    got = {row.column_name: tuple(row)[1:] for row in quality.column_profile(df).collect()}
    assert got == {"a": (2, 0, None, None, None, 0), "b": (1, 1, "", "", "", 1), "n": (0, 2, "2", "10", "2", 1)}
    assert {tuple(row)[1:] for row in quality.column_profile(df.limit(0)).collect()} == {(0, 0, None, None, None, 0)}


def test_profile_compares_numbers_as_numbers_and_digits_in_text_as_text(spark):
    rows = [("9", -3, 10), ("10", -20, 9), ("10", -3, 9), (" 9", None, 10), ("9", -20, None)]
    df = spark.createDataFrame([*rows, *rows], "t string, n int, m long")
    got = {row.column_name: tuple(row)[1:] for row in quality.column_profile(df).collect()}
    assert got == {"t": (0, 3, " 9", "9", "10", 4), "n": (2, 2, "-20", "-3", "-20", 4), "m": (2, 2, "9", "10", "9", 4)}
