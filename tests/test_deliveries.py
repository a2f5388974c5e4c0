"""The roster table merged delivery by delivery, and histories of players with very many updates."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rosterlens.operators import timelines
from rosterlens.plans import deliveries, jobs, market, market_sql
from rosterlens.sources import keyed_table
from rosterlens.sources.readers import read_players, read_roster_updates
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_monthly_merges_equal_a_full_rebuild(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    log = deliveries.merge_update_deliveries(spark, root).collect()
    assert_same_rows(log, duck_rows(root, market_sql.MERGE_UPDATE_DELIVERIES))
    merged = deliveries.current_roster(spark, deliveries.merged_roster(spark, root))
    expected = jobs.current_roster(spark, root)
    assert merged.columns == expected.columns
    # Where rows of a player share the greatest row_index, any of them may be the base.
    rest = ["player_id", "last_update_id", "last_scraped_at"]
    updated = "last_update_id is not null"
    for columns, condition in ((rest, "true"), ([*rest, *jobs.UPDATED_COLUMNS], updated)):
        one, other = (df.filter(condition).select(*columns) for df in (merged, expected))
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_a_delivery_rewrites_only_its_buckets_and_counts_once(spark, data_dir, tmp_path):
    root, table = f"{data_dir}/odd", f"file://{tmp_path}/roster"
    updates = read_roster_updates(spark, root)
    deliveries.start_roster(read_players(spark, root), table, buckets=16)
    before = keyed_table.bucket_folders(spark, table)
    one = updates.limit(1).checkpoint()
    deliveries.merge_delivery(one, table, "first")
    after = keyed_table.bucket_folders(spark, table)
    assert sum(after[bucket] != before.get(bucket) for bucket in after) == 1
    rows = sorted(deliveries.current_roster(spark, table).collect(), key=str)
    deliveries.merge_delivery(one, table, "first")  # again
    assert keyed_table.bucket_folders(spark, table) == after
    deliveries.merge_delivery(one, table, "second")  # the same rows under another name bring nothing later
    assert sorted(deliveries.current_roster(spark, table).collect(), key=str) == rows
    log = {row.delivery: (row.updates, row.outdated) for row in deliveries.delivery_log(spark, table).collect()}
    assert log == {"first": (1, 0), "second": (1, 1)}
    assert keyed_table.deliveries(spark, table) == ["start", "first", "second"]


def test_a_delivery_writes_only_the_rows_of_its_players(spark, data_dir, tmp_path, monkeypatch):
    root, table = f"{data_dir}/sf0.001", f"file://{tmp_path}/roster"
    updates = read_roster_updates(spark, root).checkpoint()
    deliveries.start_roster(read_players(spark, root), table)
    monkeypatch.setattr(keyed_table, "MOST_FOLDERS", 2)  # so that the table is compacted on the way
    for name in "abcd":
        before = {path for paths in keyed_table.bucket_folders(spark, table).values() for path in paths}
        delivered = updates.filter(F.pmod("update_id", F.lit(4)) == "abcd".index(name)).checkpoint()
        deliveries.merge_delivery(delivered, table, name)
        after = {path for paths in keyed_table.bucket_folders(spark, table).values() for path in paths}
        if name != "c":
            assert spark.read.parquet(*after - before).count() == delivered.select("player_id").distinct().count()
    rows = sorted(deliveries.current_roster(spark, table).collect(), key=str)
    keyed_table.compact(spark, table, "player_id", deliveries.ROSTER_SCHEMA)
    folders = keyed_table.bucket_folders(spark, table)
    assert all(len(paths) == 1 for paths in folders.values())
    assert spark.read.parquet(*[paths[0] for paths in folders.values()]).count() == len(rows)
    assert sorted(deliveries.current_roster(spark, table).collect(), key=str) == rows
    assert keyed_table.deliveries(spark, table) == ["start", *"abcd"]


def test_an_empty_delivery_and_an_empty_roster(spark, data_dir, tmp_path):
    root, table = f"{data_dir}/odd", f"file://{tmp_path}/roster"
    updates = read_roster_updates(spark, root)
    deliveries.start_roster(read_players(spark, root).limit(0), table)
    assert deliveries.current_roster(spark, table).count() == 0
    deliveries.merge_delivery(updates.limit(0), table, "nothing")
    deliveries.merge_delivery(updates, table, "all")
    assert deliveries.current_roster(spark, table).count() == updates.select("player_id").distinct().count()
    assert {tuple(row)[2:] for row in deliveries.delivery_log(spark, table).filter("delivery = 'nothing'").collect()} == {(0, 0, 0)}


def test_a_merge_passes_over_its_delivery_three_times_at_most(spark, data_dir, tmp_path):
    root, table = f"{data_dir}/sf0.001", f"file://{tmp_path}/roster"
    updates, passed = read_roster_updates(spark, root), spark.sparkContext.accumulator(0)

    def count(row):
        passed.add(1)
        return row

    deliveries.start_roster(read_players(spark, root), table)
    deliveries.merge_delivery(spark.createDataFrame(updates.rdd.map(count), updates.schema), table, "all")
    assert 0 < passed.value <= 3 * updates.count()  # its keys, its rows and the count of its updates


def test_updates_without_a_player_and_repeated_ones(spark, data_dir, tmp_path):
    root, table = f"{data_dir}/sf0.001", f"file://{tmp_path}/roster"
    players = read_players(spark, root)
    known = players.first()["player_id"]
    scraped = dt.datetime(2018, 8, 1, tzinfo=dt.UTC)
    # Made-up updates: a known player's comes twice, two name no player, one is of a new player.
    rows = [(1, known, scraped, 50), (1, known, scraped, 50), (2, None, scraped, 60), (3, None, scraped, 61), (4, -5, None, 70)]
    made = spark.createDataFrame(rows, "update_id long, player_id long, scraped_at timestamp, overall int")
    delivered = read_roster_updates(spark, root).limit(0).unionByName(made, allowMissingColumns=True)
    deliveries.start_roster(players.union(players), table)
    for name in "ab":
        deliveries.merge_delivery(delivered, table, name)
    log = sorted(map(tuple, deliveries.delivery_log(spark, table).collect()))
    assert log == [("a", 4, 2, 1, 0), ("b", 4, 1, 1, 1)]
    assert deliveries.current_roster(spark, table).filter(F.col("player_id") == known).first()["overall"] == 50


def busy_updates(spark, data_dir, n):
    """Made-up updates of one player, as many as half of all others together."""
    updates = read_roster_updates(spark, f"{data_dir}/sf0.01")
    random.seed(5)
    start = dt.datetime(2018, 8, 1, tzinfo=dt.UTC)
    rows = [(i, start + dt.timedelta(minutes=random.randrange(400_000)), random.choice("AAAB"), random.choice([60, 60, 61])) for i in range(n)]
    busy = spark.createDataFrame(rows, "n long, scraped_at timestamp, club string, overall int")
    busy = busy.selectExpr("n + 10000000 as update_id", "-1L as player_id", "scraped_at", "scraped_at as received_at", "club", "overall")
    return updates.unionByName(busy, allowMissingColumns=True).checkpoint()


def test_histories_of_busy_players_are_spread_and_unchanged(spark, data_dir):
    players, updates = read_players(spark, f"{data_dir}/sf0.01"), busy_updates(spark, data_dir, 1500)
    ranges = timelines.busy_ranges(updates, "player_id", "scraped_at", 100)
    assert -1 in ranges.keys and len(ranges.cuts) >= 14
    spread = timelines.with_range(updates, "player_id", "scraped_at", ranges).groupBy("player_id", "_range").count()
    assert spread.agg(F.max("count")).first()[0] <= 150
    whole, split = (market.periods(players, updates, most).checkpoint() for most in (10**6, 100))
    assert split.filter("player_id = -1").count() > 300
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()
    whole, split = (market.transfers(whole, most).checkpoint() for most in (10**6, 50))
    assert split.filter("player_id = -1").count() > 100
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()
