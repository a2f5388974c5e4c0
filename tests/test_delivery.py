"""Tables as they are delivered: folders of part files, CSV files, new code."""

import pytest

from rosterlens.operators import features
from rosterlens.plans import jobs, run
from rosterlens.sources import tables
from rosterlens.sources.readers import read_players, read_roster_csv
from rosterlens.streaming import jobs as stream_jobs

SORTED = {
    "stream_age_profile": ["age"],
    "stream_latest_values": ["player_id"],
    "stream_normalize_values": ["row_index", "player_id"],
    "stream_top_ranked_by_position": ["position", "rank", "player_id"],
}


def rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


@pytest.mark.parametrize("name", SORTED)
def test_streams_read_folders_of_part_files(spark, data_dir, tmp_path, name):
    whole = f"{data_dir}/sf0.001"
    for table in ("players", "roster_updates", "positions"):
        spark.read.parquet(f"{whole}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    job = getattr(stream_jobs, name)
    expected = rows(job(spark, whole))
    assert expected and rows(job(spark, str(tmp_path))) == expected


def test_changed_code_rebuilds_tables(spark, tmp_path, monkeypatch):
    before = tables.fingerprint(spark, [str(tmp_path)])
    assert tables.fingerprint(spark, [str(tmp_path)]) == before
    monkeypatch.setattr(tables, "code_digest", lambda: "changed")
    assert tables.fingerprint(spark, [str(tmp_path)]) != before


@pytest.mark.parametrize(
    "name",
    [
        "top_cohort_means", "bottom_cohort_means", "cohort_gap_by_position", "line_cohort_means",
        "growth_prospects_by_position", "undervalued_by_position", "value_by_club", "current_top_cohort_means",
        "avg_value_by_age", "avg_overall_by_age", "scatter_points", "scatter_grid",
    ],
)
def test_unscaled_results_fit_no_bounds(spark, data_dir, monkeypatch, name):
    def unexpected(*_):
        raise AssertionError("the extrema are not needed")

    monkeypatch.setattr(features, "fit_bounds", unexpected)
    assert getattr(jobs, name)(spark, f"{data_dir}/sf0.001").count() > 0


def test_awkward_csv_text_survives(spark, data_dir, tmp_path):
    players = read_players(spark, f"{data_dir}/sf0.001").limit(9)
    # Names made up for the test, with everything that CSV treats specially.
    names = ['Ann "The Wall" Lee, Jr', "a,b", "back\\slash", 'end"', "two\nlines", " outer ", '""', "\\", "ü'"]
    awkward = spark.createDataFrame(
        [row.asDict() | {"name": name} for row, name in zip(players.collect(), names, strict=True)], players.schema
    )
    path = f"{tmp_path}/roster.csv"
    awkward.write.csv(
        path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    assert rows(read_roster_csv(spark, path, multiLine="true")) == rows(awkward)


def test_whole_analysis_from_a_csv_file(spark, data_dir, tmp_path):
    players = read_players(spark, f"{data_dir}/sf0.001")
    path = f"{tmp_path}/roster.csv"
    players.write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    written = {r["output"]: r["rows"] for r in run.analyse_roster_file(spark, path).collect()}
    expected = {r["output"]: r["rows"] for r in run.roster_analysis_run(spark, f"{data_dir}/sf0.001").collect()}
    assert written == expected


def test_extrema_are_kept_per_file(spark, data_dir, tmp_path):
    players = read_players(spark, f"{data_dir}/odd")
    root, parts = f"{tmp_path}/a b+c", players.randomSplit([1.0, 1.0, 1.0], seed=1)

    def kept():
        table_dir = tables.job_dir(spark, "column_bounds_by_file", f"{root}/players.parquet")
        return [spark.read.parquet(path).count() for path in tables.committed_versions(spark, table_dir).values()]

    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(f"{root}/players.parquet")
        if i == 0:
            players.limit(0).coalesce(1).write.mode("append").parquet(f"{root}/players.parquet")
        for _ in range(2):  # the second time there is nothing to read
            assert jobs.column_bounds_by_file(spark, root).collect() == jobs.column_bounds(spark, root).collect()
            assert len(kept()) == i + 1
    assert sorted(kept()) == [1, 1, 2]
