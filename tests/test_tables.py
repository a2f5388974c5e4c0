"""Committed tables, restartable runs and the CSV reader."""

import os

from rosterlens.plans import run
from rosterlens.sources import tables
from rosterlens.sources.readers import read_csv


def test_commit_reuses_finished_versions(spark, tmp_path):
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    table_dir = str(tmp_path / "t")
    _, reused1 = tables.commit_table(spark, build, table_dir, "v1")
    second, reused2 = tables.commit_table(spark, build, table_dir, "v1")
    assert (reused1, reused2) == (False, True) and len(calls) == 1
    assert sorted(r.id for r in second.collect()) == [0, 1, 2]


def test_unfinished_attempts_are_ignored(spark, tmp_path):
    table_dir = tmp_path / "t"
    stale = table_dir / "v2" / "aaaa"
    stale.mkdir(parents=True)
    (stale / "part-0.parquet").write_bytes(b"not parquet")
    assert tables.committed_attempt(spark, str(table_dir), "v2") is None
    df, reused = tables.commit_table(spark, lambda: spark.range(2), str(table_dir), "v2")
    assert not reused and df.count() == 2
    assert tables.latest_version(spark, str(table_dir))[0] == "v2"


def test_fingerprint_follows_the_files(spark, tmp_path):
    f = tmp_path / "a.txt"
    f.write_text("x")
    one = tables.fingerprint(spark, [str(f)], "p")
    assert one == tables.fingerprint(spark, [str(f)], "p")
    assert one != tables.fingerprint(spark, [str(f)], "q")
    f.write_text("xy")
    assert one != tables.fingerprint(spark, [str(f)], "p")


def test_analysis_run_writes_everything_and_restarts_for_free(spark, data_dir, tmp_path):
    from rosterlens.sources.readers import read_players

    players = read_players(spark, f"{data_dir}/sf0.001")
    out = str(tmp_path / "run")
    first = {r["output"]: r for r in run.run_analysis(spark, players, out, "v").collect()}
    assert {"prepared", "correlations", "age_profile", "cohorts", "top_cohort", "top_cohort_means", "bottom_cohort",
            "bottom_cohort_means", "segments_centers", "segments_cost", "segments_rows"} <= set(first)
    assert first["segments_rows"]["rows"] == first["top_cohort"]["rows"]
    second = {r["output"]: r for r in run.run_analysis(spark, players, out, "v").collect()}
    assert all(second[k]["reused"] for k in ("prepared", "correlations", "top_cohort", "bottom_cohort_means", "segments_rows"))
    assert {k: v["rows"] for k, v in first.items()} == {k: v["rows"] for k, v in second.items()}


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up rows: a quoted comma, trailing spaces, an empty text, nulls and non-ASCII names.
    rows = [(1, "Zoë, Núñez", "ST ", "", 70), (2, None, "gk", "Club 3", None), (3, "Ångström", "CB", None, 55)]
    schema = "id int, name string, position string, club string, overall int"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "csv")
    (df.write.option("header", "true").option("nullValue", "\\N")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = read_csv(spark, path, schema=df.schema, nullValue="\\N")
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_csv(spark, path, nullValue="\\N")
    assert dict(inferred.dtypes)["overall"] == "int"
    assert os.path.isdir(path)


def test_analysis_run_resumes_after_a_failure(spark, data_dir, tmp_path, monkeypatch):
    from rosterlens.plans import roster
    from rosterlens.sources.readers import read_players

    players = read_players(spark, f"{data_dir}/sf0.001")
    out = str(tmp_path / "run")
    real = roster.age_profile

    def broken(prepared):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(roster, "age_profile", broken)
    try:
        run.run_analysis(spark, players, out, "v")
    except RuntimeError:
        pass
    assert tables.committed_attempt(spark, f"{out}/prepared", "v") is not None
    assert tables.committed_attempt(spark, f"{out}/age_profile", "v") is None
    monkeypatch.setattr(roster, "age_profile", real)
    summary = {r["output"]: r for r in run.run_analysis(spark, players, out, "v").collect()}
    assert summary["prepared"]["reused"] and summary["correlations"]["reused"]
    assert not summary["age_profile"]["reused"] and summary["age_profile"]["rows"] > 0


def test_rerun_leaves_the_current_roster_unchanged(spark, data_dir):
    from rosterlens.plans import jobs

    root = f"{data_dir}/sf0.001"
    first = jobs.apply_roster_updates(spark, root)
    again = jobs.apply_roster_updates(spark, root)
    assert first.inputFiles() == again.inputFiles()
    assert sorted(first.collect()) == sorted(again.collect())


def test_analysis_run_cohorts_match_the_queries(spark, data_dir, tmp_path):
    from rosterlens.plans import jobs
    from rosterlens.sources.readers import read_players

    root = f"{data_dir}/sf0.01"
    out = str(tmp_path / "run")
    run.run_analysis(spark, read_players(spark, root), out, "v")
    for side, query in (("top", jobs.top_ranked_by_position), ("bottom", jobs.bottom_ranked_by_position)):
        written = spark.read.parquet(tables.committed_attempt(spark, f"{out}/{side}_cohort", "v"))
        assert sorted(written.collect()) == sorted(query(spark, root).collect())


def test_roster_csv_headers_and_types(spark, tmp_path):
    from rosterlens.plans import roster
    from rosterlens.sources.readers import read_roster_csv, roster_column_name
    from rosterlens.sources.schemas import PLAYERS_SCHEMA

    assert roster_column_name("Club Logo") == "club_logo"
    assert roster_column_name("HeadingAccuracy") == "heading_accuracy"
    assert roster_column_name("FKAccuracy") == "fk_accuracy"
    assert roster_column_name("GKDiving") == "gk_diving"
    assert roster_column_name("Contract Valid Until") == "contract_valid_until"
    assert roster_column_name("LS") == "ls" and roster_column_name("_c0") == "row_index"
    # Made-up rows in the wide delivered layout: a blank index header, a quoted comma,
    # a null club (dropped later) and a malformed age.
    lines = [
        ",ID,Name,Age,Nationality,Overall,Potential,Club,Club Logo,Value,Position,HeadingAccuracy",
        '0,7,"Núñez, Zoë",24,Nation 1,78,83,Club 3,x.png,€8.1M,ST,55',
        "1,8,Ann,31,Nation 2,70,71,,y.png,€565K,CB,61",
        "2,9,Bo,abc,Nation 2,65,70,Club 4,z.png,€1M,CB,40",
    ]
    path = tmp_path / "data.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    df = read_roster_csv(spark, str(path))
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in PLAYERS_SCHEMA]
    rows = {r["player_id"]: r for r in df.collect()}
    assert rows[7]["name"] == "Núñez, Zoë" and rows[7]["heading_accuracy"] == 55 and rows[7]["club_logo"] == "x.png"
    assert rows[9]["age"] is None and rows[8]["club"] is None and rows[7]["wage"] is None
    assert [r["player_id"] for r in roster.prepare_roster(df).collect()] == [7]
