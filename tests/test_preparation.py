"""Preparation order, scaling and null handling on hand-made rosters."""

from rosterlens.operators import features
from rosterlens.plans import roster
from rosterlens.sources.schemas import PLAYERS_SCHEMA


def _players(spark, rows):
    """Wide player rows built from a few fields; every other column is null."""
    names = PLAYERS_SCHEMA.fieldNames()
    full = []
    for r in rows:
        d = dict.fromkeys(names)
        d.update(r)
        full.append(tuple(d[n] for n in names))
    return spark.createDataFrame(full, PLAYERS_SCHEMA)


# A made-up player for the test; each case varies a few fields.
BASE = dict(name="Zoë Núñez", nationality="Nation 1", overall=70, position="ST")


def test_scaling_uses_rows_dropped_later(spark):
    rows = [
        dict(BASE, row_index=0, player_id=1, age=16, potential=80, value="€100K", club="A"),
        dict(BASE, row_index=1, player_id=2, age=17, potential=80, value="€400K", club="A"),
        dict(BASE, row_index=2, player_id=3, age=48, potential=80, value="€1M", club=None),
        dict(BASE, row_index=3, player_id=4, age=99, potential=10, value="€0", club="B"),
        dict(BASE, row_index=4, player_id=5, age=None, potential=80, value="€700K", club="B"),
        dict(BASE, row_index=5, player_id=6, age=32, potential=80, value="€550K", club="B"),
    ]
    got = {
        r["player_id"]: (r["age_scaled"], r["potential_scaled"], r["value_scaled"], r["overall_scaled"])
        for r in roster.prepare_roster(_players(spark, rows)).collect()
    }
    # Player 3 sets both maxima before its null club drops it; player 4 never counts.
    assert got == {
        1: (0.0, 0.5, 0.0, 0.5),
        2: (0.0313, 0.5, 0.3333, 0.5),
        6: (0.5, 0.5, 0.5, 0.5),
    }


def test_text_is_kept_byte_for_byte(spark):
    rows = [
        dict(BASE, row_index=0, player_id=1, age=20, potential=80, value="€1M", club="A", position="ST "),
        dict(BASE, row_index=1, player_id=2, age=21, potential=81, value="€2M", club="A", position="st"),
        dict(BASE, row_index=2, player_id=3, age=22, potential=82, value="€3M", club="", position="ST",
             name="Zoë Núñez"),
    ]
    got = {r["player_id"]: (r["position"], r["club"], r["name"]) for r in roster.prepare_roster(_players(spark, rows)).collect()}
    assert got[1][0] == "ST " and got[2][0] == "st" and got[3][1] == ""
    assert got[3][2] == "Zoë Núñez"


def test_bounds_ignore_nulls_and_nan(spark):
    df = spark.createDataFrame([(1, 2.0), (None, float("nan")), (3, None), (2, 5.0)], "a int, b double")
    row = features.column_bounds(df, ["a", "b"]).first()
    assert (row["a_min"], row["a_max"], row["b_min"], row["b_max"]) == (1, 3, 2.0, 5.0)
    empty = features.column_bounds(df.limit(0), ["a"]).first()
    assert empty["a_min"] is None and empty["a_max"] is None


def test_scaling_is_monotone_and_bounded(spark):
    df = spark.range(0, 2001).selectExpr("CAST(id * 7 % 2001 AS INT) AS x")
    rows = sorted((r["x"], r["x_scaled"]) for r in features.minmax_scale(df, ["x"]).collect())
    scaled = [s for _, s in rows]
    assert scaled == sorted(scaled) and scaled[0] == 0.0 and scaled[-1] == 1.0


def test_feature_arrays_and_components(spark):
    df = spark.createDataFrame([(1, 0.25, 0.75)], "id int, a double, b double")
    packed = features.assemble_features(df, ["a", "b"], keep=["id"])
    assert packed.first()["features"] == [0.25, 0.75]
    assert features.vector_component(packed, "features", 1, out="b").first()["b"] == 0.75


def test_drop_incomplete_matches_dropna(spark):
    from rosterlens.operators import cleaning

    df = spark.createDataFrame(
        [(1, "a", 1.0), (None, "b", 2.0), (3, None, 3.0), (4, "", float("nan")), (5, "", None), (6, "", 0.5)],
        "a int, b string, c double",
    )
    def rows(d):
        return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in d.collect())

    assert rows(cleaning.drop_incomplete(df)) == rows(df.dropna(how="any"))
    assert rows(cleaning.drop_incomplete(df, ["a", "b"])) == rows(df.dropna(subset=["a", "b"]))


def test_null_tests_reach_the_scan(spark, data_dir):
    from rosterlens.sources.readers import read_players

    qe = roster.prepare_roster(read_players(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution()
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(qe, "formatted")
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")]
    assert pushed and "IsNotNull(club)" in pushed[0] and "IsNotNull(position)" in pushed[0]
