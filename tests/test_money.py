"""Money texts: suffixes, symbols, exact decimals, rejects."""

import pytest

from rosterlens.functions import money
from rosterlens.operators import cleaning

CASES = [
    # Made-up money texts for the test, malformed ones on purpose.
    # (text, amount with suffix rule or "drop", amount when plain amounts are kept)
    ("€110.5M", 110_500_000.0, 110_500_000.0),
    ("€565K", 565_000.0, 565_000.0),
    ("€8.1M", 8_100_000.0, 8_100_000.0),
    ("€1.1M", 1_100_000.0, 1_100_000.0),
    ("7K", 7_000.0, 7_000.0),
    ("3M€", 3_000_000.0, 3_000_000.0),
    ("€2MM", 2_000_000.0, 2_000_000.0),
    ("€0K", 0.0, 0.0),
    ("€-2K", -2_000.0, -2_000.0),
    ("€0", "drop", 0.0),
    ("€900", "drop", 900.0),
    ("€5m", "drop", None),
    ("€5M ", "drop", None),
    (None, "drop", None),
    ("", "drop", None),
    ("€M", None, None),
    ("€1KM", None, None),
    ("€4,5M", None, None),
    ("€1.44M (agreed fee, see remarks)", "drop", None),
    ("€12345678901234567890123456789M", 1.2345678901234568e34, 1.2345678901234568e34),
    ("€1.12345678901K", 1123.45678901, 1123.45678901),
    ("€1\nM", None, None),
    ("€1\u0085M", None, None),
    ("€-0K", 0.0, 0.0),
]


@pytest.fixture
def amounts(spark):
    rows = [(i, text) for i, (text, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "id int, value string")


def test_suffix_rule(amounts):
    got = {r["id"]: r["value"] for r in cleaning.normalize_amounts(amounts, "value").collect()}
    want = {i: exp for i, (_, exp, _) in enumerate(CASES) if exp != "drop"}
    assert got == want


def test_has_amount_agrees_with_the_parse(amounts):
    rows = amounts.select(money.has_amount("value").alias("has"), money.parse_amount("value").alias("euros")).collect()
    assert all(r["has"] == (r["euros"] is not None) for r in rows)
    assert not any(str(r["euros"]) == "-0.0" for r in rows)


def test_keep_plain_keeps_every_row(amounts):
    got = {r["id"]: r["value"] for r in cleaning.normalize_amounts(amounts, "value", keep_plain=True).collect()}
    assert got == {i: plain for i, (_, _, plain) in enumerate(CASES)}


def test_rejects_account_for_every_row(amounts):
    parsed = cleaning.normalize_amounts(amounts, "value").filter("value IS NOT NULL").count()
    rejects = cleaning.amount_rejects(amounts, "value", ["id", "value"]).collect()
    assert parsed + len(rejects) == len(CASES)
    reasons = {r["id"]: r["reason"] for r in rejects}
    assert reasons[13] == "missing"
    assert reasons[9] == reasons[10] == reasons[11] == reasons[12] == reasons[14] == "no_suffix"
    assert reasons[15] == reasons[16] == reasons[17] == "unparsable"


def test_strip_and_suffix_filter_are_exact(spark):
    df = spark.createDataFrame([("€€5M",), ("€5M ",), ("€5m",), ("€",), (None,)], "value string")
    stripped = [r["value"] for r in cleaning.strip_symbols(df, "value").collect()]
    assert stripped == ["5M", "5M ", "5m", "", None]
    kept = cleaning.filter_suffix(cleaning.strip_symbols(df, "value"), "value", "M").collect()
    assert [r["value"] for r in kept] == ["5M"]


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, id int")
    assert sorted(tuple(r) for r in cleaning.union_all(a, b).collect()) == [(1, "x"), (1, "x"), (2, "y")]


def test_no_python_in_the_parse_plan(amounts):
    plan = cleaning.normalize_amounts(amounts, "value")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
