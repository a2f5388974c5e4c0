"""Operators against plain-Python versions of their rules on random rows."""

import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

from rosterlens.operators import cleaning, quality, ranking, updates

PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def money_rule(text, keep_plain):
    """The amount rule stated directly: returns (kept, amount)."""
    if text is None:
        return (keep_plain, None)
    s = text.replace("€", "")
    for sfx, factor in (("M", 10**6), ("K", 10**3)):
        if s.endswith(sfx):
            rest = s.replace(sfx, "")
            return (True, float(Decimal(rest) * factor) if PLAIN.fullmatch(rest) else None)
    if not keep_plain:
        return (False, None)
    return (True, float(Decimal(s)) if PLAIN.fullmatch(s) else None)


def _random_texts(n, seed):
    """Made-up money texts for the test: random strings over the symbols that matter."""
    rng = random.Random(seed)
    alphabet = ["€", "M", "K", "m", "k", "0", "1", "2", "5", "9", ".", "-", " ", ","]
    texts = [None, "", "€"]
    for _ in range(n):
        texts.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 7))))
    return texts


def test_money_parse_matches_the_rule(spark):
    texts = _random_texts(3000, 7)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, value string")
    for keep_plain in (False, True):
        got = {r["id"]: r["value"] for r in cleaning.normalize_amounts(df, "value", keep_plain=keep_plain).collect()}
        want = {}
        for i, t in enumerate(texts):
            kept, amount = money_rule(t, keep_plain)
            if kept:
                want[i] = amount
        assert got == want


def test_has_amount_is_exactly_a_parsed_amount(spark):
    from rosterlens.functions import money

    texts = _random_texts(3000, 23)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, value string")
    rows = df.select(
        money.has_amount("value").alias("has"), money.parse_amount("value").isNotNull().alias("parsed")
    ).collect()
    assert all(r["has"] == r["parsed"] for r in rows)


def test_rank_within_matches_counting(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["A", "B", "a", "B ", None]), rng.choice([None, 1, 2, 2, 3, 3, 3, 4])) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, g string, x int")
    for desc, method in ((True, "counts"), (False, "counts"), (True, "window"), (False, "window")):
        got = {r["id"]: r["rank"] for r in ranking.rank_within(df, "g", "x", n=3, descending=desc, method=method).collect()}
        want = {}
        for i, g, x in rows:
            same = [y for _, h, y in rows if h == g]
            if x is None:
                ahead = sum(1 for y in same if y is not None)
            else:
                ahead = sum(1 for y in same if y is not None and (y > x if desc else y < x))
            if ahead + 1 <= 3:
                want[i] = ahead + 1
        assert got == want


def test_latest_per_key_matches_sorting(spark):
    rng = random.Random(5)
    rows = []
    for u in range(800):
        rows.append((u, rng.randint(1, 40), rng.randint(1, 30), rng.choice([None, "a", "b"])))
    rows += rows[:50]  # repeated deliveries
    df = spark.createDataFrame(rows, "update_id int, player int, ts int, v string")
    got = {r["player"]: (r["update_id"], r["ts"], r["v"]) for r in updates.latest_per_key(df, "player", ["ts", "update_id"]).collect()}
    best = {}
    for u, p, ts, v in rows:
        if p not in best or (ts, u) > (best[p][1], best[p][0]):
            best[p] = (u, ts, v)
    assert got == best
    assert updates.dedupe_by_key(df, "update_id").count() == 800


def test_duplicate_report_matches_counting(spark):
    rng = random.Random(11)
    rows = [(rng.randint(1, 30), rng.choice([None, "x", "y"]), rng.choice([1, 2])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, a string, b int")
    got = {r["k"]: (r["rows"], r["distinct_rows"]) for r in quality.duplicate_report(df, "k").collect()}
    per = defaultdict(list)
    for r in rows:
        per[r[0]].append(r)
    want = {k: (len(v), len(Counter(v))) for k, v in per.items() if len(v) > 1}
    assert got == want


def test_two_sided_rank_agrees_with_two_ranks(spark):
    rng = random.Random(17)
    rows = [(i, rng.choice(["A", "B", None]), rng.choice([None, 1, 2, 2, 3, 5, 5])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, g string, x int")
    both = {r["id"]: (r["top_rank"], r["bottom_rank"]) for r in ranking.rank_both_within(df, "g", "x", n=3).collect()}
    top = {r["id"]: r["rank"] for r in ranking.rank_within(df, "g", "x", n=3).collect()}
    bottom = {r["id"]: r["rank"] for r in ranking.rank_within(df, "g", "x", n=3, descending=False).collect()}
    assert both == {i: (top.get(i), bottom.get(i)) for i in set(top) | set(bottom)}


def test_top_share_matches_counting(spark):
    rng = random.Random(29)
    rows = [(i, rng.choice(["A", "B", "C"]), rng.choice([1, 2, 2, 3, 3, 3, 4, 5])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, g string, x int")
    got = sorted(r["id"] for r in ranking.top_share(df, "g", "x", 0.25).collect())
    want = []
    for i, g, x in rows:
        same = [y for _, h, y in rows if h == g]
        if sum(1 for y in same if y > x) < 0.25 * len(same):
            want.append(i)
    assert got == sorted(want)
