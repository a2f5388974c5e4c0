"""Reference SQL for the market and skill queries, written for DuckDB.

As in :mod:`rosterlens.plans.reference_sql`, each constant states what the
query of the same name returns, over views named after the tables.
"""

from __future__ import annotations

from rosterlens.plans.jobs import UPDATED_COLUMNS
from rosterlens.plans.reference_sql import KEPT, _amount, _strip
from rosterlens.plans.skills import ATTRIBUTES
from rosterlens.sources.schemas import PLAYERS_COLUMNS, RATING_COLUMNS, SKILL_COLUMNS

_STATE = ", ".join(UPDATED_COLUMNS)
_STATE_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in UPDATED_COLUMNS)

_HISTORY = f"""
states AS (
  SELECT player_id, CAST(NULL AS TIMESTAMP) AS valid_from, {_STATE} FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY row_index DESC, {_STATE_ORDER}) AS rn FROM players
  ) WHERE rn = 1
  UNION ALL
  SELECT player_id, CAST(scraped_at AS TIMESTAMP), {_STATE} FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, scraped_at ORDER BY update_id DESC) AS rn FROM roster_updates
  ) WHERE rn = 1
), changes AS (
  SELECT * FROM (
    SELECT *, row({_STATE}) IS DISTINCT FROM lag(row({_STATE})) OVER (PARTITION BY player_id ORDER BY valid_from NULLS FIRST) AS new
    FROM states) WHERE new
), history AS (
  SELECT player_id, valid_from, lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from NULLS FIRST) AS valid_to, {_STATE}
  FROM changes
)"""

PLAYER_HISTORY = f"WITH {_HISTORY} SELECT * FROM history"

TRANSFER_BALANCE_BY_CLUB = f"""
WITH {_HISTORY}, steps AS (
  SELECT club, {_amount(_strip('value'), True)} AS amount,
         lag(club) OVER w AS old, row_number() OVER w AS n
  FROM history WINDOW w AS (PARTITION BY player_id ORDER BY valid_from NULLS FIRST)
), moves AS (SELECT * FROM steps WHERE n > 1 AND club IS DISTINCT FROM old),
sides AS (
  SELECT club, 1 AS arrived, amount FROM moves UNION ALL SELECT old, 0, amount FROM moves
)
SELECT club, CAST(sum(arrived) AS BIGINT), CAST(sum(1 - arrived) AS BIGINT),
       coalesce(sum(amount) FILTER (arrived = 1), 0.0e0), coalesce(sum(amount) FILTER (arrived = 0), 0.0e0)
FROM sides WHERE club IS NOT NULL GROUP BY club"""

VALUE_TREND_BY_MONTH = f"""
WITH monthly AS (
  SELECT *, row_number() OVER (PARTITION BY player_id, month ORDER BY scraped_at DESC, update_id DESC) AS rn
  FROM (SELECT *, CAST(date_trunc('month', CAST(scraped_at AS TIMESTAMP)) AS DATE) AS month FROM roster_updates)
), stated AS (SELECT month, position, overall, {_amount(_strip('value'), False)} AS amount FROM monthly WHERE rn = 1)
SELECT month, position, CAST(count(*) AS BIGINT), avg(amount), avg(CAST(overall AS DOUBLE))
FROM stated WHERE amount IS NOT NULL AND position IS NOT NULL AND overall IS NOT NULL GROUP BY month, position"""

_SURVIVORS = f"""
survivors AS (
  SELECT * FROM (SELECT * REPLACE ({_amount(_strip('value'), False)} AS value) FROM players)
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in KEPT.split(', '))}
)"""

SIMILAR_TO_TOP_PLAYERS = f"""
WITH {_SURVIVORS}, skilled AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY position ORDER BY overall DESC) AS best FROM survivors)
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in SKILL_COLUMNS)}
), pairs AS (
  SELECT a.position, a.player_id, b.player_id AS similar_player_id,
         min({' + '.join(f'(a.{c} - b.{c}) * (a.{c} - b.{c})' for c in SKILL_COLUMNS)}) AS distance
  FROM skilled a JOIN skilled b ON a.position = b.position AND a.player_id <> b.player_id
  WHERE a.best <= 10 GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT position, player_id, similar_player_id, CAST(distance AS BIGINT),
         CAST(rank() OVER (PARTITION BY position, player_id ORDER BY distance) AS INTEGER) AS rank FROM pairs
) WHERE rank <= 10"""

ATTRIBUTE_VALUE_CORRELATIONS = f"""
WITH {_SURVIVORS}, named AS (
  {' UNION ALL '.join(f"SELECT position, '{c}' AS attribute, CAST({c} AS DOUBLE) AS x, value FROM survivors" for c in ATTRIBUTES)}
), found AS (
  SELECT position, attribute, count(x) AS n,
         CASE WHEN min(x) < max(x) AND min(value) FILTER (x IS NOT NULL) < max(value) FILTER (x IS NOT NULL) THEN corr(x, value) END AS r
  FROM named GROUP BY position, attribute
)
SELECT position, attribute, n, r,
       CASE WHEN r IS NOT NULL THEN CAST(rank() OVER (PARTITION BY position ORDER BY r DESC NULLS LAST) AS INTEGER) END AS rank
FROM found"""

_RATING = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{1,3}}\+[0-9]{{1,3}}')
  THEN CAST(split_part({c}, '+', 1) AS INTEGER) + CAST(split_part({c}, '+', 2) AS INTEGER) END"""
BETTER_POSITIONS = f"""
WITH places AS (
  SELECT row_index, player_id, position,
         [{', '.join("{'code': '" + c.upper() + "', 'rating': " + _RATING.format(c=c) + "}" for c in sorted(RATING_COLUMNS))}] AS ratings
  FROM players
), rated AS (
  SELECT *, list_filter(ratings, lambda p: p.code = position)[1].rating AS own_rating,
         list_max(list_transform(ratings, lambda p: p.rating)) AS best_rating
  FROM places
)
SELECT row_index, player_id, position, own_rating, best_rating,
       list_transform(list_filter(ratings, lambda p: p.rating = best_rating), lambda p: p.code), best_rating - own_rating
FROM rated WHERE best_rating > own_rating"""

# What each month's delivery of updates added, changed or brought too late.
MERGE_UPDATE_DELIVERIES = """
WITH delivered AS (
    SELECT CAST(date_trunc('month', received_at) AS DATE) AS delivery, player_id,
        max(row(scraped_at, update_id)) AS last
    FROM roster_updates GROUP BY ALL
), judged AS (
    SELECT *, max(last) OVER (PARTITION BY player_id ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known,
        player_id IN (SELECT player_id FROM players) AS listed
    FROM delivered
)
SELECT delivery,
    (SELECT count(DISTINCT update_id) FROM roster_updates
        WHERE CAST(date_trunc('month', received_at) AS DATE) = judged.delivery) AS updates,
    count(*) FILTER (known IS NULL AND NOT listed) AS inserted,
    count(*) FILTER ((known IS NULL AND listed) OR last > known) AS updated,
    count(*) FILTER (last <= known) AS outdated
FROM judged GROUP BY delivery
"""

AGEING_CURVE = f"""
WITH {_HISTORY}, stated AS (
  SELECT player_id, age, overall, {_amount(_strip('value'), False)} AS euros, valid_from FROM history
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, age ORDER BY valid_from DESC NULLS LAST) AS rn
    FROM stated WHERE age IS NOT NULL AND overall IS NOT NULL AND euros IS NOT NULL
  ) WHERE rn = 1
), yearly AS (
  SELECT a.age, count(*) AS players, avg(b.overall - a.overall) AS overall_change, avg(b.euros - a.euros) AS value_change
  FROM last a JOIN last b ON a.player_id = b.player_id AND b.age = a.age + 1 GROUP BY a.age
), runs AS (
  SELECT *, age - row_number() OVER (ORDER BY age) AS run FROM yearly
)
SELECT age, players, overall_change, value_change,
       sum(overall_change) OVER (PARTITION BY run ORDER BY age), sum(value_change) OVER (PARTITION BY run ORDER BY age)
FROM runs"""

TOP_COHORT_CHANGES_BY_MONTH = f"""
WITH {_HISTORY}, instants AS (
  SELECT unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)) + INTERVAL 1 MONTH,
                                INTERVAL 1 MONTH)) AS instant FROM history
), ranked AS (
  SELECT instant, position, player_id, overall, rank() OVER (PARTITION BY instant, position ORDER BY overall DESC) AS rank
  FROM history JOIN instants ON (valid_from IS NULL OR valid_from < instant) AND (valid_to IS NULL OR valid_to >= instant)
  WHERE position IS NOT NULL AND overall IS NOT NULL
), cohort AS (SELECT * FROM ranked WHERE rank <= 10)
SELECT CAST(instant AS DATE) AS month, position, player_id, 'out' AS change, overall, CAST(rank AS INTEGER) AS rank FROM cohort a
WHERE instant < (SELECT max(instant) FROM instants) AND NOT EXISTS (
  SELECT 1 FROM cohort b WHERE b.instant = a.instant + INTERVAL 1 MONTH AND b.position = a.position AND b.player_id = a.player_id)
UNION ALL
SELECT CAST(instant - INTERVAL 1 MONTH AS DATE), position, player_id, 'in', overall, CAST(rank AS INTEGER) FROM cohort a
WHERE instant > (SELECT min(instant) FROM instants) AND NOT EXISTS (
  SELECT 1 FROM cohort b WHERE b.instant = a.instant - INTERVAL 1 MONTH AND b.position = a.position AND b.player_id = a.player_id)"""

BEST_BUYS_BY_POSITION = f"""
WITH {_SURVIVORS}, priced AS (SELECT * FROM survivors WHERE value > 0)
SELECT player_id, name, position, age, overall, potential, value FROM priced a
WHERE NOT EXISTS (
  SELECT 1 FROM priced b WHERE b.position = a.position AND b.overall >= a.overall AND b.potential >= a.potential
  AND b.value <= a.value AND (b.overall > a.overall OR b.potential > a.potential OR b.value < a.value))"""


def _profile(c: str) -> str:
    counts = f"FROM players WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1"
    return (
        f"SELECT '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_values, "
        f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value, "
        f"(SELECT CAST({c} AS VARCHAR) {counts}) AS top_value, coalesce((SELECT count(*) {counts}), 0) AS top_rows FROM players"
    )


ROSTER_PROFILE = " UNION ALL ".join(map(_profile, PLAYERS_COLUMNS))

_MEASURES = sorted([*ATTRIBUTES, "value"])
ATTRIBUTE_RANK_CORRELATIONS = f"""
WITH {_SURVIVORS}, complete AS (
  SELECT row_number() OVER () AS id, * FROM survivors WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _MEASURES)}
), named AS (
  {' UNION ALL '.join(f"SELECT id, '{c}' AS attribute, CAST({c} AS DOUBLE) AS x FROM complete" for c in _MEASURES)}
), ranks AS (
  SELECT id, attribute,
         rank() OVER (PARTITION BY attribute ORDER BY x) + (count(*) OVER (PARTITION BY attribute, x) - 1) / 2.0e0 AS r
  FROM named
)
SELECT a.attribute, b.attribute AS other_attribute,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS rho
FROM ranks a JOIN ranks b ON a.id = b.id AND a.attribute < b.attribute GROUP BY ALL"""
