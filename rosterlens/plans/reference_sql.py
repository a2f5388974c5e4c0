"""Reference SQL for the roster queries, written for DuckDB.

Each constant states, in plain SQL over the views ``players``,
``roster_updates`` and ``positions``, what the query of the same name
returns. The tests run both and compare. Queries whose result is not
fixed by their inputs (the k-means fits) have none; their tests check the
laws of the fit instead.
"""

from __future__ import annotations

KEPT = "player_id, name, age, nationality, overall, potential, club, value, position"
PREPARED_COLS = KEPT + ", age_scaled, overall_scaled, potential_scaled, value_scaled"
PLAIN_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"


def _number(text: str, factor: int) -> str:
    scaled = f"TRY_CAST({text} AS DECIMAL(38,6))" + (f" * {factor}" if factor != 1 else "")
    return f"CASE WHEN regexp_full_match({text}, '{PLAIN_DECIMAL}') THEN CAST({scaled} AS DOUBLE) END"


def _amount(stripped: str, keep_plain: bool) -> str:
    """Euros of a euro-free money text: M and K suffixes, optionally plain numbers."""
    plain = f" ELSE {_number(stripped, 1)}" if keep_plain else ""
    return (
        f"CASE WHEN suffix({stripped}, 'M') THEN {_number(f'replace({stripped}, ' + chr(39) + 'M' + chr(39) + ', ' + chr(39) + chr(39) + ')', 1000000)}"
        f" WHEN suffix({stripped}, 'K') THEN {_number(f'replace({stripped}, ' + chr(39) + 'K' + chr(39) + ', ' + chr(39) + chr(39) + ')', 1000)}"
        f"{plain} END"
    )


def _strip(col: str) -> str:
    return f"replace({col}, '€', '')"


def _scaled(c: str) -> str:
    lo, hi = f"b.{c}_min", f"b.{c}_max"
    return (
        f"CASE WHEN n.{c} IS NULL OR {lo} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.5e0 "
        f"ELSE floor((CAST(n.{c} AS DOUBLE) - CAST({lo} AS DOUBLE)) * 1e4 / "
        f"(CAST({hi} AS DOUBLE) - CAST({lo} AS DOUBLE)) + 0.5e0) / 1e4 END AS {c}_scaled"
    )


def _prepare_ctes(source: str = "players") -> str:
    """CTEs kept, normalized, bounds, scaled and prepared over ``source``."""
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in PREPARED_COLS.split(", "))
    return f"""
kept AS (SELECT {KEPT} FROM {source}),
normalized AS (
  SELECT player_id, name, age, nationality, overall, potential, club,
         {_amount('s', False)} AS value, position
  FROM (SELECT *, {_strip('value')} AS s FROM kept)
  WHERE suffix(s, 'M') OR suffix(s, 'K')
),
bounds AS (
  SELECT min(age) AS age_min, max(age) AS age_max, min(overall) AS overall_min, max(overall) AS overall_max,
         min(potential) AS potential_min, max(potential) AS potential_max,
         min(value) AS value_min, max(value) AS value_max
  FROM normalized
),
scaled AS (
  SELECT n.*, {_scaled('age')}, {_scaled('overall')}, {_scaled('potential')}, {_scaled('value')}
  FROM normalized n CROSS JOIN bounds b
),
prepared AS (SELECT * FROM scaled WHERE {not_null})"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _ranked(direction: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT {PREPARED_COLS},
           CAST(rank() OVER (PARTITION BY position ORDER BY overall {direction}) AS INTEGER) AS rank
    FROM prepared) WHERE rank <= 10
)"""


def _means(cohort: str) -> str:
    return (
        f"SELECT position, CAST(count(*) AS BIGINT) AS cohort_size, avg(value) AS avg_value, "
        f"avg(CAST(overall AS DOUBLE)) AS avg_overall FROM {cohort} GROUP BY position"
    )


GRID = [(0.1, 0.1), (0.1, 0.5), (0.1, 0.9), (0.5, 0.1), (0.5, 0.5), (0.5, 0.9), (0.9, 0.1), (0.9, 0.5), (0.9, 0.9)]


def _grid_assign(source: str, keep: str) -> str:
    ds = [
        f"(overall_scaled - CAST({x} AS DOUBLE)) * (overall_scaled - CAST({x} AS DOUBLE)) + "
        f"(value_scaled - CAST({y} AS DOUBLE)) * (value_scaled - CAST({y} AS DOUBLE)) AS d{i}"
        for i, (x, y) in enumerate(GRID)
    ]
    least = "least(" + ", ".join(f"d{i}" for i in range(9)) + ")"
    pick = "CASE " + " ".join(f"WHEN d{i} = {least} THEN {i}" for i in range(9)) + " END"
    return f"""
dists AS (SELECT {keep}, {', '.join(ds)} FROM {source}),
assigned AS (SELECT {keep}, CAST({pick} AS INTEGER) AS prediction, {least} AS dist2 FROM dists)"""


_CORR = """
corr AS (
  {parts}
)"""


def _r(x: str) -> str:
    sxx = f"regr_sxx(value_scaled, {x})"
    syy = f"regr_syy(value_scaled, {x})"
    sxy = f"regr_sxy(value_scaled, {x})"
    return (
        f"CASE WHEN {sxx} * {syy} > 0 THEN greatest(-1.0e0, least(1.0e0, {sxy} / sqrt({sxx} * {syy}))) END"
    )


CORR_CTE = _CORR.format(
    parts=" UNION ALL ".join(
        f"SELECT '{f}' AS feature, {_r(f + '_scaled')} AS r FROM prepared" for f in ("overall", "age", "potential")
    )
)
STRONGEST_CTE = """
strongest AS (
  SELECT * FROM (SELECT feature, r FROM corr WHERE r IS NOT NULL ORDER BY r DESC, feature LIMIT 1)
  UNION ALL SELECT NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM corr WHERE r IS NOT NULL)
)"""

LATEST_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY scraped_at DESC, update_id DESC) AS rn
    FROM roster_updates) WHERE rn = 1
)"""

# Of two different rows with the greatest row_index, the one greatest field by field wins.
CURRENT_CTE = """
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT player_id, name, nationality, age, overall, potential, value, wage, release_clause, club, position,
           row_number() OVER (PARTITION BY player_id ORDER BY row_index DESC, name DESC NULLS LAST,
             nationality DESC NULLS LAST, age DESC NULLS LAST, overall DESC NULLS LAST, potential DESC NULLS LAST,
             value DESC NULLS LAST, wage DESC NULLS LAST, release_clause DESC NULLS LAST, club DESC NULLS LAST,
             position DESC NULLS LAST) AS rn
    FROM players) WHERE rn = 1
),""" + LATEST_CTE + """,
current_roster AS (
  SELECT coalesce(b.player_id, l.player_id) AS player_id, b.name, b.nationality,
         CASE WHEN l.player_id IS NOT NULL THEN l.age ELSE b.age END AS age,
         CASE WHEN l.player_id IS NOT NULL THEN l.overall ELSE b.overall END AS overall,
         CASE WHEN l.player_id IS NOT NULL THEN l.potential ELSE b.potential END AS potential,
         CASE WHEN l.player_id IS NOT NULL THEN l.value ELSE b.value END AS value,
         CASE WHEN l.player_id IS NOT NULL THEN l.wage ELSE b.wage END AS wage,
         CASE WHEN l.player_id IS NOT NULL THEN l.release_clause ELSE b.release_clause END AS release_clause,
         CASE WHEN l.player_id IS NOT NULL THEN l.club ELSE b.club END AS club,
         CASE WHEN l.player_id IS NOT NULL THEN l.position ELSE b.position END AS position,
         l.update_id AS last_update_id, CAST(l.scraped_at AS TIMESTAMP) AS last_scraped_at
  FROM base b FULL OUTER JOIN latest l ON b.player_id = l.player_id
)"""

# ---------------------------------------------------------------- cleaning

DROP_UNUSED_COLUMNS = f"SELECT {KEPT} FROM players"

STRIP_CURRENCY_SYMBOLS = f"SELECT row_index, player_id, {_strip('value')} AS value FROM players"

MILLIONS_ROWS = (
    "SELECT player_id, name, age, nationality, overall, potential, club, s AS value, position "
    f"FROM (SELECT *, {_strip('value')} AS s FROM players) WHERE suffix(s, 'M')"
)
THOUSANDS_ROWS = MILLIONS_ROWS.replace("suffix(s, 'M')", "suffix(s, 'K')")
SUFFIX_ROWS_UNION = f"{MILLIONS_ROWS} UNION ALL {THOUSANDS_ROWS}"

NORMALIZE_VALUES = _with(_prepare_ctes()) + f"\nSELECT {KEPT} FROM normalized"

NORMALIZE_VALUES_KEEP_PLAIN = (
    "SELECT player_id, name, age, nationality, overall, potential, club, "
    f"{_amount('s', True)} AS value, position FROM (SELECT *, {_strip('value')} AS s FROM players)"
)

NORMALIZE_MONEY_COLUMNS = (
    f"SELECT row_index, player_id, {_amount(_strip('value'), True)} AS value_eur, "
    f"{_amount(_strip('wage'), True)} AS wage_eur, "
    f"{_amount(_strip('release_clause'), True)} AS release_clause_eur FROM players"
)

VALUE_REJECTS = f"""
SELECT row_index, player_id, value, reason FROM (
  SELECT row_index, player_id, value,
         CASE WHEN value IS NULL THEN 'missing'
              WHEN NOT (suffix(s, 'M') OR suffix(s, 'K')) THEN 'no_suffix'
              WHEN ({_amount('s', False)}) IS NULL THEN 'unparsable' END AS reason
  FROM (SELECT *, {_strip('value')} AS s FROM players)
) WHERE reason IS NOT NULL"""

QUARANTINE_UNKNOWN_POSITIONS = """
SELECT row_index, player_id, position,
       CASE WHEN position IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM players p
WHERE position IS NULL OR NOT EXISTS (SELECT 1 FROM positions k WHERE k.position = p.position)"""

DROP_INCOMPLETE_ROWS = (
    f"SELECT {KEPT} FROM players WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in KEPT.split(", "))
)

# ---------------------------------------------------------------- features

MINMAX_SCALE_COLUMNS = _with(_prepare_ctes()) + f"\nSELECT {PREPARED_COLS} FROM scaled"

COLUMN_BOUNDS = _with(_prepare_ctes()) + "\nSELECT * FROM bounds"

PREPARE_ROSTER = _with(_prepare_ctes()) + f"\nSELECT {PREPARED_COLS} FROM prepared"

ASSEMBLE_FEATURES = _with(_prepare_ctes()) + "\nSELECT player_id, position, [overall_scaled, value_scaled] AS features FROM prepared"

VECTOR_COMPONENT = _with(_prepare_ctes()) + "\nSELECT player_id, position, overall_scaled, value_scaled FROM prepared"

# ---------------------------------------------------------------- ranking

TOP_RANKED_BY_POSITION = _with(_prepare_ctes(), _ranked("DESC", "top")) + "\nSELECT * FROM top"
BOTTOM_RANKED_BY_POSITION = _with(_prepare_ctes(), _ranked("ASC", "bottom")) + "\nSELECT * FROM bottom"
TOP_COHORT_MEANS = _with(_prepare_ctes(), _ranked("DESC", "top")) + "\n" + _means("top")
BOTTOM_COHORT_MEANS = _with(_prepare_ctes(), _ranked("ASC", "bottom")) + "\n" + _means("bottom")

COHORT_GAP_BY_POSITION = (
    _with(_prepare_ctes(), _ranked("DESC", "top"), _ranked("ASC", "bottom"))
    + f"""
, t AS ({_means('top')}), b AS ({_means('bottom')})
SELECT coalesce(t.position, b.position) AS position,
       t.cohort_size AS top_size, t.avg_value AS top_avg_value, t.avg_overall AS top_avg_overall,
       b.cohort_size AS bottom_size, b.avg_value AS bottom_avg_value, b.avg_overall AS bottom_avg_overall
FROM t FULL OUTER JOIN b ON t.position = b.position"""
)

LINE_COHORT_MEANS = (
    _with(_prepare_ctes(), _ranked("DESC", "top"), _ranked("ASC", "bottom"))
    + """
, t AS (SELECT k.line, CAST(count(*) AS BIGINT) AS top_size, avg(c.value) AS top_avg_value,
               avg(CAST(c.overall AS DOUBLE)) AS top_avg_overall
        FROM top c JOIN positions k ON c.position = k.position GROUP BY k.line),
  b AS (SELECT k.line, CAST(count(*) AS BIGINT) AS bottom_size, avg(c.value) AS bottom_avg_value,
               avg(CAST(c.overall AS DOUBLE)) AS bottom_avg_overall
        FROM bottom c JOIN positions k ON c.position = k.position GROUP BY k.line)
SELECT coalesce(t.line, b.line) AS line, t.top_size, t.top_avg_value, t.top_avg_overall,
       b.bottom_size, b.bottom_avg_value, b.bottom_avg_overall
FROM t FULL OUTER JOIN b ON t.line = b.line"""
)

GROWTH_PROSPECTS_BY_POSITION = _with(_prepare_ctes()) + """
, grown AS (
  SELECT * FROM (
    SELECT position, age, value, potential - overall AS growth,
           rank() OVER (PARTITION BY position ORDER BY potential - overall DESC) AS rnk
    FROM prepared) WHERE rnk <= 10
)
SELECT position, CAST(count(*) AS BIGINT) AS prospects, avg(CAST(growth AS DOUBLE)) AS avg_growth,
       avg(CAST(age AS DOUBLE)) AS avg_age, avg(value) AS avg_value
FROM grown GROUP BY position"""

UNDERVALUED_BY_POSITION = _with(_prepare_ctes()) + """
, strong AS (
  SELECT * FROM (
    SELECT *, rank() OVER (PARTITION BY position ORDER BY overall DESC) - 1 AS ahead,
           count(*) OVER (PARTITION BY position) AS total
    FROM prepared) WHERE ahead < total * 0.25e0
), cheap AS (
  SELECT *, CAST(rank() OVER (PARTITION BY position ORDER BY value ASC) AS INTEGER) AS value_rank FROM strong
)
SELECT player_id, name, age, club, position, overall, potential, value, value_rank FROM cheap WHERE value_rank <= 10"""

_PREVIEW_RANKED_ORDER = (
    "position, rank, player_id, name, age, nationality, overall, potential, club, value, "
    "age_scaled, overall_scaled, potential_scaled, value_scaled"
)
PREVIEW_TOP_RANKED = TOP_RANKED_BY_POSITION + f" ORDER BY {_PREVIEW_RANKED_ORDER} LIMIT 1000"
PREVIEW_BOTTOM_RANKED = BOTTOM_RANKED_BY_POSITION + f" ORDER BY {_PREVIEW_RANKED_ORDER} LIMIT 1000"
PREVIEW_PREPARED = PREPARE_ROSTER + f" ORDER BY {PREPARED_COLS} LIMIT 5"

# ---------------------------------------------------------------- statistics

TARGET_CORRELATIONS = _with(_prepare_ctes(), CORR_CTE) + "\nSELECT feature, r FROM corr"
STRONGEST_CORRELATION = _with(_prepare_ctes(), CORR_CTE, STRONGEST_CTE) + "\nSELECT feature, r FROM strongest"
VALUE_CORRELATION_REPORT = (
    _with(_prepare_ctes(), CORR_CTE, STRONGEST_CTE)
    + "\nSELECT c.feature, c.r, coalesce(c.feature = s.feature, false) AS strongest FROM corr c CROSS JOIN strongest s"
)

VALUE_BY_CLUB = _with(_prepare_ctes(), _ranked("DESC", "top")) + """
, squad AS (SELECT club, count(*) AS players, sum(value) AS total_value, avg(value) AS avg_value,
                   avg(CAST(overall AS DOUBLE)) AS avg_overall FROM prepared GROUP BY club),
  stars AS (SELECT club, count(*) AS n FROM top GROUP BY club)
SELECT s.club, CAST(s.players AS BIGINT) AS players, s.total_value, s.avg_value, s.avg_overall,
       CAST(coalesce(t.n, 0) AS BIGINT) AS top_cohort_players
FROM squad s LEFT JOIN stars t ON s.club = t.club"""

AVG_VALUE_BY_AGE = _with(_prepare_ctes()) + "\nSELECT age, avg(value) AS avg_value FROM prepared GROUP BY age"
AVG_OVERALL_BY_AGE = (
    _with(_prepare_ctes()) + "\nSELECT age, avg(CAST(overall AS DOUBLE)) AS avg_overall FROM prepared GROUP BY age"
)
AGE_TREND_REPORT = _with(_prepare_ctes()) + (
    "\nSELECT age, CAST(count(*) AS BIGINT) AS players, avg(value) AS avg_value, "
    "avg(CAST(overall AS DOUBLE)) AS avg_overall FROM prepared GROUP BY age"
)

# ---------------------------------------------------------------- chart data

SCATTER_POINTS = _with(_prepare_ctes()) + (
    "\nSELECT overall, value, CAST(count(*) AS BIGINT) AS n FROM prepared GROUP BY overall, value"
)
SCATTER_GRID = _with(_prepare_ctes()) + """
SELECT CAST(floor(CAST(overall AS DOUBLE) / 5) * 5 AS INTEGER) AS overall_from,
       CAST(floor(value / 30000000) * 30000000 AS DOUBLE) AS value_from,
       CAST(count(*) AS BIGINT) AS n
FROM prepared GROUP BY 1, 2"""

# ---------------------------------------------------------------- fixed grid centres

ASSIGN_FIXED_CENTERS = _with(
    _prepare_ctes(), _grid_assign("prepared", "player_id, position, overall_scaled, value_scaled")
) + "\nSELECT player_id, position, overall_scaled, value_scaled, prediction FROM assigned"

FIXED_CENTERS_COST = _with(
    _prepare_ctes(), _grid_assign("prepared", "player_id")
) + "\nSELECT coalesce(sum(dist2), 0.0e0) AS cost FROM assigned"

_GRID_VALUES = ", ".join(f"({i}, CAST({x} AS DOUBLE), CAST({y} AS DOUBLE))" for i, (x, y) in enumerate(GRID))
FIXED_CLUSTER_SIZES = _with(_prepare_ctes(), _grid_assign("prepared", "player_id")) + f"""
, centers(prediction, overall_scaled, value_scaled) AS (VALUES {_GRID_VALUES}),
sizes AS (SELECT prediction, count(*) AS members, sum(dist2) AS cost FROM assigned GROUP BY prediction)
SELECT CAST(c.prediction AS INTEGER) AS prediction, c.overall_scaled, c.value_scaled,
       CAST(coalesce(s.members, 0) AS BIGINT) AS members, coalesce(s.cost, 0.0e0) AS cost
FROM centers c LEFT JOIN sizes s ON c.prediction = s.prediction"""

CLUSTER_POINTS_FIXED = _with(
    _prepare_ctes(), _ranked("DESC", "top"), _grid_assign("top", "overall, value, position, overall_scaled, value_scaled")
) + "\nSELECT overall, value, prediction, position FROM assigned"

CLUSTER_MEMBERS_FIXED = _with(
    _prepare_ctes(), _ranked("DESC", "top"), _grid_assign("top", "overall, value, position, overall_scaled, value_scaled")
) + """
SELECT CAST(floor(((prediction + 8) % 9) / 3) AS INTEGER) + 1 AS figure,
       CAST(((prediction + 8) % 9) % 3 AS INTEGER) + 2 AS panel,
       prediction, overall, value, position
FROM assigned"""

# ---------------------------------------------------------------- duplicates and updates

ROSTER_DUPLICATE_REPORT = """
WITH copies AS (SELECT *, count(*) AS n FROM players GROUP BY ALL)
SELECT player_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM copies GROUP BY player_id HAVING sum(n) > 1"""

_UPDATE_COLS = (
    "update_id, player_id, CAST(scraped_at AS TIMESTAMP) AS scraped_at, CAST(received_at AS TIMESTAMP) AS received_at, "
    "age, overall, potential, value, wage, release_clause, club, position"
)
DEDUPE_ROSTER_UPDATES = f"SELECT DISTINCT {_UPDATE_COLS} FROM roster_updates"
LATEST_UPDATE_PER_PLAYER = _with(LATEST_CTE) + f"\nSELECT {_UPDATE_COLS} FROM latest"
APPLY_ROSTER_UPDATES = _with(CURRENT_CTE) + "\nSELECT * FROM current_roster"
CURRENT_TOP_COHORT_MEANS = (
    _with(CURRENT_CTE, _prepare_ctes("current_roster"), _ranked("DESC", "top")) + "\n" + _means("top")
)

# ---------------------------------------------------------------- streams (final results)

STREAM_NORMALIZE_VALUES = NORMALIZE_VALUES
STREAM_AGE_PROFILE = AGE_TREND_REPORT
STREAM_LATEST_VALUES = _with(LATEST_CTE) + (
    "\nSELECT player_id, update_id, CAST(scraped_at AS TIMESTAMP) AS scraped_at, value, "
    f"{_amount(_strip('value'), True)} AS value_eur FROM latest"
)
STREAM_TOP_RANKED_BY_POSITION = _with(_prepare_ctes(), _ranked("DESC", "top")) + f"\nSELECT {KEPT}, rank FROM top"

CSV_SCAN = "SELECT * FROM players"

# ---------------------------------------------------------------- reports with side outputs

BEST_BY_POSITION_REPORT = TOP_COHORT_MEANS
LEAST_WORTHY_BY_POSITION_REPORT = BOTTOM_COHORT_MEANS
