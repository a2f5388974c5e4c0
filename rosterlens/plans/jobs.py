"""Roster jobs: each takes a session and the folder holding the tables.

Every function reads ``players`` (and where stated ``roster_updates`` or
``positions``) from ``root`` and returns a DataFrame. Plain analyses are
lazy plans over the scan; the report jobs also write their results as
committed tables in the shared folder (see :mod:`rosterlens.sources.tables`)
and return them read back, so a rerun over the same input reuses them.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators import chart_data, cleaning, cluster_choice, clustering, features, lookup, quality, ranking, updates
from rosterlens.plans import roster
from rosterlens.sources import file_bounds, tables
from rosterlens.sources.readers import read_players, read_positions, read_roster_updates, table_path
from rosterlens.sources.schemas import PLAYERS_COLUMNS, PLAYERS_SCHEMA, ROSTER_UPDATES_COLUMNS


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return roster.drop_unused(read_players(spark, root))


def _normalized(spark: SparkSession, root: str) -> DataFrame:
    return roster.normalize_values(_kept(spark, root))


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    return roster.prepare_roster(read_players(spark, root))


def _complete(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the prepared roster without scaled columns, which cost a scan of their own."""
    return roster.complete_rows(_kept(spark, root))


def _version(spark: SparkSession, root: str, names: list[str], *params: object) -> str:
    return tables.fingerprint(spark, [table_path(root, n) for n in names], *params)


# ---------------------------------------------------------------- cleaning


def drop_unused_columns(spark: SparkSession, root: str) -> DataFrame:
    """The nine analysed columns of every roster row."""
    return _kept(spark, root)


def strip_currency_symbols(spark: SparkSession, root: str) -> DataFrame:
    """``(row_index, player_id, value)`` with every euro sign removed from value."""
    players = read_players(spark, root).select("row_index", "player_id", "value")
    return cleaning.strip_symbols(players, "value")


def _suffix_rows(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    return cleaning.filter_suffix(cleaning.strip_symbols(_kept(spark, root), "value"), "value", suffix)


def millions_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose symbol-free value ends with ``M``; value is that stripped text."""
    return _suffix_rows(spark, root, "M")


def thousands_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose symbol-free value ends with ``K``; value is that stripped text."""
    return _suffix_rows(spark, root, "K")


def suffix_rows_union(spark: SparkSession, root: str) -> DataFrame:
    """Millions rows and thousands rows together, duplicates kept."""
    return cleaning.union_all(millions_rows(spark, root), thousands_rows(spark, root))


def normalize_values(spark: SparkSession, root: str) -> DataFrame:
    """Nine columns with value in euros; rows without an M or K suffix dropped."""
    return _normalized(spark, root)


def normalize_values_keep_plain(spark: SparkSession, root: str) -> DataFrame:
    """Nine columns with value in euros; unsuffixed amounts at face value, every row kept."""
    return roster.normalize_values(_kept(spark, root), keep_plain=True)


def normalize_money_columns(spark: SparkSession, root: str) -> DataFrame:
    """Value, wage and release clause of every row parsed into euros."""
    players = read_players(spark, root)
    parsed = cleaning.parse_money_columns(
        players, {"value": "value_eur", "wage": "wage_eur", "release_clause": "release_clause_eur"}
    )
    return parsed.select("row_index", "player_id", "value_eur", "wage_eur", "release_clause_eur")


def value_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose value gives no euro amount, with the reason; written to a quarantine table."""
    def build() -> DataFrame:
        return cleaning.amount_rejects(read_players(spark, root), "value", ["row_index", "player_id", "value"])

    out = tables.job_dir(spark, "value_rejects", root)
    df, _ = tables.commit_table(spark, build, out, _version(spark, root, ["players"], "value_rejects"))
    return df


def split_by_known_position(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Write ``quarantined`` rows (position missing or unknown, with the reason) and
    ``known`` rows (every players row with a known position, unchanged)."""
    out = tables.job_dir(spark, "quarantine_unknown_positions", root, table_path(root, "positions"))
    version = _version(spark, root, ["players", "positions"], "positions")
    players, positions = read_players(spark, root), read_positions(spark, root)
    quarantined, _ = tables.commit_table(
        spark,
        lambda: lookup.unmatched_reason(players, "position", positions, "position", ["row_index", "player_id", "position"]),
        f"{out}/quarantined",
        version,
    )
    known, _ = tables.commit_table(
        spark, lambda: lookup.matched_rows(players, "position", positions, "position"), f"{out}/known", version
    )
    return {"quarantined": quarantined, "known": known}


def quarantine_unknown_positions(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose position is missing or unknown, with the reason; known rows are written apart."""
    return split_by_known_position(spark, root)["quarantined"]


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows (value still text) with no null in any of the nine columns."""
    return cleaning.drop_incomplete(_kept(spark, root))


# ---------------------------------------------------------------- features


def minmax_scale_columns(spark: SparkSession, root: str) -> DataFrame:
    """Normalised rows plus age, overall, potential and value scaled to [0, 1]."""
    return features.minmax_scale(_normalized(spark, root), roster.SCALED_SOURCES)


def column_bounds(spark: SparkSession, root: str) -> DataFrame:
    """One row of extrema of age, overall, potential and value over normalised rows."""
    return features.column_bounds(_normalized(spark, root), roster.SCALED_SOURCES)


def prepared_table(spark: SparkSession, root: str) -> DataFrame:
    """The prepared roster, written once per input to the shared folder and read back."""
    out = tables.job_dir(spark, "prepare_roster", root)
    df, _ = tables.commit_table(
        spark, lambda: _prepared(spark, root), out, _version(spark, root, ["players"], "prepare_roster")
    )
    return df


def prepare_roster(spark: SparkSession, root: str) -> DataFrame:
    """Prune, parse, scale and drop incomplete rows; writes the prepared roster table."""
    return prepared_table(spark, root)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """``(player_id, position, features)``: scaled rating and scaled value as an array."""
    return features.assemble_features(_prepared(spark, root), roster.CLUSTER_COLUMNS, keep=["player_id", "position"])


def vector_component(spark: SparkSession, root: str) -> DataFrame:
    """Scaled rating and value read back out of MLlib feature vectors, natively.

    Packs each prepared row's features as an MLlib vector (as a k-means
    pipeline hands them over) and takes components 0 and 1 back, rounded to
    four decimals, with no Python UDF.
    """
    packed = features.assemble_features(_prepared(spark, root), roster.CLUSTER_COLUMNS, keep=["player_id", "position"])
    vectors = packed.withColumn("features", array_to_vector("features"))
    out = features.vector_component(vectors, "features", 0, out="overall_scaled")
    out = features.vector_component(out, "features", 1, out="value_scaled")
    return out.select("player_id", "position", "overall_scaled", "value_scaled")


# ---------------------------------------------------------------- ranking


def top_ranked_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Each position's ten best-rated prepared rows, ties kept, with their rank."""
    return roster.top_ranked(_prepared(spark, root))


def bottom_ranked_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Each position's ten lowest-rated prepared rows (least worthy), ties kept, with their rank."""
    return roster.bottom_ranked(_prepared(spark, root))


def top_cohort_means(spark: SparkSession, root: str) -> DataFrame:
    """Per position: size, mean value and mean rating of the best cohort."""
    return roster.cohort_means(roster.top_ranked(_complete(spark, root)))


def bottom_cohort_means(spark: SparkSession, root: str) -> DataFrame:
    """Per position: size, mean value and mean rating of the least worthy cohort."""
    return roster.cohort_means(roster.bottom_ranked(_complete(spark, root)))


def _cohort_report(spark: SparkSession, root: str, job: str, descending: bool) -> DataFrame:
    prepared = prepared_table(spark, root)
    out = tables.job_dir(spark, job, root)
    version = _version(spark, root, ["players"], job, roster.COHORT_N)
    rank = roster.top_ranked if descending else roster.bottom_ranked
    cohort, _ = tables.commit_table(spark, lambda: rank(prepared), f"{out}/cohort", version)
    means, _ = tables.commit_table(spark, lambda: roster.cohort_means(cohort), f"{out}/means", version)
    return means


def best_by_position_report(spark: SparkSession, root: str) -> DataFrame:
    """Per position, size and means of the top ten (ties kept); writes cohort rows and means."""
    return _cohort_report(spark, root, "best_by_position_report", True)


def least_worthy_by_position_report(spark: SparkSession, root: str) -> DataFrame:
    """Per position, size and means of the lowest-rated ten (ties kept); writes cohort rows and means."""
    return _cohort_report(spark, root, "least_worthy_by_position_report", False)


def cohort_gap_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Best and least worthy cohorts of each position side by side."""
    return roster.cohort_gap(_complete(spark, root))


def line_cohort_means(spark: SparkSession, root: str) -> DataFrame:
    """Best and least worthy cohorts summarised per playing line."""
    return roster.line_cohort_means(_complete(spark, root), read_positions(spark, root))


def growth_prospects_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Per position: the ten players with most room to grow, and their mean growth, age and value."""
    return roster.growth_prospects(_complete(spark, root))


def undervalued_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Per position, the ten cheapest players among its top-rated quarter, ties kept."""
    return roster.undervalued(_complete(spark, root))


def preview_top_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The first 1000 rows of the best cohorts by position, rank, id, then every column."""
    return ranking.preview(roster.top_ranked(_prepared(spark, root)), 1000, roster.PREVIEW_ORDER_RANKED)


def preview_bottom_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The first 1000 rows of the least worthy cohorts by position, rank, id, then every column."""
    return ranking.preview(roster.bottom_ranked(_prepared(spark, root)), 1000, roster.PREVIEW_ORDER_RANKED)


def preview_prepared(spark: SparkSession, root: str) -> DataFrame:
    """The first five prepared rows by id, then every column: a look at the cleaned table."""
    return ranking.preview(_prepared(spark, root), 5, roster.PREVIEW_ORDER_PREPARED)


# ---------------------------------------------------------------- statistics


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of scaled rating, age and potential, each with scaled value."""
    return roster.value_correlations(_prepared(spark, root))


def strongest_correlation(spark: SparkSession, root: str) -> DataFrame:
    """The feature with the largest signed correlation with scaled value."""
    return roster.strongest_value_correlation(_prepared(spark, root))


def value_correlation_report(spark: SparkSession, root: str) -> DataFrame:
    """Every correlation with value and which is strongest; writes the correlation table."""
    prepared = prepared_table(spark, root)
    out = tables.job_dir(spark, "value_correlation_report", root)
    version = _version(spark, root, ["players"], "value_correlation_report")
    df, _ = tables.commit_table(spark, lambda: roster.value_correlation_report(prepared), out, version)
    return df


def value_by_club(spark: SparkSession, root: str) -> DataFrame:
    """Squad size, total and mean market value, mean rating and best-cohort members per club."""
    return roster.value_by_club(_complete(spark, root))


def avg_value_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean market value in euros per age over the prepared rows."""
    return roster.age_profile(_complete(spark, root)).select("age", "avg_value")


def avg_overall_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per age over the prepared rows."""
    return roster.age_profile(_complete(spark, root)).select("age", "avg_overall")


def age_trend_report(spark: SparkSession, root: str) -> DataFrame:
    """Players, mean value and mean rating per age; writes the age table."""
    prepared = prepared_table(spark, root)
    out = tables.job_dir(spark, "age_trend_report", root)
    version = _version(spark, root, ["players"], "age_trend_report")
    df, _ = tables.commit_table(spark, lambda: roster.age_profile(prepared), out, version)
    return df


# ---------------------------------------------------------------- chart data


def scatter_points(spark: SparkSession, root: str) -> DataFrame:
    """Rating against value: how many prepared rows sit at each exact point."""
    return roster.scatter_points(_complete(spark, root))


def scatter_grid(spark: SparkSession, root: str) -> DataFrame:
    """Rating against value in cells of 5 rating points by 30 million euros."""
    return roster.scatter_grid(_complete(spark, root))


# ---------------------------------------------------------------- fixed grid centres


def assign_fixed_centers(spark: SparkSession, root: str) -> DataFrame:
    """Prepared rows labelled with the nearest of the nine fixed grid centres."""
    return roster.assign_grid_centers(_prepared(spark, root)).select(
        "player_id", "position", "overall_scaled", "value_scaled", "prediction"
    )


def fixed_centers_cost(spark: SparkSession, root: str) -> DataFrame:
    """Sum of squared distances from prepared rows to their nearest grid centre."""
    return clustering.cluster_cost(roster.assign_grid_centers(_prepared(spark, root)))


def fixed_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Members and cost of each grid centre, empty ones included."""
    assigned = roster.assign_grid_centers(_prepared(spark, root))
    return clustering.cluster_summary(assigned, roster.GRID_CENTERS, roster.CLUSTER_COLUMNS)


def cluster_points_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Best-cohort rows in original units, labelled with their nearest grid centre."""
    cohort = roster.top_ranked(_prepared(spark, root))
    return roster.cluster_points(roster.assign_grid_centers(cohort))


def cluster_members_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Best-cohort rows by grid centre, laid out by figure and panel."""
    cohort = roster.top_ranked(_prepared(spark, root))
    return roster.cluster_members(roster.cluster_points(roster.assign_grid_centers(cohort)))


# ---------------------------------------------------------------- k-means segments


def _top_cohort(prepared: DataFrame) -> DataFrame:
    """The top cohort, checkpointed: the fit reads it many times and labelling once more."""
    return roster.top_ranked(prepared).checkpoint()


def _segmented_cohort(spark: SparkSession, root: str):
    cohort = _top_cohort(_prepared(spark, root))
    centers = roster.fit_segments(cohort)
    return roster.label_segments(cohort, centers), centers


SEGMENT_COLUMNS = [
    "player_id", "position", "overall", "value", "overall_scaled", "value_scaled", "rank",
    "prediction", "center_overall_scaled", "center_value_scaled",
]


def kmeans_centers(spark: SparkSession, root: str) -> DataFrame:
    """Nine centres fitted on the top cohort, with members and cost."""
    labelled, centers = _segmented_cohort(spark, root)
    return clustering.cluster_summary(labelled, centers, roster.CLUSTER_COLUMNS)


def kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Top-cohort rows labelled with their fitted cluster and its centre."""
    labelled, _ = _segmented_cohort(spark, root)
    return labelled.select(*SEGMENT_COLUMNS)


def preview_segments(spark: SparkSession, root: str) -> DataFrame:
    """The first 500 labelled top-cohort rows by cluster, position, rank and id: a look at the segments."""
    labelled, _ = _segmented_cohort(spark, root)
    order = ["prediction", "position", "rank", "player_id"] + [
        c for c in SEGMENT_COLUMNS if c not in ("prediction", "position", "rank", "player_id")
    ]
    return ranking.preview(labelled.select(*SEGMENT_COLUMNS), 500, order)


def kmeans_cost(spark: SparkSession, root: str) -> DataFrame:
    """Within-set sum of squared errors of the top-cohort fit."""
    labelled, _ = _segmented_cohort(spark, root)
    return clustering.cluster_cost(labelled)


def cluster_points(spark: SparkSession, root: str) -> DataFrame:
    """Best-cohort rows in original units with their fitted cluster."""
    labelled, _ = _segmented_cohort(spark, root)
    return roster.cluster_points(labelled)


def cluster_members(spark: SparkSession, root: str) -> DataFrame:
    """Best-cohort rows by fitted cluster, laid out by figure and panel."""
    labelled, _ = _segmented_cohort(spark, root)
    return roster.cluster_members(roster.cluster_points(labelled))


def top_cohort_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Fit once on the top cohort and write centres, cost and labelled rows.

    Restartable: finished outputs are reused, and the labelled rows of a
    resumed run use the centres already written, so all three agree.
    """
    prepared = prepared_table(spark, root)
    out = tables.job_dir(spark, "top_cohort_segmentation", root)
    version = _version(spark, root, ["players"], "top_cohort_segmentation", roster.CLUSTER_K, roster.CLUSTER_SEED)
    return segment_top_cohort(spark, prepared, out, version)["rows"]


def segment_top_cohort(
    spark: SparkSession, prepared: DataFrame, out: str, version: str, cohort: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Rank (unless the committed ``cohort`` is given), fit, label; commit ``centers``,
    ``cost`` and ``rows`` (and the ranked ``cohort``) under ``out``. ``reused`` says which
    outputs an earlier run had already finished."""
    if cohort is None:
        cohort, _ = tables.commit_table(spark, lambda: roster.top_ranked(prepared), f"{out}/cohort", version)
    state: dict[str, list] = {}

    def centers() -> list:
        if "c" not in state:
            state["c"] = roster.fit_segments(cohort)
        return state["c"]

    def labelled() -> DataFrame:
        return roster.label_segments(cohort, centers())

    reused: dict[str, bool] = {}
    centers_df, reused["centers"] = tables.commit_table(
        spark, lambda: clustering.cluster_summary(labelled(), centers(), roster.CLUSTER_COLUMNS), f"{out}/centers", version
    )
    if "c" not in state:
        rows = centers_df.orderBy("prediction").collect()
        state["c"] = [tuple(float(r[c]) for c in roster.CLUSTER_COLUMNS) for r in rows]
    cost, reused["cost"] = tables.commit_table(spark, lambda: clustering.cluster_cost(labelled()), f"{out}/cost", version)
    rows, reused["rows"] = tables.commit_table(
        spark, lambda: labelled().select(*SEGMENT_COLUMNS), f"{out}/rows", version
    )
    return {"cohort": cohort, "centers": centers_df, "cost": cost, "rows": rows, "reused": reused}


def segment_by_strongest_feature(spark: SparkSession, root: str) -> DataFrame:
    """Cluster the top cohort on (strongest correlate of value, scaled value)."""
    prepared = _prepared(spark, root)
    best = roster.strongest_value_correlation(prepared).first()
    schema = (
        "player_id bigint, position string, feature string, x double, value_scaled double, "
        "prediction int, center_x double, center_value_scaled double"
    )
    if best is None or best["feature"] is None:
        return spark.createDataFrame([], schema)
    feature = best["feature"]
    xcol = roster.CORRELATION_FEATURES[feature]
    cohort = _top_cohort(prepared)
    cols = [xcol, "value_scaled"]
    centers = roster.fit_segments(cohort, cols=cols)
    labelled = roster.label_segments(cohort, centers, cols=cols, center_cols=["center_x", "center_value_scaled"])
    return labelled.select(
        "player_id", "position", F.lit(feature).alias("feature"), F.col(xcol).alias("x"), "value_scaled",
        "prediction", "center_x", "center_value_scaled",
    )


def score_roster_with_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every prepared row labelled with the nearest centre fitted on the top cohort."""
    prepared = _prepared(spark, root)
    centers = roster.fit_segments(_top_cohort(prepared))
    return roster.label_segments(prepared, centers).select(
        "player_id", "position", "overall_scaled", "value_scaled", "prediction",
        "center_overall_scaled", "center_value_scaled",
    )


# ---------------------------------------------------------------- duplicates and updates


def roster_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Player ids in more than one row: how many rows, and how many distinct ones."""
    return quality.duplicate_report(read_players(spark, root), "player_id", PLAYERS_COLUMNS)


def dedupe_roster_updates(spark: SparkSession, root: str) -> DataFrame:
    """One row per update id: repeated deliveries are copies, so any one serves."""
    return updates.dedupe_by_key(read_roster_updates(spark, root), "update_id").select(*ROSTER_UPDATES_COLUMNS)


def latest_update_per_player(spark: SparkSession, root: str) -> DataFrame:
    """Each player's update with the greatest scrape time, then update id."""
    return updates.latest_per_key(read_roster_updates(spark, root), "player_id", ["scraped_at", "update_id"])


UPDATED_COLUMNS = ["age", "overall", "potential", "value", "wage", "release_clause", "club", "position"]
CURRENT_COLUMNS = ["player_id", "name", "nationality", *UPDATED_COLUMNS, "last_update_id", "last_scraped_at"]


def current_roster(spark: SparkSession, root: str) -> DataFrame:
    """The roster with every player's latest update applied (lazy plan)."""
    base = updates.latest_per_key(
        read_players(spark, root).select("player_id", "row_index", "name", "nationality", *UPDATED_COLUMNS),
        "player_id",
        ["row_index"],
    )
    latest = latest_update_per_player(spark, root)
    merged = updates.apply_latest(
        base, latest, "player_id", UPDATED_COLUMNS, ["name", "nationality"],
        {"last_update_id": "update_id", "last_scraped_at": "scraped_at"},
    )
    return merged.select(*CURRENT_COLUMNS)


def apply_roster_updates(spark: SparkSession, root: str) -> DataFrame:
    """Write the current roster table: new players inserted, changed ones updated.

    The table is versioned by its inputs: a rerun on the same input finds
    the finished version and leaves it unchanged; a stopped run leaves only
    an unmarked attempt, never a partial merge.
    """
    out = tables.job_dir(spark, "apply_roster_updates", root, table_path(root, "roster_updates"))
    version = _version(spark, root, ["players", "roster_updates"], "apply_roster_updates")
    df, _ = tables.commit_table(spark, lambda: current_roster(spark, root), out, version)
    return df


def current_top_cohort_means(spark: SparkSession, root: str) -> DataFrame:
    """Top-cohort means per position on the roster after all updates."""
    current = apply_roster_updates(spark, root)
    prepared = roster.complete_rows(current.select(*roster.KEPT_COLUMNS))
    return roster.cohort_means(roster.top_ranked(prepared))


# ---------------------------------------------------------------- profiles and patterns


def roster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, distinct values, extremes and the most frequent value of every roster column."""
    return quality.column_profile(read_players(spark, root))


def scatter_density_cells(spark: SparkSession, root: str) -> DataFrame:
    """Rating against market value in cells that are fine where players crowd."""
    cells = chart_data.density_cells(
        _prepared(spark, root), "overall_scaled", "value_scaled", {"avg_overall": "overall", "avg_value": "value"}
    )
    return cells.withColumnsRenamed({"x_from": "overall_from", "y_from": "value_from"})


def best_cluster_count(spark: SparkSession, root: str) -> DataFrame:
    """The top cohort in 2 to 15 clusters, and which number suits it best."""
    cohort = _top_cohort(_prepared(spark, root))
    return cluster_choice.cluster_counts(cohort, roster.CLUSTER_COLUMNS, seed=roster.CLUSTER_SEED)


def column_bounds_by_file(spark: SparkSession, root: str) -> DataFrame:
    """The extrema of :func:`column_bounds`, kept for each roster file, so that new files alone are read."""
    path = table_path(root, "players")
    columns = [*roster.KEPT_COLUMNS, file_bounds.FILE]

    def amounts(players: DataFrame) -> DataFrame:
        return cleaning.normalize_amounts(players.select(*columns), "value")

    table_dir = tables.job_dir(spark, "column_bounds_by_file", path)
    return file_bounds.bounds_of_files(spark, path, PLAYERS_SCHEMA, roster.SCALED_SOURCES, table_dir, amounts)
