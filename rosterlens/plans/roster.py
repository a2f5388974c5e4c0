"""The player-roster analyses as DataFrame functions.

Preparation, in this order (the order changes answers):

1. keep the nine analysed columns and drop the 80 others;
2. parse ``value`` into euros, dropping rows whose amount has no M or K suffix;
3. min-max scale age, overall, potential and value, with extrema taken over
   every row of step 2 (rows dropped next still set them);
4. drop rows with a null in any of the thirteen columns.

Text is never trimmed, case-folded or normalised: ``'ST'``, ``'st'`` and
``'ST '`` are three positions. The analyses then read the prepared rows:
correlations with scaled value, means per age, the best and the least
worthy ten of each position (ties kept) and a k-means segmentation of the
best cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions import money
from rosterlens.operators import chart_data, cleaning, clustering, features, lookup, ranking, stats
from rosterlens.sources.schemas import PLAYERS_COLUMNS

# The nine columns the analyses use, in output order.
KEPT_COLUMNS = ["player_id", "name", "age", "nationality", "overall", "potential", "club", "value", "position"]
UNUSED_COLUMNS = [c for c in PLAYERS_COLUMNS if c not in KEPT_COLUMNS]
SCALED_SOURCES = ["age", "overall", "potential", "value"]
PREPARED_COLUMNS = KEPT_COLUMNS + [f"{c}_scaled" for c in SCALED_SOURCES]

# Features correlated with scaled market value: {feature name: scaled column}.
CORRELATION_FEATURES = {"overall": "overall_scaled", "age": "age_scaled", "potential": "potential_scaled"}
CORRELATION_TARGET = "value_scaled"

GROUP = "position"
RATING = "overall"
COHORT_N = 10
COHORT_MEASURES = {"avg_value": "value", "avg_overall": "overall"}
PREVIEW_ORDER_RANKED = ["position", "rank", "player_id"] + [
    c for c in PREPARED_COLUMNS if c not in ("position", "player_id")
]
PREVIEW_ORDER_PREPARED = ["player_id"] + [c for c in PREPARED_COLUMNS if c != "player_id"]

CLUSTER_COLUMNS = ["overall_scaled", "value_scaled"]
CLUSTER_K = 9
CLUSTER_SEED = 1

# Fixed grid centres on (overall_scaled, value_scaled), numbered in coordinate order.
GRID_CENTERS = [
    (0.1, 0.1), (0.1, 0.5), (0.1, 0.9),
    (0.5, 0.1), (0.5, 0.5), (0.5, 0.9),
    (0.9, 0.1), (0.9, 0.5), (0.9, 0.9),
]

# Chart grid: 5 rating points by 30 million euros.
GRID_RATING_STEP = 5
GRID_VALUE_STEP = 30_000_000


def drop_unused(players: DataFrame) -> DataFrame:
    """The nine analysed columns, in order; rows and values unchanged."""
    return cleaning.drop_columns(players, UNUSED_COLUMNS).select(*KEPT_COLUMNS)


def normalize_values(kept: DataFrame, keep_plain: bool = False) -> DataFrame:
    """``value`` parsed into euros; without ``keep_plain`` unsuffixed rows are dropped."""
    return cleaning.normalize_amounts(kept, "value", keep_plain=keep_plain)


def complete_rows(kept: DataFrame) -> DataFrame:
    """Rows that survive preparation, judged row by row, with value in euros.

    A row survives when its value has an amount (a suffix and a plain decimal
    before it) and none of the other eight columns is null. The filter
    checks patterns only, so each kept amount is parsed once.
    """
    others = [c for c in KEPT_COLUMNS if c != "value"]
    # Cheap null tests first (pushed to the scan), then the amount pattern.
    complete = cleaning.drop_incomplete(kept, others).filter(money.has_amount("value"))
    return complete.withColumn("value", money.parse_amount("value"))


def prepare(kept: DataFrame) -> DataFrame:
    """Steps 2-4 of the preparation on a table with the nine kept columns."""
    # Extrema come from every normalised row, including rows dropped below.
    bounds = features.fit_bounds(normalize_values(kept), SCALED_SOURCES)
    # A scaled column is null exactly when its source is (a column whose
    # extrema are null has no non-null value), so the rows complete before
    # scaling are the rows complete after it.
    return features.apply_minmax(complete_rows(kept), bounds).select(*PREPARED_COLUMNS)


def prepare_roster(players: DataFrame) -> DataFrame:
    """The prepared table: thirteen columns, no nulls, repeated rows kept."""
    return prepare(drop_unused(players))


def top_ranked(prepared: DataFrame, n: int = COHORT_N) -> DataFrame:
    """Each position's ``n`` best-rated rows with ties, plus ``rank``."""
    return ranking.rank_within(prepared, GROUP, RATING, n, descending=True)


def bottom_ranked(prepared: DataFrame, n: int = COHORT_N) -> DataFrame:
    """Each position's ``n`` lowest-rated rows with ties, plus ``rank``."""
    return ranking.rank_within(prepared, GROUP, RATING, n, descending=False)


def both_cohorts(prepared: DataFrame, n: int = COHORT_N) -> DataFrame:
    """Rows in the best or the least worthy ``n`` of their position, with ``top_rank`` and ``bottom_rank``."""
    return ranking.rank_both_within(prepared, GROUP, RATING, n)


def side_of(both: DataFrame, side: str) -> DataFrame:
    """The ``top`` or ``bottom`` cohort out of :func:`both_cohorts`, with its ``rank``."""
    return (
        both.filter(F.col(f"{side}_rank").isNotNull())
        .withColumnRenamed(f"{side}_rank", "rank")
        .select(*PREPARED_COLUMNS, "rank")
    )


def cohort_means(ranked: DataFrame) -> DataFrame:
    """``(position, cohort_size, avg_value, avg_overall)`` of a ranked cohort."""
    return ranking.cohort_means(ranked, GROUP, COHORT_MEASURES)


def _two_sided_means(both: DataFrame, keys: list[str]) -> DataFrame:
    """Sizes and means of the top and bottom cohorts per ``keys``, in one aggregate."""
    aggs = []
    for side in ("top", "bottom"):
        member = F.col(f"{side}_rank").isNotNull()
        aggs += [
            F.count_if(member).alias(f"{side}_size"),
            F.avg(F.when(member, F.col("value"))).alias(f"{side}_avg_value"),
            F.avg(F.when(member, F.col(RATING).cast("double"))).alias(f"{side}_avg_overall"),
        ]
    return both.groupBy(*keys).agg(*aggs)


def cohort_gap(prepared: DataFrame, n: int = COHORT_N) -> DataFrame:
    """Top and bottom cohort statistics of each position side by side.

    Both cohorts come from one two-sided rank (one table of counts, one pass
    over the rows) and one aggregate with conditional sums per side.
    """
    both = ranking.rank_both_within(prepared, GROUP, RATING, n)
    return _two_sided_means(both, [GROUP])


def line_cohort_means(prepared: DataFrame, positions: DataFrame, n: int = COHORT_N) -> DataFrame:
    """Top and bottom cohort sizes and means per playing line (Goalkeeper, Defence, ...).

    Cohorts are ranked per position as usual; each cohort row then takes
    the line of its position from the lookup (exact match), and rows whose
    position is not a known code are left out. The lookup is broadcast only
    after a check of its size.
    """
    lines = lookup.bounded_broadcast(positions.select(GROUP, "line"))
    both = ranking.rank_both_within(prepared, GROUP, RATING, n).join(lines, GROUP, "inner")
    return _two_sided_means(both, ["line"])


def value_by_club(prepared: DataFrame) -> DataFrame:
    """Per club: players, total and mean market value, mean rating, and best-cohort members.

    Clubs compare exactly. ``top_cohort_players`` counts the club's rows in
    the top cohorts of their positions: every row is flagged by a left join
    to the rank cut, and one aggregate keyed by club does the rest.
    """
    flagged = ranking.rank_within(prepared, GROUP, RATING, COHORT_N, keep_all=True)
    return flagged.groupBy("club").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("value").alias("total_value"),
        F.avg("value").alias("avg_value"),
        F.avg(F.col(RATING).cast("double")).alias("avg_overall"),
        F.count_if(F.col("rank").isNotNull()).alias("top_cohort_players"),
    )


def growth_prospects(prepared: DataFrame, n: int = COHORT_N) -> DataFrame:
    """Per position, the ``n`` rows with the most room to grow (potential minus rating), ties kept.

    ``(position, prospects, avg_growth, avg_age, avg_value)``: the young-talent
    counterpart of the best cohort, ranked by counts like every cohort.
    """
    growth = prepared.withColumn("growth", F.col("potential") - F.col(RATING))
    ranked = ranking.rank_within(growth, GROUP, "growth", n, descending=True)
    return ranked.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("prospects"),
        F.avg(F.col("growth").cast("double")).alias("avg_growth"),
        F.avg(F.col("age").cast("double")).alias("avg_age"),
        F.avg("value").alias("avg_value"),
    )


SCOUT_COLUMNS = ["player_id", "name", "age", "club", "position", "overall", "potential", "value", "value_rank"]


def undervalued(prepared: DataFrame, n: int = COHORT_N, share: float = 0.25) -> DataFrame:
    """A scouting list: per position, the ``n`` cheapest rows among its top-rated quarter.

    A row is in the top quarter when fewer than a quarter of its position's
    rows have a strictly higher rating (ties kept); among those, ``value_rank``
    is 1 plus the rows of the position strictly cheaper, and rows with
    ``value_rank <= n`` are kept, ties included.
    """
    strong = ranking.top_share(prepared, GROUP, RATING, share)
    cheap = ranking.rank_within(strong, GROUP, "value", n, descending=False, rank_col="value_rank")
    return cheap.select(*SCOUT_COLUMNS)


def age_profile(prepared: DataFrame) -> DataFrame:
    """``(age, players, avg_value, avg_overall)`` over the prepared rows."""
    return stats.group_means(prepared, ["age"], {"avg_value": "value", "avg_overall": "overall"}, count_as="players")


def value_correlations(prepared: DataFrame) -> DataFrame:
    """``(feature, r)`` for rating, age and potential against scaled value."""
    return stats.target_correlations(prepared, CORRELATION_FEATURES, CORRELATION_TARGET)


def strongest_value_correlation(prepared: DataFrame) -> DataFrame:
    """One row: the feature most correlated (signed) with scaled value."""
    return stats.strongest_correlation(prepared, CORRELATION_FEATURES, CORRELATION_TARGET)


def value_correlation_report(prepared: DataFrame) -> DataFrame:
    """Every correlation with scaled value, flagging the strongest."""
    return stats.correlation_report(prepared, CORRELATION_FEATURES, CORRELATION_TARGET)


def scatter_points(prepared: DataFrame) -> DataFrame:
    """Prepared rows counted per exact (rating, value) point."""
    return chart_data.scatter_points(prepared, RATING, "value")


def scatter_grid(prepared: DataFrame) -> DataFrame:
    """Prepared rows counted per 5-point by 30-million-euro cell."""
    return chart_data.scatter_grid(prepared, RATING, "value", GRID_RATING_STEP, GRID_VALUE_STEP)


def assign_grid_centers(prepared: DataFrame) -> DataFrame:
    """Prepared rows labelled with the nearest fixed grid centre."""
    return clustering.assign_clusters(prepared, CLUSTER_COLUMNS, GRID_CENTERS, dist_col="dist2")


def fit_segments(
    cohort: DataFrame, cols=CLUSTER_COLUMNS, k: int = CLUSTER_K, seed: int = CLUSTER_SEED
):
    """K-means centres fitted on the cohort's points (not rescaled, all positions together)."""
    return clustering.fit_kmeans(cohort, cols, k=k, seed=seed)


def label_segments(rows: DataFrame, centers, cols=CLUSTER_COLUMNS, center_cols=None) -> DataFrame:
    """Rows plus ``prediction``, the centre's coordinates and the squared distance ``dist2``."""
    center_cols = center_cols or [f"center_{c}" for c in cols]
    return clustering.assign_clusters(rows, cols, centers, center_cols=center_cols, dist_col="dist2")


def cluster_points(labelled: DataFrame) -> DataFrame:
    """Chart data of clustered rows in original units."""
    return labelled.select(RATING, "value", "prediction", GROUP)


def cluster_members(points: DataFrame, k: int = CLUSTER_K) -> DataFrame:
    """Cluster points laid out by figure and panel: clusters 1..k-1, then 0."""
    return chart_data.cluster_panels(points, k=k).select(
        "figure", "panel", "prediction", RATING, "value", GROUP
    )
