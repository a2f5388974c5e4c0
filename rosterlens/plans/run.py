"""The full roster analysis as one restartable job.

From the raw roster: prepare once, then run the five analyses, writing
every result as a committed table under one output folder:

1. correlations of rating, age and potential with value, strongest flagged;
2. players, mean value and mean rating per age;
3. the best ten of each position (ties kept) and their means;
4. the least worthy ten of each position and their means;
5. a nine-cluster k-means segmentation of the best cohort: centres with
   members and cost, the total cost, and the labelled rows.

Outputs are versioned by a fingerprint of the input files, so a restart
after a failure skips every output already finished, and a rerun on
unchanged input does no work at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.cleaning import union_all
from rosterlens.plans import roster
from rosterlens.plans.jobs import segment_top_cohort
from rosterlens.sources import tables
from rosterlens.sources.readers import read_players, read_roster_csv, table_path


def run_analysis(spark: SparkSession, players: DataFrame, out: str, version: str) -> DataFrame:
    """Write every output of the analysis under ``out``; return ``(output, path, rows, reused)``."""
    results: list[tuple[str, DataFrame, bool]] = []

    def step(name: str, build) -> DataFrame:
        df, reused = tables.commit_table(spark, build, f"{out}/{name}", version)
        results.append((name, df, reused))
        return df

    prepared = step("prepared", lambda: roster.prepare_roster(players))
    step("correlations", lambda: roster.value_correlation_report(prepared))
    step("age_profile", lambda: roster.age_profile(prepared))
    # Both cohorts from one table of counts and one pass over the prepared rows.
    both = step("cohorts", lambda: roster.both_cohorts(prepared))
    top = step("top_cohort", lambda: roster.side_of(both, "top"))
    step("top_cohort_means", lambda: roster.cohort_means(top))
    bottom = step("bottom_cohort", lambda: roster.side_of(both, "bottom"))
    step("bottom_cohort_means", lambda: roster.cohort_means(bottom))
    segments = segment_top_cohort(spark, prepared, f"{out}/segments", version, cohort=top)
    for name in ("centers", "cost", "rows"):
        results.append((f"segments_{name}", segments[name], segments["reused"][name]))

    def path_of(name: str) -> str:
        folder = f"{out}/segments/{name.split('_', 1)[1]}" if name.startswith("segments_") else f"{out}/{name}"
        return tables.committed_attempt(spark, folder, version) or folder

    summary = [(name, path_of(name), df.count(), reused) for name, df, reused in results]
    return spark.createDataFrame(summary, "output string, path string, rows bigint, reused boolean")


def analyse_roster_file(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Run the whole analysis over a roster delivered as a CSV file or folder with a header.

    Empty fields are null, quoted empty ones text. Set ``line_breaks`` where fields hold
    some; Spark then can't split a file between tasks.
    """
    out = tables.job_dir(spark, "roster_analysis_run", path)
    version = tables.fingerprint(spark, [path], "roster_analysis_run", roster.CLUSTER_K, roster.CLUSTER_SEED, line_breaks)
    return run_analysis(spark, read_roster_csv(spark, path, multiLine=str(line_breaks).lower()), out, version)


def figures(spark: SparkSession, outputs: DataFrame) -> DataFrame:
    """``(analysis, item, measure, value)``: every correlation and mean that a run wrote.

    ``outputs`` is what :func:`run_analysis` returns.
    """
    paths = {row.output: row.path for row in outputs.collect()}
    means = ["avg_value", "avg_overall"]
    parts = [
        ("correlation", "correlations", "feature", ["r"]),
        ("age", "age_profile", "age", means),
        ("best", "top_cohort_means", "position", means),
        ("least_worthy", "bottom_cohort_means", "position", means),
    ]
    found = []
    for analysis, output, item, measures in parts:
        named = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
        rows = spark.read.parquet(paths[output])
        found.append(rows.select(F.lit(analysis).alias("analysis"), F.col(item).cast("string").alias("item"), F.inline(named)))
    return union_all(*found)


def roster_file_figures(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Analyse a roster delivered as CSV and report every figure; see :func:`figures`."""
    return figures(spark, analyse_roster_file(spark, path, line_breaks))


def roster_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole analysis over ``root/players.parquet`` into the shared folder."""
    players_path = table_path(root, "players")
    out = tables.job_dir(spark, "roster_analysis_run", players_path)
    version = tables.fingerprint(spark, [players_path], "roster_analysis_run", roster.CLUSTER_K, roster.CLUSTER_SEED)
    return run_analysis(spark, read_players(spark, root), out, version)


def main(argv: list[str] | None = None) -> None:
    """``spark-submit rosterlens/plans/run.py <roster>``: run the analysis and print what was written."""
    import argparse

    parser = argparse.ArgumentParser(description="Run the roster analysis.")
    parser.add_argument("roster", help="folder holding players.parquet, or a CSV file or folder named *.csv")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("rosterlens-analysis").getOrCreate()
    analyse = analyse_roster_file if args.roster.rstrip("/").endswith(".csv") else roster_analysis_run
    analyse(spark, args.roster).show(truncate=False)


if __name__ == "__main__":
    main()
