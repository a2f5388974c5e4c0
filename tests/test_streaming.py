"""Streams fed in several files and restarted end equal to the batch answers."""

import pyarrow.parquet as pq
import pytest

from rosterlens.plans import reference_sql
from rosterlens.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows, duck_rows


def _split(src: str, dst_dir, name: str, parts: int) -> list:
    """Cut one table into ``parts`` files by row ranges, in stored order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = dst_dir / f"{name}-{i:04d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture
def fed(tmp_path, data_dir):
    """A source folder that receives the files in two deliveries."""
    root = f"{data_dir}/odd"
    staging = tmp_path / "staging"
    staging.mkdir()
    source = tmp_path / "source"
    source.mkdir()
    files = {
        "players": _split(f"{root}/players.parquet", staging, "players", 5),
        "roster_updates": _split(f"{root}/roster_updates.parquet", staging, "roster_updates", 5),
    }

    def deliver(first: bool):
        for paths in files.values():
            for p in (paths[:3] if first else paths[3:]):
                p.rename(source / p.name)

    return root, str(source), deliver, tmp_path


RUNS = {
    "stream_normalize_values": stream_jobs.run_normalize_values,
    "stream_age_profile": stream_jobs.run_age_profile,
    "stream_latest_values": lambda spark, src, out, max_files_per_trigger=None: stream_jobs.run_latest_values(
        spark, src, out, max_files_per_trigger, compact_every=2
    ),
    "stream_top_ranked_by_position": stream_jobs.run_top_ranked,
}


@pytest.mark.parametrize("name", sorted(RUNS))
def test_stream_resumes_and_ends_at_the_batch_answer(spark, fed, name):
    root, source, deliver, tmp = fed
    out = str(tmp / "out")
    run = RUNS[name]
    deliver(True)
    partial = run(spark, source, out, max_files_per_trigger=1).count()
    assert partial > 0
    deliver(False)
    final = run(spark, source, out, max_files_per_trigger=2).collect()
    assert_same_rows(final, duck_rows(root, getattr(reference_sql, name.upper())))
    again = run(spark, source, out).collect()
    assert_same_rows(again, duck_rows(root, getattr(reference_sql, name.upper())))


def test_continuous_trigger_publishes_while_running(spark, fed):
    root, source, deliver, tmp = fed
    out = str(tmp / "continuous")
    deliver(True)
    query = stream_jobs.start(stream_jobs.age_profile_writer(spark, source, out), out, interval="1 second")
    try:
        query.processAllAvailable()
        deliver(False)
        query.processAllAvailable()
    finally:
        query.stop()
    got = stream_jobs.read_age_profile(spark, out).collect()
    assert_same_rows(got, duck_rows(root, reference_sql.STREAM_AGE_PROFILE))


def test_nothing_published_yet_reads_empty(spark, tmp_path):
    out = str(tmp_path / "never")
    assert stream_jobs.read_age_profile(spark, out).count() == 0
    assert stream_jobs.read_latest_values(spark, out).count() == 0
    assert stream_jobs.read_top_ranked(spark, out).count() == 0
    assert stream_jobs.read_normalize_values(spark, out).count() == 0
