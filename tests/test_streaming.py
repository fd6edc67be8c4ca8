"""Change extracts as a stream: files arriving in several batches, with a restart."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from markreg.streaming import changes as streams
from tests import brute


@pytest.fixture(autouse=True, params=[2, 100])
def period(request, monkeypatch):
    """The update log in short periods, so that results are carried over, and in a single one."""
    monkeypatch.setattr(streams, "PERIOD_BATCHES", request.param)


def _land_and_run(spark, folder, aggregate_of, again=()):
    """Write the change rows as several files, run the stream over half, restart, run over the rest.

    The files numbered in `again` arrive once more at the end, as exact copies in a later batch.
    """
    deltas = spark.read.parquet(f"{folder}/trademark_deltas.parquet")
    run = tempfile.mkdtemp(prefix="stream-test-")
    landing, log_dir, checkpoint = f"{run}/landing", f"{run}/updates", f"{run}/checkpoint"
    # Late and repeated rows arrive in a later batch than newer rows of the same number.
    batches = [deltas.filter(F.pmod(F.xxhash64("registration_number", "extracted_at"), F.lit(4)) == i) for i in range(4)]
    for i, part in enumerate(batches[:2]):
        part.write.parquet(f"{landing}/batch{i}")
    source = lambda: spark.readStream.schema(deltas.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    streams.start_update_log(aggregate_of(source()), log_dir, checkpoint).awaitTermination()
    for i, part in enumerate([*batches[2:], *(batches[i] for i in again)], start=2):
        part.write.parquet(f"{landing}/batch{i}")
    streams.start_update_log(aggregate_of(source()), log_dir, checkpoint).awaitTermination()
    streams.start_update_log(aggregate_of(source()), log_dir, checkpoint).awaitTermination()
    return log_dir


def test_latest_versions_stream(spark, folder):
    log_dir = _land_and_run(spark, folder, streams.latest_versions, again=(0, 3))
    got = [tuple(r) for r in streams.current_latest_versions(spark, log_dir).collect()]
    deltas = brute.rows(folder, "trademark_deltas")
    latest = brute.latest_per_number(deltas)
    versions = defaultdict(set)
    tied = defaultdict(set)
    for r in deltas:
        n = r["registration_number"]
        versions[n].add(tuple(r.values()))
        if r["extracted_at"] == latest[n]:
            tied[n].add(
                (r["extracted_at"], r["extract_file"], r["right_holder_name"], r["right_holder_country_code"], r["actual"])
            )
    assert len(got) == len(latest)
    for n, *fields, count in got:
        assert tuple(fields) in tied[n]
        assert count == len(versions[n])


def test_monthly_counts_stream(spark, folder):
    log_dir = _land_and_run(spark, folder, streams.monthly_counts)
    got = {tuple(r) for r in streams.current_monthly_counts(spark, log_dir).collect()}
    rows, numbers = Counter(), defaultdict(set)
    for r in brute.rows(folder, "trademark_deltas"):
        month = r["extracted_at"].date().replace(day=1)
        rows[month] += 1
        numbers[month].add(r["registration_number"])
    assert got == {(m, rows[m], len(numbers[m])) for m in rows}


def test_stream_job_reads_a_table_stored_as_a_folder(spark, folder):
    from markreg import jobs
    from markreg.session import run_dir

    copy = run_dir(spark, "folder_table_test")
    spark.read.parquet(f"{folder}/trademark_deltas.parquet").repartition(3).write.parquet(
        f"{copy}/trademark_deltas.parquet"
    )
    got = {tuple(r) for r in jobs.delta_stream_monthly_counts(spark, copy).collect()}
    assert got == {tuple(r) for r in jobs.delta_stream_monthly_counts(spark, folder).collect()}


def test_small_files_share_a_batch(spark, folder):
    from markreg import jobs
    from markreg.session import matching_paths, run_dir

    copy = run_dir(spark, "small_files_test")
    spark.read.parquet(f"{folder}/trademark_deltas.parquet").repartition(6).write.parquet(f"{copy}/trademark_deltas.parquet")
    log_dir = jobs._run_twice(spark, streams.monthly_counts, copy, "small_files_test")
    assert len(matching_paths(spark, f"{log_dir}/period=*/batch_id=[0-9]*")) == 1
