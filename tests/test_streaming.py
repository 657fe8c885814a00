"""Test late data, redelivery, and failures between the sink write and the checkpoint commit."""

import pytest
from pyspark.errors import StreamingQueryException
from convolytics.schemas import CHAT_LOG, STAGE_KEY
from convolytics.sources import files
from convolytics.sources.tables import load
from convolytics.streaming.log import HourlyRevenueStream
from convolytics.streaming.sessions import InactivityAlertStream, SessionStream
from tests.building import time_at, make_message, stored
from tests.comparing import assert_same_rows


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes input rows and runs a job from its checkpoint until caught up."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job, *rows):
        if rows:
            stored(input_dir / f"{len(list(input_dir.iterdir()))}.parquet", rows)
        job.watch(str(input_dir), availableNow=True).awaitTermination()
        return job.read()

    return run_job


def test_late_message_merges_two_sessions(spark, tmp_path, deliver):
    job = SessionStream(spark, str(tmp_path / "job"))
    columns = ["session_start", "session_end", "row_count"]
    separate_df = deliver(
        job, make_message(1, time=time_at(0)), make_message(2, time=time_at(8))
    )
    assert_same_rows(
        separate_df.select(*columns),
        [(time_at(0), time_at(0), 1), (time_at(8), time_at(8), 1)],
    )
    merged_df = deliver(
        job, make_message(3, time=time_at(4)), make_message(1, time=time_at(0))
    )
    assert_same_rows(merged_df.select(*columns), [(time_at(0), time_at(8), 3)])


def test_alert_fires_on_inactivity_and_is_retracted_by_late_message(
    spark, tmp_path, deliver
):
    job = InactivityAlertStream(spark, str(tmp_path / "job"))
    assert (
        deliver(
            job,
            make_message(1, purchased=True),
            make_message(2, "other", time=time_at(48)),
        ).count()
        == 0
    )
    alerts_df = deliver(job, make_message(3, "other", time=time_at(60)))
    assert_same_rows(alerts_df, [("a", "m", time_at(0), time_at(48), 1, None)])
    assert deliver(job, make_message(4, time=time_at(30))).count() == 0


@pytest.mark.parametrize("kind", [SessionStream, HourlyRevenueStream])
def test_batch_replayed_after_crash_is_applied_exactly_once(
    spark, tmp_path, deliver, kind
):
    class Crashing(kind):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("crash after the write")

    job_dir = str(tmp_path / "job")
    deliver(kind(spark, job_dir), make_message(1, revenue=5.0))
    with pytest.raises(StreamingQueryException):
        deliver(Crashing(spark, job_dir), make_message(2, revenue=7.0))
    recovered_df = deliver(
        kind(spark, job_dir), make_message(2, revenue=7.0), make_message(3, revenue=1.0)
    )
    assert_same_rows(recovered_df.select("row_count", "total_revenue"), [(3, 13.0)])


@pytest.mark.parametrize("kind", [SessionStream, InactivityAlertStream])
def test_small_batch_reads_small_fraction_of_large_state(
    spark, configure, tmp_path, kind
):
    # Hadoop FileSystem statistics only count non-vectored reads.
    configure({"parquet.hadoop.vectored.io.enabled": "false"})

    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counters.getBytesRead() for counters in statistics)

    def ingest_purchases(start_id, end_id):
        """Ingest one purchase per ID, round-robin over 2,000 fans, about three days apart per fan."""
        time_expr = "TIMESTAMP_NTZ '2024-01-01' + (id + rand(1)) * INTERVAL 130 SECONDS"
        exprs = (
            "id",
            "string(id % 2000)",
            "'m'",
            time_expr,
            "'hi'",
            "''",
            "1D",
            "true",
            "rand(2)",
        )
        spark.range(start_id, end_id).selectExpr(*exprs).toDF(
            *CHAT_LOG.names
        ).write.parquet(staging_dir)
        files.atomic_rename(spark, staging_dir, f"{input_dir}/{start_id}")
        query.processAllAvailable()

    job = kind(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"
    staging_dir = f"{tmp_path}/outbox"
    files.touch(spark, f"{input_dir}/_OPEN")
    query = job.watch(input_dir)
    try:
        ingest_purchases(0, 400_000)
        bytes_before = get_bytes_read()
        ingest_purchases(400_000, 400_100)
        batch_bytes = get_bytes_read() - bytes_before
        (progress,) = (
            batch for batch in query.recentProgress if batch.numInputRows == 100
        )
    finally:
        query.stop()
    assert all(
        operator.customMetrics["rocksdbGetCount"] <= 200
        for operator in progress.stateOperators
    )
    bytes_before = get_bytes_read()
    job.table.read().write.save(format="noop", mode="overwrite")
    assert batch_bytes < 0.2 * (get_bytes_read() - bytes_before)
    assert job.table.read().count() == 400_100
