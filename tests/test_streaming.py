"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import random
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans import streams, streams_sql, training
from riskloom.sources.incremental_table import IncrementalTable
from riskloom.sources.tables import stream_table
from riskloom.streaming.monitoring import HourlyActivity
from tests.made_up_tables import HEADER, awkward_tables, make_export_line, write_table
from tests.support import assert_matches_sql, assert_same_rows

TABLES = awkward_tables()

INPUT_TABLE_BY_JOB = {
    "stream_customer_rfm": "payments",
    "stream_dormant_customers": "payments",
    "stream_hourly_activity": "payments",
    "stream_woe_table": "payments",
    "stream_model_metrics": "prediction_log",
}


def backdate(path: Path) -> None:
    """Set an old modification time to simulate a late file copied with its timestamp preserved."""
    os.utime(path, (10**9, 10**9))


def simulate_arrivals(input_dir: Path, input_table: str) -> Iterator[int]:
    """Write the static tables, then the shuffled rows of `input_table` in three batches.

    Yield the batch index after each batch is written.
    """
    for table_name in TABLES.keys() - {input_table}:
        write_table(input_dir, table_name, TABLES[table_name])
    rows = random.Random(1).sample(TABLES[input_table], len(TABLES[input_table]))
    for batch_index in range(3):
        write_table(input_dir, input_table, rows[batch_index::3], part=str(batch_index))
        if batch_index == 2:
            backdate(input_dir / f"{input_table}.parquet" / "2.parquet")
        yield batch_index


def crash_after(method):
    """Wrap `method` to raise after it runs, simulating a crash before the batch is committed."""

    def wrapper(*args, **kwargs):
        method(*args, **kwargs)
        raise InterruptedError

    return wrapper


@pytest.mark.parametrize("name", INPUT_TABLE_BY_JOB)
def test_output_matches_sql_after_batch_replay_and_late_data(
    spark, tmp_path, monkeypatch, name
):
    job = getattr(streams, name)
    io_dirs = (str(tmp_path / "in"), str(tmp_path / "out"))
    for batch_index in simulate_arrivals(tmp_path / "in", INPUT_TABLE_BY_JOB[name]):
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    IncrementalTable, "_apply", crash_after(IncrementalTable._apply)
                )
                job(spark, *io_dirs)
        else:
            result_df = job(spark, *io_dirs)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), io_dirs[0])


def test_deduplicates_across_restarts(spark, tmp_path):
    for _ in simulate_arrivals(tmp_path / "in", "payments"):
        result_df = streams.stream_deduplicate(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        assert_matches_sql(
            result_df, streams_sql.STREAM_DEDUPLICATE, str(tmp_path / "in")
        )


def test_requests_are_scored_once_and_match_batch_scoring(spark, tmp_path, monkeypatch):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for _ in simulate_arrivals(tmp_path / "in", "score_requests"):
        scored_df = streams.stream_score_requests(spark, input_dir, output_dir)
        monkeypatch.setattr(
            streams, "save_serving_model", lambda *_: pytest.fail("trained again")
        )
    batch_df = training.batch_score_requests(
        spark, input_dir, model_path=f"{output_dir}/serving_model/v1"
    )
    assert_same_rows(scored_df, batch_df.drop("predicted"))


def test_running_stream_updates_tables_as_data_arrives(spark, tmp_path, output):
    input_dir = str(tmp_path / "in")
    arrivals = simulate_arrivals(tmp_path / "in", "payments")
    next(arrivals)
    job = HourlyActivity(output, interval="100 milliseconds")
    queries = job.start(stream_table(spark, input_dir, "payments"))
    try:
        for _ in arrivals:
            for query in queries:
                query.processAllAvailable()
            assert_matches_sql(
                job.result(), streams_sql.STREAM_HOURLY_ACTIVITY, input_dir
            )
    finally:
        for query in queries:
            query.stop()
    null_timestamp_rows = [
        row for row in TABLES["payments"] if not row.get("transaction_start_time")
    ]
    assert output.read_log("quarantine").count() == len(null_timestamp_rows)


def test_export_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    io_dirs = str(raw_dir), str(tmp_path / "out")
    assert streams.stream_ingest_folder(spark, *io_dirs).isEmpty()

    # The malformed line is synthetic test data.
    (raw_dir / "1.csv").write_text(
        "\n".join([HEADER, make_export_line(), "", '"cut off', make_export_line()])
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalTable, "_apply", crash_after(IncrementalTable._apply))
        streams.stream_ingest_folder(spark, *io_dirs)
    (raw_dir / "2.csv").write_text(HEADER)
    backdate(raw_dir / "2.csv")
    summary_df = streams.stream_ingest_folder(spark, *io_dirs).drop("last_time")
    assert_same_rows(summary_df, [("1.csv", 2, 1, 2, 24), ("2.csv", 0, 0, 1, 0)])
