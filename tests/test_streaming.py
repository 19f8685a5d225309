"""Streaming job tests. The harness restarts the job after each delivery to exercise checkpoint recovery."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from drawledger import schemas
from drawledger.plans.compaction import unused_folders
from drawledger.sinks.versioned import VersionedTable
from drawledger.sources.tables import open_table
from drawledger.streaming.bursts import add_sales, start_burst_watch, stored_bursts
from drawledger.streaming.cancel_match import start_cancel_match, stored_findings
from drawledger.streaming.file_ingest import ingested_files, start_file_ingest
from drawledger.streaming.live_audit import start_live_audit, stored_verdicts
from drawledger.streaming.runner import Pace
from drawledger.streaming.sales_windows import start_sales_windows, stored_windows
from drawledger.streaming.ticket_load import loaded_draws, start_ticket_load
from tests.support import (
    make_arrow_table,
    to_multiset,
    make_delivery,
    make_fact_line,
    frame,
    make_fujian_ticket,
    make_issues_df,
    plays,
    report_row,
    stations,
    make_ticket,
    make_ticket_line,
)


class StreamHarness:
    def __init__(self, spark, folder: Path, schema, start):
        self.target = str(folder / "target")
        self._source = folder / "source"
        self._schema = schema
        self._source.mkdir()
        self._start = partial(
            start, spark, source=str(self._source), target=self.target
        )

    def deliver(self, *rows: dict) -> None:
        file_index = len(list(self._source.iterdir()))
        pq.write_table(
            make_arrow_table(self._schema, rows), self._source / f"{file_index}.parquet"
        )
        self._start().awaitTermination()

    def repeat_last_batch(self) -> None:
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        commits_dir = Path(self.target, "_progress", "commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in commits_dir.iterdir():
            if file.name.strip(".").split(".")[0] == str(last_batch_id):
                file.unlink()
        query = self._start()
        query.awaitTermination()
        assert query.lastProgress.batchId == last_batch_id


def count_rows_on_disk(folder: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("part-*.parquet")
    )


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


def test_redelivered_file_adds_only_missing_rows(spark, feed):
    harness = feed(schemas.LANDED_FILES, partial(start_file_ingest, folders="/in"))
    line = make_ticket_line()
    harness.deliver(
        make_delivery(1, f"{line}\n{line[:9]}"),
        make_delivery(2, "", file_name="empty.csv"),
    )
    harness.deliver(
        make_delivery(3, f"{line}\r\n{line}\r\n"),
        make_delivery(4, line, folder="/hold"),
    )
    harness.repeat_last_batch()
    expected = [("/in", "a.csv", 2, 2, 4, 1), ("/in", "empty.csv", 1, 0, 0, 0)]
    assert to_multiset(ingested_files(spark, harness.target)) == to_multiset(expected)


def test_ticket_load_deduplicates_across_batches(spark, feed):
    harness = feed(
        schemas.TERMINAL_TICKETS, partial(start_ticket_load, plays=plays(spark))
    )
    harness.deliver(make_ticket(draws=2, traamt=4.0), make_ticket(traprod=None))
    harness.deliver(
        make_ticket(draws=2, traamt=4.0),
        make_ticket(traprod=None),
        make_ticket(iscancel=1),
    )
    harness.repeat_last_batch()
    expected = [
        ("10002", "2019365", 2, 1, 4, 2, 4),
        ("10002", "2019366", 1, 1, 2, 1, 2),
    ]
    assert to_multiset(loaded_draws(spark, harness.target)) == to_multiset(expected)
    assert to_multiset(
        open_table(spark, f"{harness.target}/rejects"), "reason"
    ) == to_multiset([("product",)])


def test_row_arriving_months_late_updates_its_window(spark, feed):
    harness = feed(schemas.TERMINAL_TICKETS, start_sales_windows)
    harness.deliver(
        make_ticket(traprod=None), make_ticket(tratime="2020-06-01 00:00:00")
    )
    late_ticket = make_ticket(traprod=None, tratime="2019/12/31 10:04:59", iscancel=1)
    harness.deliver(make_ticket(traprod=None), late_ticket)
    harness.repeat_last_batch()
    expected = [
        (datetime(2019, 12, 31, 10), None, 2, 1, 2),
        (datetime(2020, 6, 1), "9", 1, 0, 2),
    ]
    assert to_multiset(stored_windows(spark, harness.target)) == to_multiset(expected)


def test_polling_job_consumes_streaming_dataframe_until_stopped(
    spark, tmp_path, target
):
    source = tmp_path / "json"
    source.mkdir()
    tickets_df = spark.readStream.schema(schemas.TERMINAL_TICKETS).json(str(source))
    query = start_sales_windows(spark, tickets_df, target, Pace(poll_seconds=1))
    try:
        for count in (1, 2):
            staging_file = tmp_path / "draft.json"
            staging_file.write_text(json.dumps(make_ticket(trasn=str(count))))
            staging_file.rename(source / f"{count}.json")
            # The first call can return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert to_multiset(stored_windows(spark, target), "tickets") == to_multiset(
                [(count,)]
            )
        assert query.isActive
    finally:
        query.stop()


def test_later_fact_lines_flip_audit_results_in_both_directions(spark, feed):
    report_df = frame(
        spark, schemas.DRAW_REPORTS, [report_row(2), report_row(2), report_row(4)]
    )
    start = partial(
        start_live_audit,
        report=report_df,
        issues=make_issues_df(spark),
        stations=stations(spark),
    )
    harness = feed(schemas.FACT, start)

    def read_audit_results():
        return to_multiset(stored_verdicts(spark, harness.target), "sales", "result")

    harness.deliver(make_fact_line(), make_fact_line(cs_s_fk=2))
    assert read_audit_results() == to_multiset([(2, "true"), (4, "false")])
    harness.deliver(make_fact_line())
    harness.repeat_last_batch()
    assert read_audit_results() == to_multiset([(2, "false"), (4, "true")])


def test_null_prices_do_not_initialize_or_reset_sales_total(spark, feed):
    report_df = frame(spark, schemas.DRAW_REPORTS, [report_row(2)])
    start = partial(
        start_live_audit,
        report=report_df,
        issues=make_issues_df(spark),
        stations=stations(spark),
    )
    harness = feed(schemas.FACT, start)
    null_price_line = make_fact_line(cs_ticket_price=None)
    for line, expected in [
        (null_price_line, (1, None)),
        (make_fact_line(), (2, 2)),
        (null_price_line, (3, 2)),
    ]:
        harness.deliver(line)
        audit_df = stored_verdicts(spark, harness.target)
        assert to_multiset(audit_df, "fact_tickets", "fact_sales") == to_multiset(
            [expected]
        )


def test_cancellation_is_matched_to_late_arriving_sale(spark, feed):
    harness = feed(schemas.FUJIAN_TICKETS, start_cancel_match)
    harness.deliver(make_fujian_ticket(serial="kept"))
    harness.deliver(
        make_fujian_ticket(cancel_flag="1", cancel_time="2019-12-31 10:10:01")
    )
    assert to_multiset(
        stored_findings(spark, harness.target), "finding"
    ) == to_multiset([("no_sale",)])
    harness.deliver(make_fujian_ticket())
    harness.repeat_last_batch()
    assert count_rows_on_disk(f"{harness.target}/findings") == 2
    findings_df = stored_findings(spark, harness.target)
    assert to_multiset(
        findings_df, "serial", "delay_seconds", "finding"
    ) == to_multiset([("F1", 601, "slow")])


def test_late_sale_merges_two_sessions_across_midnight(spark, feed):
    harness = feed(schemas.TERMINAL_TICKETS, start_burst_watch)
    harness.deliver(
        make_ticket(tratime="2019-12-31 23:59:30"),
        make_ticket(tratime="2020-01-01 00:01:30"),
    )
    assert stored_bursts(spark, harness.target).count() == 0
    harness.deliver(make_ticket(tratime="2020-01-01 00:00:30", traagt="11120001"))
    harness.repeat_last_batch()
    harness.deliver(make_ticket(tratime="2020-01-01 00:02:30"))
    session_bounds = datetime(2019, 12, 31, 23, 59, 30), datetime(2020, 1, 1, 0, 2, 30)
    assert to_multiset(stored_bursts(spark, harness.target)) == to_multiset(
        [("11120001", *session_bounds, 4, 8)]
    )


def test_intraday_batches_do_not_rewrite_entire_day(spark, target):
    table = VersionedTable(spark, target, ["first_hour", "last_hour"])
    for batch_id in range(20):
        sold_at = datetime(2020, 1, 1, 8, 5) + timedelta(minutes=40 * batch_id)
        sales = [(f"S{station}", sold_at, 2) for station in range(50)]
        schema = "station string, sold_at timestamp_ntz, amount long"
        add_sales(table, frame(spark, schema, sales), batch_id)
    assert table.read().count() == 1000
    assert count_rows_on_disk(target) == 1350
    assert unused_folders(spark, target).count() == 7
