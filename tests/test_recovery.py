"""Recovery of jobs interrupted between writing data and committing metadata."""

from __future__ import annotations

import random
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from drawledger import schemas
from drawledger.plans.compaction import (
    append_decoded_tickets,
    compact_table,
    copy_compacted,
)
from drawledger.plans.incremental import (
    get_applied_days,
    split_days_into_batches,
    merge_ticket_statuses,
    refresh_sales_summary,
)
from drawledger.plans.stages import StagedRun
from drawledger.plans.terminal_to_audit import run_terminal_to_audit
from drawledger.sinks.tables import append_rows
from drawledger.sources.tables import open_table
from drawledger.storage import Folder
from tests.support import (
    to_multiset,
    list_data_files,
    make_decoded_ticket,
    make_fact_line,
    frame,
    make_fujian_ticket,
    make_issues_df,
    plays,
    report_row,
    stations,
    make_ticket,
)

DAYS = ["2020-01-01", "2020-01-02", "2020-01-03"]


@contextmanager
def stopped_before_recording(name_ending: str) -> Iterator[None]:
    original_publish = Folder.publish_record

    def publish_or_interrupt(folder, name, record):
        if name.endswith(name_ending):
            raise InterruptedError(name)
        original_publish(folder, name, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_record", publish_or_interrupt)
        yield


def test_splits_days_into_ascending_batches():
    assert split_days_into_batches(list("edcba"), 3) == [["a"], ["b", "c"], ["d", "e"]]
    assert split_days_into_batches(["a"], 3) == [["a"]]
    assert split_days_into_batches([], 3) == []


def test_pipeline_resumes_from_incomplete_stage(spark, target):
    raw_df = frame(
        spark,
        schemas.TERMINAL_TICKETS,
        [make_ticket(), make_ticket(), make_ticket(draws=0)],
    )
    report_df = frame(spark, schemas.DRAW_REPORTS, [report_row()])
    inputs = raw_df, plays(spark), make_issues_df(spark), stations(spark), report_df
    with stopped_before_recording("/fact.json"):
        run_terminal_to_audit(spark, *inputs, target, run_date=DAYS[0])
    assert set(StagedRun(spark, target).row_counts()) == {
        "decoded_tickets",
        "report_summary",
    }
    committed_files = list_data_files(f"{target}/decoded_tickets")

    audit = run_terminal_to_audit(spark, *inputs, target, run_date=DAYS[1])
    assert to_multiset(audit, "tickets", "ticket_price", "result") == to_multiset(
        [(1, 2, "true")]
    )
    assert list_data_files(f"{target}/decoded_tickets") == committed_files
    counts = StagedRun(spark, target).row_counts()
    assert counts["decoded_tickets"] == {"read": 3, "written": 1, "rejected": 1}


def test_cancellation_persists_after_interruption_later_active_row_and_replay(
    spark, target
):
    rows = [
        make_fujian_ticket(etl_date=DAYS[0]),
        make_fujian_ticket(etl_date=DAYS[1], cancel_flag="1", cancel_time="noon"),
        make_fujian_ticket(etl_date=DAYS[1], cancel_flag="N"),
        make_fujian_ticket(etl_date=DAYS[2], bet_total="3", agent_id=None),
    ]
    source_df = frame(spark, schemas.FUJIAN_TICKETS, rows)
    with stopped_before_recording("2.json"):
        merge_ticket_statuses(spark, source_df, target, batches=3)
    assert to_multiset(
        open_table(spark, target), "status", "last_etl_date"
    ) == to_multiset([("0", DAYS[0])])

    assert merge_ticket_statuses(spark, source_df, target, batches=3).version == 3
    table = merge_ticket_statuses(spark, source_df, target, load_days=DAYS[1])
    expected = [("10002", "F1", "1", "noon", DAYS[0], DAYS[2], 6, None)]
    assert to_multiset(table.read().drop("first_seen")) == to_multiset(expected)
    assert to_multiset(open_table(spark, f"{target}_rejects"), "reason") == to_multiset(
        [("cancel_flag",)]
    )


def test_sales_summary_applies_each_load_day_once(spark, target):
    fact_df = frame(spark, schemas.FACT, [make_fact_line(etl_date=day) for day in DAYS])
    inputs = fact_df, make_issues_df(spark), stations(spark)
    with stopped_before_recording("2.json"):
        refresh_sales_summary(spark, *inputs, target, batches=3)
    refresh_sales_summary(spark, *inputs, target, load_days=DAYS[:2])
    refresh_sales_summary(spark, *inputs, target)
    table = refresh_sales_summary(spark, *inputs, target)
    assert (get_applied_days(table), table.version) == (DAYS, 3)
    assert to_multiset(table.read()) == to_multiset(
        [("福彩3D第2019365期", "11$北京", 3, 3, 6, 3, DAYS[2])]
    )


def test_interrupted_compaction_preserves_all_rows(spark, target):
    rows = [make_decoded_ticket(dt=day) for day in DAYS * 2] + [
        make_decoded_ticket(province="35")
    ]
    tickets_df = frame(spark, schemas.DECODED_TICKETS, rows)
    for day in DAYS:
        table = append_decoded_tickets(spark, tickets_df, target, day)
    already_compact_files = set(table.read([("35", "10002")]).inputFiles())
    with stopped_before_recording("4.json"):
        compact_table(spark, target)
    assert to_multiset(open_table(spark, target)) == to_multiset(tickets_df)

    assert to_multiset(compact_table(spark, target)) == to_multiset(
        [("11", "10002", 3, 1), ("35", "10002", 1, 1)]
    )
    assert to_multiset(open_table(spark, target)) == to_multiset(tickets_df)
    assert already_compact_files < set(open_table(spark, target).inputFiles())


def test_large_partition_compacts_to_multiple_files_near_target_size(spark, tmp_path):
    rng = random.Random(3)
    random_rows = [("a", rng.randbytes(50).hex()) for _ in range(9000)]
    df = frame(spark, "p string, noise string", random_rows)
    source = str(tmp_path / "small")
    target = str(tmp_path / "merged")
    append_rows(df.repartition(20), source, ["p"])
    compacted = copy_compacted(spark, source, target, "p", file_bytes=250_000)
    assert to_multiset(compacted.read(), "p", "noise") == to_multiset(df)
    sizes = [
        (tmp_path / "merged" / file).stat().st_size for file in list_data_files(target)
    ]
    assert len(sizes) > 1 and all(150_000 < size < 300_000 for size in sizes)
