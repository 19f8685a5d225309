from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from drawledger import schemas
from drawledger.audit.daily import run_daily_audit
from drawledger.audit.diagnosis import explain_failures
from drawledger.audit.periods import run_monthly_audit, run_yearly_audit
from drawledger.sources.tables import open_table
from tests.support import (
    to_multiset,
    list_data_files,
    make_fact_line,
    frame,
    make_issues_df,
    report_row,
    stations,
)

NEW_YEAR_REPORT = report_row(datadate="2020-01-01", drawnumber="2020001")
NEW_YEAR_LINE = make_fact_line(cs_issue_fk=1022020001)


def make_audit_inputs(spark, report, fact_rows):
    tables = frame(spark, schemas.DRAW_REPORTS, report), frame(
        spark, schemas.FACT, fact_rows
    )
    return *tables, make_issues_df(spark), stations(spark)


def read_published_lines(output_dir: str) -> list[str]:
    (file,) = Path(output_dir).glob("*.csv")
    return file.read_text(encoding="gbk").splitlines()


def test_daily_audit_publishes_sorted_gbk_file_and_failures(spark, target):
    report = [report_row(5, provinceid="40", provincename="重庆"), report_row()]
    audit = run_daily_audit(
        spark, *make_audit_inputs(spark, report, [make_fact_line()]), target
    )
    assert read_published_lines(f"{target}/files/cur_date=2019-12-31") == [
        "福彩3D,第2019365期,11$北京,2.00,福彩3D,第2019365期,11$北京,1,2.00,2.00,true",
        "福彩3D,第2019365期,50$重庆,5.00,,,,,,,false",
    ]
    assert to_multiset(audit.failures, "provinceid") == to_multiset([("50$重庆",)])
    assert open_table(spark, f"{target}/failures").count() == 1


def test_rerun_overwrites_only_requested_date_partition(spark, target):
    report = [report_row(), NEW_YEAR_REPORT]
    run_daily_audit(
        spark,
        *make_audit_inputs(spark, report, [make_fact_line(cs_ticket_price=4)]),
        target,
    )
    other_date_files = {
        file for file in list_data_files(target) if "2019-12-31" in file
    }
    complete_inputs = make_audit_inputs(
        spark, report, [make_fact_line(), NEW_YEAR_LINE]
    )
    audit = run_daily_audit(spark, *complete_inputs, target, dates="2020-01-01")
    assert to_multiset(audit.verdicts, "cur_date", "result") == to_multiset(
        [("2020-01-01", "true")]
    )
    assert other_date_files < list_data_files(target)
    assert to_multiset(
        open_table(spark, f"{target}/failures"), "cur_date"
    ) == to_multiset([("2019-12-31",)])


def test_withdrawn_report_clears_date_partition(spark, target):
    run_daily_audit(spark, *make_audit_inputs(spark, [report_row()], []), target)
    audit = run_daily_audit(
        spark, *make_audit_inputs(spark, [], []), target, dates="2019-12-31"
    )
    assert audit.verdicts.count() == 0
    assert read_published_lines(f"{target}/files/cur_date=2019-12-31") == []


def test_differences_within_tolerance_pass(spark, target):
    inputs = make_audit_inputs(
        spark, [report_row("2.01"), report_row("1.98")], [make_fact_line()]
    )
    audit = run_daily_audit(spark, *inputs, target, tolerance=Decimal("0.01"))
    assert to_multiset(audit.failures, "sales") == to_multiset([(Decimal("1.98"),)])


def test_period_audits_report_offsetting_errors(spark, target):
    report = [report_row(1), report_row(1, drawnumber="2019364"), NEW_YEAR_REPORT]
    inputs = make_audit_inputs(spark, report, [make_fact_line()])
    run_monthly_audit(spark, *inputs, target, months="2019-12")
    run_yearly_audit(spark, *inputs, target, years="2020")
    assert read_published_lines(f"{target}/period=2019-12") == [
        "福彩3D,11$北京,2.00,1,2.00,true,2"
    ]
    assert read_published_lines(f"{target}/period=2020") == [
        "福彩3D,11$北京,2.00,,,false,1,1"
    ]
    assert len(list_data_files(target)) == 2


def test_assigns_first_matching_cause_to_each_failure(spark):
    report = [
        report_row(2),
        report_row(4),
        report_row(9),
        report_row() | {"sales": None},
    ]
    report += [report_row(7, provinceid="12"), NEW_YEAR_REPORT | {"sales": Decimal(8)}]
    causes_df = explain_failures(
        *make_audit_inputs(
            spark, report, [make_fact_line(), make_fact_line(), NEW_YEAR_LINE]
        )
    )
    assert dict(to_multiset(causes_df, "sales", "cause").keys()) == {
        None: "no_figure",
        7: "not_loaded",
        2: "double_load",
        9: "restated",
        8: "unexplained",
    }
