"""Tests for model accuracy on held-out data, data leakage and determinism."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from drawledger import schemas
from drawledger.functions import duckdb_sql as sql
from drawledger.models.cancellations import run_cancel_model
from drawledger.models.forecast import (
    forecast_week,
    forecast_network_totals,
    run_sales_forecast,
)
from drawledger.models.fraud import rank_stations
from drawledger.models.segments import SHARE_COLUMNS, segment_stations
from drawledger.sources.tables import open_table, read_warehouse_table
from tests.support import (
    to_multiset,
    frame,
    make_fujian_ticket,
    make_issues_df,
    run_sql,
    make_ticket,
)


@pytest.fixture
def tickets(spark, warehouse):
    return read_warehouse_table(spark, warehouse, "terminal_tickets")


def test_cancel_model_is_accurate_without_label_leakage(spark, tickets, target):
    result = run_cancel_model(spark, tickets, target)
    rows = result.scores.collect()
    metrics = result.quality.first()
    risk = np.array([row.risk for row in rows])
    cancelled = np.array([row.cancelled == 1 for row in rows])
    auc = np.mean(np.sign(risk[cancelled, None] - risk[~cancelled]) / 2 + 0.5)
    assert auc > 0.65 and 1 / 1.5 < risk.mean() / cancelled.mean() < 1.5
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.002)

    is_holdout = col("tratime") >= "2020"
    flipped_label = when(is_holdout, 1 - col("iscancel")).otherwise(col("iscancel"))
    flipped_df = tickets.withColumns(
        {"iscancel": flipped_label, "ismancan": 1 - col("ismancan")}
    )
    rescored_df = run_cancel_model(spark, flipped_df.repartition(5), target).scores
    assert to_multiset(rescored_df, "trasn", "risk") == to_multiset(
        (row.trasn, row.risk) for row in rows
    )


def test_cancel_model_handles_missing_history_and_features(spark, target):
    minimal_ticket = {"tratime": "2020-01-01 00:00:00", "iscancel": 0, "traamt": 9e8}
    scores_df = run_cancel_model(
        spark, frame(spark, schemas.TERMINAL_TICKETS, [minimal_ticket]), target
    ).scores
    assert 0 <= scores_df.first().risk <= 1


def test_forecast_beats_last_week_baseline_without_lookahead(
    spark, warehouse, tickets, target
):
    forecast_df, errors_df = run_sales_forecast(spark, tickets, target)
    actual, forecast, baseline = np.array([row[2:] for row in forecast_df.collect()]).T
    metrics = errors_df.first()
    assert metrics.forecast_error == pytest.approx(np.abs(forecast - actual).mean())
    assert metrics.forecast_error < np.abs(baseline - actual).mean()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.25)

    sales_query = f"""SELECT station, sold_at::DATE AS day, count(*) FROM {sql.STATION_SALES} GROUP BY 1, 2
        QUALIFY day BETWEEN '2020-01-06' AND '2020-01-12'
            AND min(day) OVER (PARTITION BY station) < '2020-01-06'"""
    daily_counts = to_multiset(
        forecast_df.filter("actual > 0"), "station", "sale_date", "actual"
    )
    assert daily_counts == to_multiset(run_sql(warehouse, sales_query).fetchall())

    no_lookahead_df = forecast_week(
        tickets.filter(col("tratime") < "2020-01-06"), date(2020, 1, 6)
    )
    columns = "station", "sale_date", "forecast"
    assert to_multiset(no_lookahead_df, *columns) == to_multiset(forecast_df, *columns)


def test_forecast_uses_full_sales_history(spark):
    def make_sales(station: str, days_ago: range, sales_per_day: int) -> list[dict]:
        times = [
            str(datetime(2020, 1, 6, 9) - timedelta(days=offset)) for offset in days_ago
        ] * sales_per_day
        return [
            make_ticket(trasn=str(n), traagt=station, tratime=sold_at)
            for n, sold_at in enumerate(times)
        ]

    recent, old = range(1, 61), range(61, 121)
    rows = (
        make_sales("steady", recent, 1)
        + make_sales("steady", old, 1)
        + make_sales("closed", old, 1)
    )
    rows += make_sales("once busy", recent, 1) + make_sales("once busy", old, 5)
    forecast_df = forecast_week(
        frame(spark, schemas.TERMINAL_TICKETS, rows), date(2020, 1, 6)
    )
    weekly_totals = dict(forecast_df.groupBy("station").sum("forecast").collect())
    assert (
        0
        < weekly_totals["11closed"]
        < weekly_totals["11steady"]
        < weekly_totals["once busy"]
    )


def test_network_forecast_preserves_weekly_seasonality():
    weekly_pattern = [10, 20, 30, 40, 50, 60, 70]
    assert forecast_network_totals([0] * 7 + weekly_pattern * 3) == pytest.approx(
        weekly_pattern
    )
    assert forecast_network_totals([0, 0, 4, 6]) == pytest.approx([5, 5, 5, 5, 5, 4, 6])
    assert forecast_network_totals([0] * 14) == [0] * 7


def test_segments_are_compact_sequentially_numbered_and_deterministic(
    spark, tickets, target
):
    stations = segment_stations(spark, tickets, target).orderBy("station").collect()
    shares = np.array([[row[name] for name in SHARE_COLUMNS] for row in stations])
    segments = np.array([row.segment for row in stations])
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(shares - centroids[segments], axis=1)
    nearest = np.linalg.norm(shares[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).all()
    assert list(dict.fromkeys(segments)) == [0, 1, 2, 3]
    assert [row.distance for row in stations] == pytest.approx(distances)
    assert (distances**2).sum() < ((shares - shares.mean(axis=0)) ** 2).sum() / 2
    segment_sizes = to_multiset(open_table(spark, target), "segment", "stations")
    assert segment_sizes == to_multiset(enumerate(np.bincount(segments)))
    assert to_multiset(
        segment_stations(spark, tickets.repartition(7), target)
    ) == to_multiset(stations)


def test_stations_with_same_dominant_game_form_four_segments(spark, target):
    rows = [
        make_ticket(
            trasn=str(serial),
            traagt=f"S{keno_count}",
            traprod="22" if serial < keno_count else "9",
        )
        for keno_count in range(4)
        for serial in range(10)
    ]
    segments_df = segment_stations(
        spark, frame(spark, schemas.TERMINAL_TICKETS, rows), target
    )
    assert to_multiset(segments_df, "station", "segment") == to_multiset(
        (f"S{n}", n) for n in range(4)
    )


def test_stations_with_injected_fraud_signals_rank_above_normal_stations(spark):
    def make_timestamp(minutes: float) -> str:
        return str(datetime(2019, 12, 31, 8) + timedelta(minutes=minutes))

    terminal_rows, fujian_rows, pack_rows = [], [], []
    for n in range(60):
        sale = make_ticket(trasn=str(n), tratime=make_timestamp(10 * n))
        terminal_rows += [
            sale | {"traagt": f"honest{k}", "iscancel": int(n == 0)} for k in range(8)
        ]
        terminal_rows.append(sale | {"traagt": "canceller", "iscancel": n % 2})
        terminal_rows.append(
            sale | {"traagt": "latecomer", "tratime": make_timestamp(10 * n + 400)}
        )
        terminal_rows.append(
            sale
            | {"traagt": "bulk", "tratime": make_timestamp(n // 3 * 10 + n % 3 / 2)}
        )
        for station, step in {"steady1": 1, "steady2": 1, "skipper": 2}.items():
            serial_fields = {"serial": f"{station}-{n}", "serial_number": str(n * step)}
            fujian_rows.append(make_fujian_ticket(agent_id=station, **serial_fields))
        recipient = "11000001" if n < 15 else "11000002"
        sender = "W0009901" if n < 15 else f"{recipient}01"
        pack = {"batchnumber": "B", "unit": str(n)}
        pack_rows.append(
            pack | {"totratrm": f"{recipient}01", "tratime": make_timestamp(0)}
        )
        pack_rows.append(pack | {"fromtratrm": sender, "tratime": make_timestamp(90)})
    ranking = rank_stations(
        frame(spark, schemas.TERMINAL_TICKETS, terminal_rows),
        frame(spark, schemas.FUJIAN_TICKETS, fujian_rows),
        frame(spark, schemas.PACK_SALES, pack_rows),
        make_issues_df(spark),
    ).collect()
    assert {row.station: row.main_sign for row in ranking[:5]} == {
        "canceller": "cancellations",
        "latecomer": "sales_after_close",
        "bulk": "bursts",
        "skipper": "counter_gaps",
        "11000001": "custody_breaks",
    }
    assert {(row.place, row.score) for row in ranking[5:]} == {(6, 0)}
