"""The jobs and reports exposed by the CLI."""

from __future__ import annotations

from drawledger.audit import daily, diagnosis, periods, reaudit, summaries
from drawledger.models import cancellations, forecast, fraud, segments
from drawledger.plans import (
    code_migration,
    compaction,
    fact_loads,
    file_arrivals,
    file_loads,
    incremental,
    instant_fact,
    layout_import,
    national_table,
    pack_load,
    play_codes,
    provincial_loads,
    provincial_run,
    range_reload,
    report_snapshot,
    sql_export,
    terminal_loads,
    terminal_to_audit,
    ticket_tables,
)
from drawledger.quality import decoded, facts, feeds, loads, tickets
from drawledger.quality import packs as pack_checks
from drawledger.reports import bets, estimates, packs, sales, stations
from drawledger.streaming import (
    bursts,
    cancel_match,
    file_ingest,
    live_audit,
    sales_windows,
    ticket_load,
)

# Jobs read from the given sources and write to a target.
JOBS = (
    file_arrivals.collect_daily_files,
    file_arrivals.poll_recent_files,
    file_loads.ingest_ticket_files,
    file_loads.decode_ticket_files,
    terminal_loads.load_terminal_tickets,
    range_reload.reload_sale_dates,
    terminal_loads.backfill_keno_tickets,
    terminal_loads.append_legacy_tickets,
    tickets.quarantine_terminal_tickets,
    provincial_loads.load_yunnan_tickets,
    provincial_loads.load_fujian_tickets,
    national_table.load_national_tickets,
    pack_load.load_instant_tickets,
    play_codes.load_play_rules,
    fact_loads.load_beijing_fact,
    fact_loads.load_provincial_fact,
    instant_fact.load_instant_fact,
    provincial_run.run_provincial_days,
    layout_import.import_decoded_tickets,
    code_migration.migrate_station_codes,
    code_migration.migrate_mixed_station_codes,
    ticket_tables.reload_issues,
    ticket_tables.convert_maps_to_list,
    compaction.append_decoded_tickets,
    compaction.compact_table,
    compaction.unused_folders,
    compaction.copy_compacted,
    incremental.merge_ticket_statuses,
    incremental.refresh_sales_summary,
    report_snapshot.snapshot_sales_report,
    summaries.load_report_summary,
    summaries.load_fact_summary,
    daily.run_daily_audit,
    reaudit.reaudit_changed_dates,
    periods.run_monthly_audit,
    periods.run_yearly_audit,
    terminal_to_audit.run_terminal_to_audit,
    sql_export.export_statement,
    sales.build_sales_cube,
    estimates.store_activity_sketches,
    cancellations.run_cancel_model,
    forecast.run_sales_forecast,
    segments.segment_stations,
    file_ingest.start_file_ingest,
    ticket_load.start_ticket_load,
    sales_windows.start_sales_windows,
    live_audit.start_live_audit,
    cancel_match.start_cancel_match,
    bursts.start_burst_watch,
)

# Reports query the standard warehouse tables or a streaming job's stored data and return rows.
REPORTS = (
    diagnosis.audit_two_way,
    diagnosis.audit_failure_causes,
    diagnosis.audit_station_drilldown,
    tickets.ticket_fingerprint,
    tickets.ticket_amount_check,
    tickets.multi_draw_remainder,
    tickets.multi_draw_issue_drift,
    tickets.serial_conflicts,
    tickets.sales_outside_window,
    decoded.bet_maps_check,
    feeds.feed_amount_balance,
    feeds.feed_reject_summary,
    feeds.station_counter_gaps,
    feeds.late_load_report,
    facts.star_control_totals,
    facts.fact_orphan_keys,
    facts.fact_ticket_integrity,
    facts.fact_key_agreement,
    loads.decoded_to_fact_balance,
    loads.draw_load_coverage,
    pack_checks.pack_value_check,
    pack_checks.pack_catalog_check,
    pack_checks.pack_custody_breaks,
    play_codes.play_code_lookup,
    fact_loads.fact_level_keys,
    bets.board_decode,
    bets.board_text_round_trip,
    bets.bet_text_decode,
    bets.multi_draw_calendar_expand,
    bets.system_bet_expand,
    bets.number_popularity,
    bets.digit_game_exposure,
    sales.play_family_sales,
    sales.draw_sales_trend,
    sales.sales_before_close,
    sales.advance_sales_balance,
    stations.top_stations,
    stations.station_daily_sales,
    stations.station_day_outliers,
    stations.audit_ticket_sample,
    stations.operator_cancel_rates,
    stations.station_successor_resolve,
    packs.instant_net_sales,
    packs.pack_stock_by_holder,
    estimates.approx_active_stations,
    estimates.approx_ticket_amount_quantiles,
    estimates.approx_popular_boards,
    fraud.station_fraud_ranking,
    reaudit.verdict_history,
    file_ingest.ingested_files,
    ticket_load.loaded_draws,
    sales_windows.stored_windows,
    live_audit.stored_verdicts,
    cancel_match.stored_findings,
    bursts.stored_bursts,
)
