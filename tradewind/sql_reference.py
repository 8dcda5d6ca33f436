"""Independent DuckDB SQL for the jobs whose result plain SQL can state.

Each ``.sql`` file sits beside the operator module it checks and is named for
what it computes; the tests run it over the same tables and compare results.
"""

from __future__ import annotations

from importlib import resources

# Job name -> (package holding the file, file name).
REFERENCE_FILES: dict[str, tuple[str, str]] = {
    "fill_gaps": ("tradewind.operators", "gap_filled_minute_bars.sql"),
    "daily_live_reconciliation": ("tradewind.operators", "history_live_reconciliation.sql"),
    "off_grid_bars": ("tradewind.operators", "off_session_bars.sql"),
    "conversion_rejects": ("tradewind.operators", "rejected_conversion_records.sql"),
    "payload_quarantine": ("tradewind.sources", "unusable_history_responses.sql"),
    "normalize_bars": ("tradewind.operators", "normalized_minute_bars.sql"),
    "quality_gate": ("tradewind.operators", "gated_minute_bars.sql"),
    "rejected_batches": ("tradewind.operators", "rejected_bar_batches.sql"),
    "dedup_keep_last": ("tradewind.operators", "latest_minute_deliveries.sql"),
    "session_grid": ("tradewind.operators", "session_grid_slots.sql"),
    "align_to_grid": ("tradewind.operators", "grid_aligned_bars.sql"),
    "resample_ohlcv": ("tradewind.operators", "thirty_minute_bars.sql"),
    "resample_many": ("tradewind.operators", "multi_resolution_bars.sql"),
    "price_load_job": ("tradewind.operators", "price_load_tables.sql"),
    "load_summary": ("tradewind.operators", "price_load_summary.sql"),
    "price_backfill_runs": ("tradewind.operators", "backfilled_minute_bars.sql"),
    "bar_quality_report": ("tradewind.operators", "minute_bar_quality.sql"),
    "derivative_price_load_job": ("tradewind.operators", "derivative_price_tables.sql"),
    "daily_price_run": ("tradewind.operators", "daily_run_bars.sql"),
    "latest_by_key": ("tradewind.operators", "current_corporate_actions.sql"),
    "action_rates": ("tradewind.operators", "corporate_action_rates.sql"),
    "adjustment_intervals": ("tradewind.operators", "adjustment_intervals.sql"),
    "cumulative_factors": ("tradewind.operators", "cumulative_adjustment_factors.sql"),
    "adjust_prices": ("tradewind.operators", "adjusted_daily_prices.sql"),
    "adjusted_weekly_bars": ("tradewind.operators", "adjusted_weekly_bars.sql"),
    "weekly_bars": ("tradewind.operators", "weekly_bars_from_daily.sql"),
    "compact_table": ("tradewind.operators", "current_daily_bars.sql"),
    "merge_bar_states": ("tradewind.operators", "merged_live_bars.sql"),
    "unified_daily_bars": ("tradewind.operators", "unified_daily_series.sql"),
    "delete_where": ("tradewind.operators", "daily_bars_after_delete.sql"),
    "delete_slices": ("tradewind.operators", "daily_bars_after_slice_delete.sql"),
    "replace_slices": ("tradewind.operators", "daily_bars_after_live_reload.sql"),
    "expiry_calendar": ("tradewind.operators", "monthly_expiry_days.sql"),
    "contract_calendar": ("tradewind.operators", "listed_contract_calendar.sql"),
    "resolve_symbols": ("tradewind.operators", "resolved_symbols.sql"),
    "normalize_events": ("tradewind.operators", "normalized_events.sql"),
    "events_on_date": ("tradewind.operators", "events_of_one_day.sql"),
    "event_load_job": ("tradewind.operators", "loaded_event_table.sql"),
    "event_digest": ("tradewind.operators", "daily_event_messages.sql"),
    "normalize_ad_rows": ("tradewind.operators", "normalized_ad_rows.sql"),
    "select_campaigns": ("tradewind.operators", "selected_campaign_ids.sql"),
    "filter_by_campaigns": ("tradewind.operators", "selected_campaign_rows.sql"),
    "ranked_pages": ("tradewind.operators", "ranked_report_pages.sql"),
    "spend_cutoff": ("tradewind.operators", "spend_cutoff_rows.sql"),
    "spend_coverage_report": ("tradewind.operators", "daily_spend_coverage.sql"),
    "ad_report_totals": ("tradewind.operators", "daily_report_totals.sql"),
    "ad_report": ("tradewind.operators", "campaign_day_report.sql"),
    "ad_spend_job": ("tradewind.operators", "daily_ad_spend_report.sql"),
    "enrich_conversions": ("tradewind.operators", "enriched_conversions.sql"),
    "conversion_load_job": ("tradewind.operators", "conversion_table.sql"),
    "conversion_replay": ("tradewind.operators", "replayed_conversions.sql"),
    "key_audit": ("tradewind.operators", "order_key_audit.sql"),
    "payout_summary": ("tradewind.operators", "monthly_payout_summary.sql"),
    "map_columns": ("tradewind.operators", "mapped_payout_columns.sql"),
    "decode_bar_arrays": ("tradewind.sources", "array_history_bars.sql"),
    "decode_bar_records": ("tradewind.sources", "record_history_bars.sql"),
    "decode_events": ("tradewind.sources", "decoded_vendor_events.sql"),
    "fetch_manifest": ("tradewind.sources", "vendor_fetch_manifest.sql"),
    "run_manifest_summary": ("tradewind.sources", "fetch_day_summary.sql"),
    "payload_price_load_job": ("tradewind.sources", "normalized_payload_bars.sql"),
    "write_staged": ("tradewind.sources", "staged_batch_manifest.sql"),
    "load_windows": ("tradewind.sources", "daily_load_windows.sql"),
    "incremental_scan": ("tradewind.sources", "incremental_reads.sql"),
    "export_csv": ("tradewind.sinks", "exported_events.sql"),
    "append_rows": ("tradewind.sinks", "appended_events.sql"),
    "copy_table": ("tradewind.sinks", "copied_actions.sql"),
    "write_bar_table": ("tradewind.sinks", "stored_minute_bars.sql"),
    "event_price_reaction": ("tradewind.operators", "event_price_changes.sql"),
    "adjustment_audit": ("tradewind.operators", "adjustment_jumps.sql"),
    "continuous_futures_bars": ("tradewind.operators", "continuous_futures_series.sql"),
    "lookback_loss_report": ("tradewind.operators", "lookback_losses.sql"),
    "vendor_price_load_job": ("tradewind.sources", "vendor_bar_tables.sql"),
    "daily_history_load_job": ("tradewind.sources", "updated_daily_history.sql"),
    "price_tables_written": ("tradewind.operators", "reloaded_price_tables.sql"),
    "marketing_return_report": ("tradewind.operators", "daily_marketing_return.sql"),
    "price_refetch_plan": ("tradewind.operators", "days_to_refetch.sql"),
    "stream_live_bars": ("tradewind.streaming", "live_daily_bars.sql"),
    "stream_state_merge": ("tradewind.operators", "merged_live_bars.sql"),
    "stream_upsert": ("tradewind.operators", "replayed_conversions.sql"),
    "stream_event_load": ("tradewind.operators", "loaded_event_table.sql"),
    "stream_ad_totals": ("tradewind.operators", "daily_report_totals.sql"),
}


def reference_sql() -> dict[str, str]:
    out = {}
    for name, (package, filename) in REFERENCE_FILES.items():
        out[name] = resources.files(package).joinpath(filename).read_text(encoding="utf-8")
    return out
