"""Every query with reference SQL returns exactly the rows the SQL states.

Run on the smallest scale and on the copy of the tables with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from candlekeep.plans import candles, catalogue, gaps, stored, streams, sync
from tests.frames import assert_same_rows, duck

CASES = {
    "select_series": (stored.select_series, stored.SELECT_SERIES_SQL),
    "time_range": (stored.time_range, stored.TIME_RANGE_SQL),
    "latest_candle_of_series": (stored.latest_candle_of_series, stored.LATEST_CANDLE_OF_SERIES_SQL),
    "newest_candles": (stored.newest_candles, stored.NEWEST_CANDLES_SQL),
    "duplicate_keys": (stored.duplicate_keys, stored.DUPLICATE_KEYS_SQL),
    "latest_start": (stored.latest_start, stored.LATEST_START_SQL),
    "distinct_intervals": (stored.distinct_intervals, stored.DISTINCT_INTERVALS_SQL),
    "find_gaps": (gaps.find_gaps, gaps.FIND_GAPS_SQL),
    "find_gaps_pooled": (gaps.find_gaps_pooled, gaps.FIND_GAPS_POOLED_SQL),
    "overlapping_candles": (gaps.overlapping_candles, gaps.OVERLAPPING_CANDLES_SQL),
    "chunk_ranges": (gaps.chunk_ranges, gaps.CHUNK_RANGES_SQL),
    "gap_summary": (gaps.gap_summary, gaps.GAP_SUMMARY_SQL),
    "fetch_ranges": (gaps.fetch_ranges, gaps.FETCH_RANGES_SQL),
    "gaps_after_backfill": (gaps.gaps_after_backfill, gaps.GAPS_AFTER_BACKFILL_SQL),
    "backfill_run_report": (gaps.backfill_run_report, gaps.BACKFILL_RUN_REPORT_SQL),
    "decode_candle_pages": (candles.decode_candle_pages, candles.DECODE_CANDLE_PAGES_SQL),
    "candle_page_rejects": (candles.candle_page_rejects, candles.CANDLE_PAGE_REJECTS_SQL),
    "latest_candle_versions": (candles.latest_candle_versions, candles.LATEST_CANDLE_VERSIONS_SQL),
    "convert_epochs": (candles.convert_epochs, candles.CONVERT_EPOCHS_SQL),
    "late_pages": (candles.late_pages, candles.LATE_PAGES_SQL),
    "normalize_intervals": (candles.normalize_intervals, candles.NORMALIZE_INTERVALS_SQL),
    "replayed_pages": (candles.replayed_pages, candles.REPLAYED_PAGES_SQL),
    "first_history_page": (candles.first_history_page, candles.FIRST_HISTORY_PAGE_SQL),
    "stream_revisions": (streams.stream_revisions, candles.STREAM_REVISIONS_SQL),
    "stream_quarantine": (streams.stream_quarantine, streams.STREAM_QUARANTINE_SQL),
    "timeframe_spans": (sync.timeframe_spans, sync.TIMEFRAME_SPANS_SQL),
    "series_grid": (sync.series_grid, sync.SERIES_GRID_SQL),
    "resume_points": (sync.resume_points, sync.RESUME_POINTS_SQL),
    "due_series": (sync.due_series, sync.DUE_SERIES_SQL),
    "incremental_windows": (sync.incremental_windows, sync.INCREMENTAL_WINDOWS_SQL),
    "cold_start_windows": (sync.cold_start_windows, sync.COLD_START_WINDOWS_SQL),
    "catch_up_windows": (sync.catch_up_windows, sync.CATCH_UP_WINDOWS_SQL),
    "plan_sync_requests": (sync.plan_sync_requests, sync.PLAN_SYNC_REQUESTS_SQL),
    "request_urls": (sync.request_urls, sync.REQUEST_URLS_SQL),
    "watchlist_problems": (sync.watchlist_problems, sync.WATCHLIST_PROBLEMS_SQL),
    "series_health_report": (sync.series_health_report, sync.SERIES_HEALTH_REPORT_SQL),
    "service_startup": (sync.service_startup, sync.SERVICE_STARTUP_SQL),
    "ingest_run_report": (sync.ingest_run_report, sync.INGEST_RUN_REPORT_SQL),
    "decode_spot_catalogue": (catalogue.decode_spot_catalogue, catalogue.DECODE_SPOT_CATALOGUE_SQL),
    "decode_futures_catalogue": (catalogue.decode_futures_catalogue, catalogue.DECODE_FUTURES_CATALOGUE_SQL),
    "catalogue_rejects": (catalogue.catalogue_rejects, catalogue.CATALOGUE_REJECTS_SQL),
    "coerce_numbers": (catalogue.coerce_numbers, catalogue.COERCE_NUMBERS_SQL),
    "count_assets": (catalogue.count_assets, catalogue.COUNT_ASSETS_SQL),
    "duplicate_listing_keys": (catalogue.duplicate_listing_keys, catalogue.DUPLICATE_LISTING_KEYS_SQL),
    "listing_changes": (catalogue.listing_changes, catalogue.LISTING_CHANGES_SQL),
    "select_watched_assets": (catalogue.select_watched_assets, catalogue.SELECT_WATCHED_ASSETS_SQL),
    "audit_symbol_parts": (catalogue.audit_symbol_parts, catalogue.AUDIT_SYMBOL_PARTS_SQL),
    "audit_blank_fields": (catalogue.audit_blank_fields, catalogue.AUDIT_BLANK_FIELDS_SQL),
    "drop_field": (catalogue.drop_listing_field, catalogue.DROP_FIELD_SQL),
}

# Jobs whose written rows get a fresh object_id of their own: compared without it.
OPEN_ID_CASES = {
    "ingest_candle_pages": (candles.ingest_candle_pages, candles.INGEST_CANDLE_PAGES_SQL),
    "stream_candle_pages": (streams.stream_candle_pages, candles.INGEST_CANDLE_PAGES_SQL),
    "backfill_gaps": (gaps.backfill_gaps, gaps.BACKFILL_GAPS_SQL),
    "sync_once": (sync.sync_once, sync.SYNC_ONCE_SQL),
    "catch_up_sync": (sync.catch_up_sync, sync.CATCH_UP_SYNC_SQL),
    "futures_sync": (sync.futures_sync, sync.FUTURES_SYNC_SQL),
    "refresh_listings": (catalogue.refresh_listings, catalogue.REFRESH_LISTINGS_SQL),
    "refresh_futures_listings": (catalogue.refresh_futures_listings, catalogue.REFRESH_FUTURES_LISTINGS_SQL),
    "bootstrap_listings": (catalogue.bootstrap_listings, catalogue.BOOTSTRAP_LISTINGS_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, folder, name):
    job, sql = CASES[name]
    root = f"{tables}/{folder}"
    assert_same_rows(job(spark, root), duck(root).sql(sql).df())


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(OPEN_ID_CASES))
def test_written_tables_match_reference_sql(spark, tables, folder, name):
    job, sql = OPEN_ID_CASES[name]
    root = f"{tables}/{folder}"
    got = job(spark, root)
    assert_same_rows(got, duck(root).sql(sql).df(), ignore=("object_id",))
    assert got.select("object_id").distinct().count() == got.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_log(spark, tables, folder):
    root = f"{tables}/{folder}"
    got = candles.upsert_log(spark, root)
    assert_same_rows(got, duck(root).sql(candles.UPSERT_LOG_SQL).df(), ignore=("elapsed_s",))
    assert got.where("elapsed_s >= 0").count() == 1
