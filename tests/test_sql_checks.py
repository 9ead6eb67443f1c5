"""Jobs whose result can be stated in SQL, checked against DuckDB on the odd and smallest tables."""
from __future__ import annotations

import pytest

from pricecast.plans import analysis, currency, evaluation, histories, ingest, prices, weather
from pricecast.streaming import incremental
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = {
    "clean_price_history": (prices.clean_price_history, prices.CLEAN_PRICE_HISTORY_SQL),
    "series_inventory": (prices.series_inventory, prices.SERIES_INVENTORY_SQL),
    "price_series_scan": (prices.price_series_scan, prices.PRICE_SERIES_SCAN_SQL),
    "price_spike_screen": (prices.price_spike_screen, prices.PRICE_SPIKE_SCREEN_SQL),
    "grid_feed_gaps": (ingest.grid_feed_gaps, ingest.GRID_FEED_GAPS_SQL),
    "station_register": (weather.station_register, weather.STATION_REGISTER_SQL),
    "skip_series_head": (prices.skip_series_head, prices.SKIP_SERIES_HEAD_SQL),
    "boxcox_series": (prices.boxcox_series, prices.BOXCOX_SERIES_SQL),
    "monthly_spine_interpolated": (prices.monthly_spine_interpolated, prices.MONTHLY_SPINE_INTERPOLATED_SQL),
    "holdout_split": (prices.holdout_split, prices.HOLDOUT_SPLIT_SQL),
    "holdout_facts": (prices.holdout_facts, prices.HOLDOUT_FACTS_SQL),
    "price_lags": (prices.price_lags, prices.PRICE_LAGS_SQL),
    "tree_missing_indicator": (prices.tree_missing_indicator, prices.TREE_MISSING_INDICATOR_SQL),
    "rolling_price_stats": (prices.rolling_price_stats, prices.ROLLING_PRICE_STATS_SQL),
    "rolling_stat_lags": (prices.rolling_stat_lags, prices.ROLLING_STAT_LAGS_SQL),
    "month_profile": (prices.month_profile, prices.MONTH_PROFILE_SQL),
    "month_profile_attach": (prices.month_profile_attach, prices.MONTH_PROFILE_ATTACH_SQL),
    "yearly_stats": (prices.yearly_stats, prices.YEARLY_STATS_SQL),
    "differenced_series": (prices.differenced_series, prices.DIFFERENCED_SERIES_SQL),
    "expanding_folds": (prices.expanding_folds, prices.EXPANDING_FOLDS_SQL),
    "seasonal_naive_accuracy": (prices.seasonal_naive_accuracy, prices.SEASONAL_NAIVE_ACCURACY_SQL),
    "fx_per_unit": (currency.fx_per_unit, currency.FX_PER_UNIT_SQL),
    "fx_monthly_median": (currency.fx_monthly_median, currency.FX_MONTHLY_MEDIAN_SQL),
    "fx_scenario_override": (currency.fx_scenario_override, currency.FX_SCENARIO_OVERRIDE_SQL),
    "price_fx_join": (currency.price_fx_join, currency.PRICE_FX_JOIN_SQL),
    "fx_lag_features": (currency.fx_lag_features, currency.FX_LAG_FEATURES_SQL),
    "clean_weather_obs": (weather.clean_weather_obs, weather.CLEAN_WEATHER_OBS_SQL),
    "clean_stations": (weather.clean_stations, weather.CLEAN_STATIONS_SQL),
    "weather_daily": (weather.weather_daily, weather.WEATHER_DAILY_SQL),
    "weather_doy_climatology": (weather.weather_doy_climatology, weather.WEATHER_DOY_CLIMATOLOGY_SQL),
    "weather_season_index": (weather.weather_season_index, weather.WEATHER_SEASON_INDEX_SQL),
    "weather_weekly_lags": (weather.weather_weekly_lags, weather.WEATHER_WEEKLY_LAGS_SQL),
    "station_report_counts": (weather.station_report_counts, weather.STATION_REPORT_COUNTS_SQL),
}

CASES.update({
    "price_history_table": (histories.price_history_table, histories.PRICE_HISTORY_TABLE_SQL),
    "weather_history_table": (histories.weather_history_table, histories.WEATHER_HISTORY_TABLE_SQL),
    "acf_vectors": (analysis.acf_vectors, analysis.ACF_VECTORS_SQL),
    "stored_orders_attach": (analysis.stored_orders_attach, analysis.STORED_ORDERS_ATTACH_SQL),
    "criteria_compare": (analysis.criteria_compare, analysis.CRITERIA_COMPARE_SQL),
    "evaluation_table": (evaluation.evaluation_table, evaluation.EVALUATION_TABLE_SQL),
    "price_weather_attach": (weather.price_weather_attach, weather.PRICE_WEATHER_ATTACH_SQL),
    "invalid_fx_requests": (ingest.invalid_fx_requests, ingest.INVALID_FX_REQUESTS_SQL),
    "ingest_price_sheet": (ingest.ingest_price_sheet, ingest.INGEST_PRICE_SHEET_SQL),
    "ingest_grid_docs": (ingest.ingest_grid_docs, ingest.INGEST_GRID_DOCS_SQL),
    "page_links": (ingest.page_links, ingest.PAGE_LINKS_SQL),
    "weather_monthly_incremental": (incremental.weather_monthly_incremental,
                                    incremental.WEATHER_MONTHLY_INCREMENTAL_SQL),
    "price_history_incremental": (incremental.price_history_incremental,
                                  incremental.PRICE_HISTORY_INCREMENTAL_SQL),
    "ingest_weather_pages": (ingest.ingest_weather_pages, ingest.INGEST_WEATHER_PAGES_SQL),
    "weather_reject_report": (ingest.weather_reject_report, ingest.WEATHER_REJECT_REPORT_SQL),
    "detrended_series": (analysis.detrended_series, analysis.DETRENDED_SERIES_SQL),
    "monthly_first_resample": (analysis.monthly_first_resample, analysis.MONTHLY_FIRST_RESAMPLE_SQL),
    "union_price_sources": (ingest.union_price_sources, ingest.UNION_PRICE_SOURCES_SQL),
    "ingest_fx_docs": (ingest.ingest_fx_docs, ingest.INGEST_FX_DOCS_SQL),
    "weather_scenario_future": (weather.weather_scenario_future, weather.WEATHER_SCENARIO_FUTURE_SQL),
})


def run_case(spark, data_dir, name):
    fn, sql = CASES[name]
    got = fn(spark, data_dir).toPandas()
    want = duck_for(data_dir).execute(sql).df()
    assert_same_rows(got, want)
    return len(want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    run_case(spark, odd_dir, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_smallest_tables(spark, small_dir, name):
    run_case(spark, small_dir, name)

