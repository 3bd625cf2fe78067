"""Every named query with a DuckDB statement agrees with it, on clean and on dirty tables."""

import os

import pytest

from slotplan import catalog, duckdb_sql
from tests.oracle import assert_same, duck

# Queries whose result is exactly stated by a DuckDB statement of the same name in upper case.
EXACT = [
    "eligibility", "valid_days", "offer_quarantine", "offer_quality_summary", "duplicate_offers",
    "unscheduled_customers", "pick_path_counts", "day_supply", "day_scarcity", "day_weights",
    "cumulative_weights", "random_day", "uniform_day", "roulette_day", "assign_days", "day_load",
    "customer_fitness", "offer_schedule", "overall_performance", "uniform_schedule",
    "random_pick_schedule", "optimal_fitness", "fitness_gap", "fitness_distribution",
    "fitness_by_offer_count", "weekday_workload", "product_day_mix", "top_fitness_customers",
    "weekly_calendar", "calendar_entries", "schedule_violations", "method_comparison", "seed_sweep",
    "incumbent_plan_clean", "incumbent_fitness", "incumbent_score", "incumbent_violations",
    "incumbent_calendar", "score_band", "customer_fitness_comparison", "plan_diff",
    "latest_change_per_offer", "out_of_order_updates", "eligibility_merge", "eligibility_as_of",
    "changed_customers", "eligibility_diff", "schedule_after_updates", "fitness_change_after_updates",
]
# A faster subset for the dirty copy of the tables.
DIRTY = [
    "eligibility", "offer_quarantine", "offer_quality_summary", "duplicate_offers", "unscheduled_customers",
    "pick_path_counts", "offer_schedule", "optimal_fitness", "weekly_calendar", "schedule_violations",
    "incumbent_violations", "plan_diff", "eligibility_merge", "changed_customers", "eligibility_diff",
    "out_of_order_updates",
]


@pytest.fixture(scope="module")
def small_duck(sf_small):
    return duck(sf_small)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", EXACT)
def test_matches_duckdb_sql(spark, sf_small, small_duck, name):
    assert_same(getattr(catalog, name)(spark, sf_small), small_duck, getattr(duckdb_sql, name.upper()))


@pytest.mark.parametrize("name", DIRTY)
def test_matches_duckdb_sql_on_dirty_tables(spark, odd_dir, odd_duck, name):
    assert_same(getattr(catalog, name)(spark, odd_dir), odd_duck, getattr(duckdb_sql, name.upper()))
