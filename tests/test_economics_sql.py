"""Economics jobs agree with independent SQL statements over the same tables."""

import pytest

from compare import assert_same_rows
from gustline.plans import economics as E

CASES = [
    (E.site_hourly_speed, E.SITE_HOURLY_SPEED_SQL),
    (E.spatial_mean_speed, E.SPATIAL_MEAN_SPEED_SQL),
    (E.ramp_power, E.RAMP_POWER_SQL),
    (E.curve_power, E.CURVE_POWER_SQL),
    (E.build_hourly_table, E.BUILD_HOURLY_TABLE_SQL),
    (E.baseline_revenue, E.BASELINE_REVENUE_SQL),
    (E.capture_price, E.CAPTURE_PRICE_SQL),
    (E.negative_revenue_hours, E.NEGATIVE_REVENUE_HOURS_SQL),
    (E.zone_hourly_supply, E.ZONE_HOURLY_SUPPLY_SQL),
    (E.first_hours_preview, E.FIRST_HOURS_PREVIEW_SQL),
    (E.breakeven_prices, E.BREAKEVEN_PRICES_SQL),
    (E.price_dispatch_hourly, E.PRICE_DISPATCH_HOURLY_SQL),
    (E.hybrid_uplift, E.HYBRID_UPLIFT_SQL),
    (E.electrolyzer_costs, E.ELECTROLYZER_COSTS_SQL),
    (E.simple_payback, E.SIMPLE_PAYBACK_SQL),
    (E.levelized_cost_h2, E.LEVELIZED_COST_H2_SQL),
    (E.project_cash_flows, E.PROJECT_CASH_FLOWS_SQL),
    (E.net_present_value, E.NET_PRESENT_VALUE_SQL),
    (E.top_sites_by_npv, E.TOP_SITES_BY_NPV_SQL),
    (E.monthly_revenue, E.MONTHLY_REVENUE_SQL),
    (E.notable_months, E.NOTABLE_MONTHS_SQL),
    (E.fleet_scenario_summary, E.FLEET_SCENARIO_SUMMARY_SQL),
    (E.scenario_sensitivity, E.SCENARIO_SENSITIVITY_SQL),
    (E.breakeven_capex, E.BREAKEVEN_CAPEX_SQL),
    (E.electrolyzer_utilization, E.ELECTROLYZER_UTILIZATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    n = assert_same_rows(job(spark, sf001), duck001, sql)
    assert n > 0
