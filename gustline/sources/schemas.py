"""Declared schemas of the input tables.

Every reader passes one of these to ``spark.read.schema``, so a file whose
columns drift is caught at the scan instead of being inferred silently.
"""

from pyspark.sql import types as T

WIND_OBS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("valid_time", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("u100", T.DoubleType()),
    T.StructField("v100", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

FARM_SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("curve_id", T.LongType()),
    T.StructField("capacity_mw", T.DoubleType()),
    T.StructField("n_turbines", T.IntegerType()),
    T.StructField("hub_height_m", T.DoubleType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("operator_name", T.StringType()),
])

POWER_CURVES = T.StructType([
    T.StructField("curve_id", T.LongType()),
    T.StructField("wind_speed_ms", T.DoubleType()),
    T.StructField("power_kw", T.DoubleType()),
])

PRICE_TICKS = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("day_ahead_eur_mwh", T.DoubleType()),
    T.StructField("intraday_eur_mwh", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

REDISPATCH_LOG = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("load_decrease", T.DoubleType()),
    T.StructField("load_decrease_mw", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

H2_SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("scenario_name", T.StringType()),
    T.StructField("h2_price_eur_kg", T.DoubleType()),
    T.StructField("var_om_eur_kg", T.DoubleType()),
    T.StructField("electrolyzer_mw", T.DoubleType()),
    T.StructField("min_load_frac", T.DoubleType()),
    T.StructField("kwh_per_kg", T.DoubleType()),
    T.StructField("capex_eur_kw", T.DoubleType()),
    T.StructField("opex_frac", T.DoubleType()),
    T.StructField("wacc", T.DoubleType()),
    T.StructField("lifetime_years", T.IntegerType()),
    T.StructField("strict_decision", T.BooleanType()),
    T.StructField("allow_grid_import", T.BooleanType()),
    T.StructField("tank_t", T.DoubleType()),
    T.StructField("initial_fill_frac", T.DoubleType()),
    T.StructField("demand_kg_h", T.DoubleType()),
    T.StructField("store_threshold_eur_mwh", T.DoubleType()),
    T.StructField("target_reliability", T.DoubleType()),
])

DISPATCH_ORDERS = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("store_decision", T.IntegerType()),
    T.StructField("issued_at", T.TimestampType()),
])

H2_DEMAND = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("offtaker_id", T.LongType()),
    T.StructField("delivery_hour", T.TimestampType()),
    T.StructField("demand_kg", T.DoubleType()),
    T.StructField("sent_at", T.TimestampType()),
])

TURBINE_OUTAGES = T.StructType([
    T.StructField("outage_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("turbine_no", T.IntegerType()),
    T.StructField("start_at", T.TimestampType()),
    T.StructField("end_at", T.TimestampType()),
    T.StructField("cause", T.StringType()),
])

TABLES = {
    "wind_obs": WIND_OBS,
    "farm_sites": FARM_SITES,
    "power_curves": POWER_CURVES,
    "price_ticks": PRICE_TICKS,
    "redispatch_log": REDISPATCH_LOG,
    "h2_scenarios": H2_SCENARIOS,
    "dispatch_orders": DISPATCH_ORDERS,
    "h2_demand": H2_DEMAND,
    "turbine_outages": TURBINE_OUTAGES,
}
