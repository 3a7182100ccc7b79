"""Economics job: hourly power and prices to revenue, hydrogen dispatch and appraisal.

Flow: clean wind -> first-cell speed -> ramp power -> join zone price (hourly
fact table) -> sell-only KPIs; hourly x scenarios -> price dispatch ->
per-site/scenario totals -> CAPEX/OPEX -> cash flows -> NPV and IRR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.calendar import month_label
from gustline.operators import dispatch as D
from gustline.operators import finance as V
from gustline.operators import market as M
from gustline.operators import scenarios as SV
from gustline.operators.dims import checked_broadcast
from gustline.plans.common import (CLEAN_WIND_SQL, CURVE_SQL, HOURLY_SQL, curve_hours, ramp_sql, first_cell_speeds, hourly_facts, mean_speeds,
                                   ramp_hours, scenarios)
from gustline.session import new_run_dir
from gustline.sources.sinks import write_parquet
from gustline.sources.tables import read_table

KEYS = ["site_id", "scenario_id"]


# ---- speeds and power -------------------------------------------------------------

def site_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly wind speed per farm at its first grid cell."""
    return first_cell_speeds(spark, data_dir)


def spatial_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly wind speed per farm as the mean of its cells' speeds, with the cell count."""
    return mean_speeds(spark, data_dir)


def ramp_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farm power per hour by the linear ramp on the farm's capacity."""
    return ramp_hours(spark, data_dir).select("site_id", "ts", "wind_speed_ms", "power_mw")


def curve_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farm power per hour from the turbine's interpolated power curve."""
    return curve_hours(spark, data_dir).select("site_id", "ts", "wind_speed_ms", "turbine_kw", "farm_mw")


# ---- hourly fact table and sell-only KPIs -----------------------------------------

def build_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly fact table, write it partitioned by site and UTC month, read it back."""
    hourly = hourly_facts(spark, data_dir).withColumn("month", F.date_format("ts", "yyyy-MM"))
    path = write_parquet(hourly, new_run_dir(spark, "hourly_table", data_dir) + "/hourly",
                         partition_by=["site_id", "month"])
    return spark.read.schema(hourly.schema).parquet(path).select(*M.HOURLY_COLUMNS)


def baseline_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-only revenue per farm over the whole input."""
    return M.baseline_revenue(hourly_facts(spark, data_dir))


def capture_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture price and cannibalization per farm."""
    return M.capture_price(hourly_facts(spark, data_dir))


def negative_revenue_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with negative revenue per farm and their sum."""
    return M.negative_revenue_hours(hourly_facts(spark, data_dir))


def zone_hourly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet supply, zone price and market value per zone and hour."""
    return M.zone_hourly_supply(hourly_facts(spark, data_dir))


def first_hours_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest hourly rows of each farm (a per-site top-k, limited before the shuffle)."""
    w = Window.partitionBy("site_id").orderBy("ts")
    return (hourly_facts(spark, data_dir).withColumn("_n", F.row_number().over(w))
            .filter(F.col("_n") <= 5)
            .select("site_id", "ts", "wind_speed_ms", "price_eur_mwh", "power_mw"))


# ---- dispatch -------------------------------------------------------------------

def breakeven_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net hydrogen breakeven price per scenario."""
    return D.breakeven_prices(scenarios(spark, data_dir))


def dispatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows expanded by every scenario with the price-dispatch columns."""
    return D.price_dispatch(hourly_facts(spark, data_dir), scenarios(spark, data_dir))


def price_dispatch_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price-gated dispatch per farm and scenario."""
    return dispatch_rows(spark, data_dir).select(
        "site_id", "ts", "scenario_id", "power_mw", "price_eur_mwh", "electrolyzer_mw",
        "grid_revenue_eur", "h2_revenue_eur", "h2_kg")


def _uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.hybrid_uplift(dispatch_rows(spark, data_dir))


def hybrid_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid revenue, hydrogen and uplift over sell-only per farm and scenario."""
    return _uplift(spark, data_dir).select(
        *KEYS, "grid_revenue_eur", "h2_revenue_eur", "h2_kg", "hybrid_revenue_eur",
        "baseline_revenue_eur", "uplift_eur", "opportunity_cost_eur")


def monthly_revenue_rows(dispatched: DataFrame) -> DataFrame:
    """Monthly grid, hydrogen and baseline revenue (MEUR) with empty months as 0."""
    month = F.trunc("ts", "month")
    agg = dispatched.groupBy(*KEYS, month.alias("month_start")).agg(
        F.sum("grid_revenue_eur").alias("_grid"),
        F.sum("h2_revenue_eur").alias("_h2"),
        F.sum(F.col("power_mw") * F.col("price_eur_mwh")).alias("_base"))
    spine = (agg.groupBy(*KEYS).agg(F.min("month_start").alias("_lo"), F.max("month_start").alias("_hi"))
             .select(*KEYS, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH")))
                     .alias("month_start")))
    full = spine.join(agg, [*KEYS, "month_start"], "left")
    return full.select(
        *KEYS,
        F.last_day("month_start").alias("month_end"),
        month_label("month_start").alias("month_label"),
        (F.coalesce("_grid", F.lit(0.0)) / 1e6).alias("grid_meur"),
        (F.coalesce("_h2", F.lit(0.0)) / 1e6).alias("h2_meur"),
        (F.coalesce("_base", F.lit(0.0)) / 1e6).alias("baseline_meur"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue in MEUR per farm and scenario, every month from first to last."""
    return monthly_revenue_rows(dispatch_rows(spark, data_dir))


def notable_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months where hybrid operation lifted revenue, or hydrogen earned, over 0.1 MEUR."""
    m = monthly_revenue(spark, data_dir)
    hybrid = F.col("grid_meur") + F.col("h2_meur")
    return m.select(*KEYS, "month_end", hybrid.alias("hybrid_meur"),
                    (hybrid - F.col("baseline_meur")).alias("uplift_meur"),
                    ((hybrid - F.col("baseline_meur")) > 0.1).alias("uplift_flag"),
                    (F.col("h2_meur") > 0.1).alias("h2_flag"))


# ---- appraisal -------------------------------------------------------------------

def electrolyzer_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """CAPEX, OPEX, capital recovery factor and annualized CAPEX per scenario."""
    return V.electrolyzer_costs(scenarios(spark, data_dir))


def simple_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years to recover CAPEX from the yearly uplift."""
    return V.simple_payback(_uplift(spark, data_dir), scenarios(spark, data_dir))


def levelized_cost_h2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levelized cost of hydrogen per farm and scenario."""
    return V.levelized_cost(_uplift(spark, data_dir), scenarios(spark, data_dir))


def project_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly cash flows of the investment per farm and scenario."""
    return V.cash_flows(_uplift(spark, data_dir), scenarios(spark, data_dir))


def net_present_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPV at the scenario's WACC per farm and scenario."""
    return V.net_present_value(project_cash_flows(spark, data_dir))


def internal_rate_of_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """IRR per farm and scenario; NULL when the flows never repay the CAPEX."""
    return V.internal_rate_of_return(project_cash_flows(spark, data_dir))


def breakeven_capex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest electrolyzer CAPEX (total and per kW) at which NPV is zero, per farm and scenario.

    The price a project can pay for its electrolyzer: above it, the NPV at the
    scenario's WACC turns negative; the headroom compares it with the CAPEX
    per kW the scenario assumes.
    """
    return V.breakeven_capex(_uplift(spark, data_dir), scenarios(spark, data_dir))


def electrolyzer_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating hours, full-load hours and utilization of the electrolyzer per farm, scenario and month.

    Full-load hours (energy taken over rated size) drive the cost of hydrogen;
    utilization is that energy over what the electrolyzer could take in the
    hours observed.  ``month`` is the first day of the UTC month.
    """
    agg = dispatch_rows(spark, data_dir).groupBy(*KEYS, F.trunc("ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("electrolyzer_mw") > 0).alias("operating_hours"),
        F.sum("electrolyzer_mw").alias("energy_mwh"),
        F.sum("h2_kg").alias("h2_kg"))
    sizes = checked_broadcast(scenarios(spark, data_dir).select("scenario_id", F.col("electrolyzer_mw").alias("_size")))
    size = F.col("_size")
    return agg.join(sizes, "scenario_id").select(
        *KEYS, "month", "hours", "operating_hours", "energy_mwh", "h2_kg",
        F.when(size > 0, F.col("energy_mwh") / size).alias("full_load_hours"),
        F.when(size > 0, 100.0 * F.col("energy_mwh") / (size * F.col("hours"))).alias("utilization_pct"))


def top_sites_by_npv(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` farms with the highest NPV in each scenario (ties to the smaller site id)."""
    npv = net_present_value(spark, data_dir)
    w = Window.partitionBy("scenario_id").orderBy(F.col("npv_eur").desc(), F.col("site_id"))
    return (npv.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("scenario_id", "rank", "site_id", "npv_eur"))


def appraisal(uplift: DataFrame, scen: DataFrame) -> DataFrame:
    """Uplift totals joined with NPV and IRR per site and scenario."""
    flows = V.cash_flows(uplift, scen)
    return (uplift.join(V.net_present_value(flows), KEYS)
            .join(V.internal_rate_of_return(flows), KEYS))


def fleet_scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet totals per scenario: revenue, hydrogen, uplift and how many farms pay back.

    The portfolio view of the economics job: one row per scenario with the
    number of farms, their summed baseline and hybrid revenue, hydrogen and
    uplift, and the number of farms whose electrolyzer NPV is positive.
    """
    scen = scenarios(spark, data_dir)
    per_site = appraisal(D.hybrid_uplift(D.price_dispatch(hourly_facts(spark, data_dir), scen)), scen)
    return per_site.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.sum("baseline_revenue_eur").alias("baseline_revenue_eur"),
        F.sum("hybrid_revenue_eur").alias("hybrid_revenue_eur"),
        F.sum("h2_kg").alias("h2_kg"),
        F.sum("uplift_eur").alias("uplift_eur"),
        F.count_if(F.col("npv_eur") > 0).alias("n_profitable"))


def economics_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole economics job for every farm and scenario.

    Writes the hourly fact table (partitioned by UTC date), the rejected price
    rows and the per-site, per-scenario summary under a fresh run folder, and
    returns the summary read back.
    """
    from gustline.sources.prices import price_rejects

    run = new_run_dir(spark, "economics_study", data_dir)
    write_parquet(price_rejects(read_table(spark, data_dir, "price_ticks")), f"{run}/price_rejects")
    hourly = hourly_facts(spark, data_dir).withColumn("date", F.to_date("ts"))
    write_parquet(hourly, f"{run}/hourly", partition_by=["date"])
    hourly = spark.read.parquet(f"{run}/hourly").drop("date")
    scen = scenarios(spark, data_dir)
    uplift = D.hybrid_uplift(D.price_dispatch(hourly, scen))
    summary = appraisal(uplift, scen).select(
        *KEYS, "hours", "baseline_revenue_eur", "hybrid_revenue_eur", "h2_kg", "uplift_eur",
        "npv_eur", "irr")
    write_parquet(summary, f"{run}/summary")
    return spark.read.parquet(f"{run}/summary")



def scenario_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uplift and NPV per farm as each scenario parameter is varied one at a time.

    For every farm and base scenario: the base case and one row per varied
    parameter (hydrogen price, electrolyzer size, CAPEX per kW) and factor,
    with the uplift over selling everything, the NPV, and both as changes
    against the base case -- the sensitivity table behind an investment
    decision.  Variants that change the dispatch are dispatched like
    scenarios (the hourly table is expanded by a checked broadcast of the
    variant table and only aggregated); CAPEX variants reuse the base case's
    uplift, since CAPEX does not change the dispatch.
    """
    variants = SV.scenario_variants(scenarios(spark, data_dir))
    dispatched = variants.filter(~F.col("parameter").isin(*SV.APPRAISAL_ONLY))
    uplift = D.hybrid_uplift(D.price_dispatch(hourly_facts(spark, data_dir), dispatched))
    source = F.when(F.col("parameter").isin(*SV.APPRAISAL_ONLY),
                    F.col("base_scenario_id") * SV.ID_STRIDE).otherwise(F.col("scenario_id"))
    vmap = checked_broadcast(variants.select(F.col("scenario_id").alias("_variant"),
                                             source.alias("_source")))
    uplift = (uplift.withColumnRenamed("scenario_id", "_source").join(vmap, "_source")
              .drop("_source").withColumnRenamed("_variant", "scenario_id"))
    npv = V.net_present_value(V.cash_flows(uplift, variants))
    labels = checked_broadcast(variants.select("scenario_id", "base_scenario_id", "parameter",
                                               "factor", "value"))
    rows = uplift.select(*KEYS, "uplift_eur").join(npv.select(*KEYS, "npv_eur"), KEYS).join(labels, "scenario_id")
    base = rows.filter(F.col("parameter") == "base").select(
        "site_id", "base_scenario_id", F.col("uplift_eur").alias("_base_uplift"),
        F.col("npv_eur").alias("_base_npv"))
    return rows.join(base, ["site_id", "base_scenario_id"]).select(
        "site_id", F.col("base_scenario_id").alias("scenario_id"), "parameter", "factor", "value",
        "uplift_eur", "npv_eur",
        (F.col("uplift_eur") - F.col("_base_uplift")).alias("uplift_change_eur"),
        (F.col("npv_eur") - F.col("_base_npv")).alias("npv_change_eur"))

# ---- SQL statements of the same results (DuckDB dialect), used to check the jobs ----


SITE_HOURLY_SPEED_SQL = f"WITH {CLEAN_WIND_SQL} SELECT site_id, ts, wind_speed_ms FROM first_speed"

SPATIAL_MEAN_SPEED_SQL = f"WITH {CLEAN_WIND_SQL} SELECT site_id, ts, wind_speed_ms, n_cells FROM mean_speed"

RAMP_POWER_SQL = f"""WITH {CLEAN_WIND_SQL}
SELECT s.site_id, s.ts, s.wind_speed_ms, {ramp_sql('s.wind_speed_ms', 'f.capacity_mw')} AS power_mw
FROM first_speed s JOIN farm_sites f USING (site_id)"""

CURVE_POWER_SQL = f"""WITH {CURVE_SQL}
SELECT site_id, ts, wind_speed_ms, turbine_kw, turbine_kw / 1000.0 * n_turbines AS farm_mw FROM curve_hourly"""

BUILD_HOURLY_TABLE_SQL = f"WITH {HOURLY_SQL} SELECT * FROM hourly"

BASELINE_REVENUE_SQL = f"""WITH {HOURLY_SQL}
SELECT site_id, count(*) AS hours, sum(power_mw) AS energy_mwh,
       sum(power_mw * price_eur_mwh) AS revenue_eur
FROM hourly GROUP BY site_id"""

CAPTURE_PRICE_SQL = f"""WITH {HOURLY_SQL}, a AS (
  SELECT site_id, sum(power_mw * price_eur_mwh) AS rev, sum(power_mw) AS energy,
         avg(price_eur_mwh) AS mean_price FROM hourly GROUP BY site_id)
SELECT site_id, CASE WHEN energy <> 0 THEN rev / energy END AS capture_price_eur_mwh,
       mean_price AS mean_price_eur_mwh,
       mean_price - CASE WHEN energy <> 0 THEN rev / energy END AS cannibalization_eur_mwh
FROM a"""

NEGATIVE_REVENUE_HOURS_SQL = f"""WITH {HOURLY_SQL}
SELECT site_id, count(*) FILTER (WHERE power_mw * price_eur_mwh < 0) AS n_hours,
       coalesce(sum(power_mw * price_eur_mwh) FILTER (WHERE power_mw * price_eur_mwh < 0), 0.0)
         AS revenue_eur
FROM hourly GROUP BY site_id"""

ZONE_HOURLY_SUPPLY_SQL = f"""WITH {HOURLY_SQL}
SELECT zone_id, ts, count(*) AS n_sites, sum(power_mw) AS power_mw,
       max(price_eur_mwh) AS price_eur_mwh, sum(power_mw) * max(price_eur_mwh) AS value_eur
FROM hourly GROUP BY zone_id, ts"""

FIRST_HOURS_PREVIEW_SQL = f"""WITH {HOURLY_SQL}
SELECT site_id, ts, wind_speed_ms, price_eur_mwh, power_mw FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS n FROM hourly) WHERE n <= 5"""

BREAKEVEN_PRICES_SQL = """
SELECT scenario_id, (1000.0 / kwh_per_kg) * h2_price_eur_kg AS gross_breakeven_eur_mwh,
       ((h2_price_eur_kg - var_om_eur_kg) / kwh_per_kg) * 1000.0 AS net_breakeven_eur_mwh
FROM h2_scenarios"""

DISPATCH_SQL = HOURLY_SQL + """,
dispatch AS (
  SELECT site_id, ts, scenario_id, power_mw, price_eur_mwh, el AS electrolyzer_mw,
         (power_mw - el) * price_eur_mwh AS grid_revenue_eur,
         el * 1000.0 / kwh_per_kg * h2_price_eur_kg AS h2_revenue_eur,
         el * 1000.0 / kwh_per_kg AS h2_kg
  FROM (SELECT h.*, s.*,
               CASE WHEN h.price_eur_mwh >= (1000.0 / s.kwh_per_kg) * s.h2_price_eur_kg
                      OR h.power_mw < s.electrolyzer_mw * s.min_load_frac THEN 0.0
                    ELSE least(h.power_mw, s.electrolyzer_mw) END AS el
        FROM hourly h CROSS JOIN h2_scenarios s)
),
uplift AS (
  SELECT site_id, scenario_id, count(*) AS hours, sum(grid_revenue_eur) AS grid_revenue_eur,
         sum(h2_revenue_eur) AS h2_revenue_eur, sum(h2_kg) AS h2_kg,
         sum(grid_revenue_eur) + sum(h2_revenue_eur) AS hybrid_revenue_eur,
         sum(power_mw * price_eur_mwh) AS baseline_revenue_eur,
         sum(grid_revenue_eur) + sum(h2_revenue_eur) - sum(power_mw * price_eur_mwh) AS uplift_eur,
         sum(power_mw * price_eur_mwh) - sum(grid_revenue_eur) AS opportunity_cost_eur
  FROM dispatch GROUP BY site_id, scenario_id
),
costs AS (
  SELECT scenario_id, wacc, lifetime_years, h2_price_eur_kg,
         electrolyzer_mw * 1000.0 * capex_eur_kw AS capex_eur,
         opex_frac * electrolyzer_mw * 1000.0 * capex_eur_kw AS opex_eur,
         CASE WHEN wacc = 0 THEN 1.0 / lifetime_years
              ELSE wacc * pow(1 + wacc, lifetime_years) / (pow(1 + wacc, lifetime_years) - 1) END AS crf
  FROM h2_scenarios
),
flows AS (
  SELECT u.site_id, u.scenario_id, y.year,
         CASE WHEN y.year = 0 THEN -c.capex_eur ELSE u.uplift_eur - c.opex_eur END AS cash_flow_eur,
         c.wacc
  FROM uplift u JOIN costs c USING (scenario_id)
  CROSS JOIN LATERAL (SELECT unnest(range(0, c.lifetime_years + 1)) AS year) y
)"""

PRICE_DISPATCH_HOURLY_SQL = f"WITH {DISPATCH_SQL} SELECT * FROM dispatch"

HYBRID_UPLIFT_SQL = f"""WITH {DISPATCH_SQL}
SELECT site_id, scenario_id, grid_revenue_eur, h2_revenue_eur, h2_kg, hybrid_revenue_eur,
       baseline_revenue_eur, uplift_eur, opportunity_cost_eur FROM uplift"""

ELECTROLYZER_COSTS_SQL = f"""WITH {DISPATCH_SQL}
SELECT scenario_id, capex_eur, opex_eur, crf, capex_eur * crf AS annualized_capex_eur FROM costs"""

SIMPLE_PAYBACK_SQL = f"""WITH {DISPATCH_SQL}
SELECT site_id, scenario_id, uplift_eur,
       CASE WHEN uplift_eur <> 0 THEN capex_eur / uplift_eur END AS payback_years
FROM uplift JOIN costs USING (scenario_id)"""

LEVELIZED_COST_H2_SQL = f"""WITH {DISPATCH_SQL}
SELECT site_id, scenario_id, h2_kg, opportunity_cost_eur,
       CASE WHEN h2_kg <> 0 THEN (capex_eur * crf + opex_eur + opportunity_cost_eur) / h2_kg END
         AS lcoh_eur_kg,
       h2_price_eur_kg - CASE WHEN h2_kg <> 0
         THEN (capex_eur * crf + opex_eur + opportunity_cost_eur) / h2_kg END AS margin_eur_kg
FROM uplift JOIN costs USING (scenario_id)"""

PROJECT_CASH_FLOWS_SQL = f"""WITH {DISPATCH_SQL}
SELECT site_id, scenario_id, CAST(year AS INTEGER) AS year, cash_flow_eur,
       cash_flow_eur / pow(1 + wacc, year) AS discounted_eur FROM flows"""

NET_PRESENT_VALUE_SQL = f"""WITH {DISPATCH_SQL}
SELECT site_id, scenario_id, sum(cash_flow_eur / pow(1 + wacc, year)) AS npv_eur,
       sum(cash_flow_eur / pow(1 + wacc, year)) > 0 AS profitable
FROM flows GROUP BY site_id, scenario_id"""

TOP_SITES_BY_NPV_SQL = f"""WITH {DISPATCH_SQL}, npv AS (
  SELECT site_id, scenario_id, sum(cash_flow_eur / pow(1 + wacc, year)) AS npv_eur
  FROM flows GROUP BY site_id, scenario_id)
SELECT scenario_id, CAST(rank AS INTEGER) AS rank, site_id, npv_eur FROM (
  SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY npv_eur DESC, site_id) AS rank
  FROM npv) WHERE rank <= 10"""

MONTHLY_REVENUE_SQL = f"""WITH {DISPATCH_SQL}, m AS (
  SELECT site_id, scenario_id, date_trunc('month', ts AT TIME ZONE 'UTC')::DATE AS month_start,
         sum(grid_revenue_eur) AS g, sum(h2_revenue_eur) AS h, sum(power_mw * price_eur_mwh) AS b
  FROM dispatch GROUP BY ALL),
spine AS (
  SELECT site_id, scenario_id, unnest(range(min(month_start), max(month_start) + INTERVAL 1 MONTH,
                                            INTERVAL 1 MONTH))::DATE AS month_start
  FROM m GROUP BY site_id, scenario_id)
SELECT s.site_id, s.scenario_id, last_day(s.month_start) AS month_end,
       strftime(s.month_start, '%b') AS month_label,
       coalesce(m.g, 0.0) / 1e6 AS grid_meur, coalesce(m.h, 0.0) / 1e6 AS h2_meur,
       coalesce(m.b, 0.0) / 1e6 AS baseline_meur
FROM spine s LEFT JOIN m USING (site_id, scenario_id, month_start)"""

FLEET_SCENARIO_SUMMARY_SQL = f"""WITH {DISPATCH_SQL}, npv AS (
  SELECT site_id, scenario_id, sum(cash_flow_eur / pow(1 + wacc, year)) AS npv_eur
  FROM flows GROUP BY site_id, scenario_id)
SELECT u.scenario_id, count(*) AS n_sites, sum(u.baseline_revenue_eur) AS baseline_revenue_eur,
       sum(u.hybrid_revenue_eur) AS hybrid_revenue_eur, sum(u.h2_kg) AS h2_kg, sum(u.uplift_eur) AS uplift_eur,
       count(*) FILTER (WHERE n.npv_eur > 0) AS n_profitable
FROM uplift u JOIN npv n USING (site_id, scenario_id) GROUP BY u.scenario_id"""

NOTABLE_MONTHS_SQL = MONTHLY_REVENUE_SQL.replace(
    "SELECT s.site_id, s.scenario_id, last_day(s.month_start) AS month_end,",
    "SELECT s.site_id, s.scenario_id, last_day(s.month_start) AS month_end, s.month_start,", 1)
NOTABLE_MONTHS_SQL = f"""WITH r AS ({NOTABLE_MONTHS_SQL})
SELECT site_id, scenario_id, month_end, grid_meur + h2_meur AS hybrid_meur,
       grid_meur + h2_meur - baseline_meur AS uplift_meur,
       grid_meur + h2_meur - baseline_meur > 0.1 AS uplift_flag, h2_meur > 0.1 AS h2_flag
FROM r"""

# The variants are listed by hand here, independently of the Spark code that builds them.
_VARIANT_SPECS = ", ".join(
    ["('base', 1.0, 0)"]
    + [f"('{p}', {f}, {10 * (i + 1) + j + 1})"
       for i, p in enumerate(("h2_price_eur_kg", "electrolyzer_mw", "capex_eur_kw"))
       for j, f in enumerate((0.8, 0.9, 1.1, 1.2))])

SCENARIO_SENSITIVITY_SQL = f"""WITH sensitivity_variants AS (
  SELECT s.* REPLACE (
           CASE WHEN v.parameter = 'h2_price_eur_kg' THEN s.h2_price_eur_kg * v.factor
                ELSE s.h2_price_eur_kg END AS h2_price_eur_kg,
           CASE WHEN v.parameter = 'electrolyzer_mw' THEN s.electrolyzer_mw * v.factor
                ELSE s.electrolyzer_mw END AS electrolyzer_mw,
           CASE WHEN v.parameter = 'capex_eur_kw' THEN s.capex_eur_kw * v.factor
                ELSE s.capex_eur_kw END AS capex_eur_kw,
           s.scenario_id * 100 + v.code AS scenario_id),
         s.scenario_id AS base_scenario_id, v.parameter, v.factor,
         CASE v.parameter WHEN 'h2_price_eur_kg' THEN s.h2_price_eur_kg * v.factor
                          WHEN 'electrolyzer_mw' THEN s.electrolyzer_mw * v.factor
                          WHEN 'capex_eur_kw' THEN s.capex_eur_kw * v.factor END AS value
  FROM h2_scenarios s CROSS JOIN (VALUES {_VARIANT_SPECS}) v(parameter, factor, code)
), {DISPATCH_SQL.replace("h2_scenarios", "sensitivity_variants")},
npv AS (
  SELECT site_id, scenario_id, sum(cash_flow_eur / pow(1 + wacc, year)) AS npv_eur FROM flows GROUP BY ALL
),
r AS (
  SELECT u.site_id, v.base_scenario_id, v.parameter, v.factor, v.value, u.uplift_eur, n.npv_eur
  FROM uplift u JOIN npv n USING (site_id, scenario_id) JOIN sensitivity_variants v USING (scenario_id)
)
SELECT r.site_id, r.base_scenario_id AS scenario_id, r.parameter, r.factor, r.value, r.uplift_eur, r.npv_eur,
       r.uplift_eur - b.uplift_eur AS uplift_change_eur, r.npv_eur - b.npv_eur AS npv_change_eur
FROM r JOIN r b ON b.site_id = r.site_id AND b.base_scenario_id = r.base_scenario_id AND b.parameter = 'base'"""

BREAKEVEN_CAPEX_SQL = f"""WITH {DISPATCH_SQL}, a AS (
  SELECT u.site_id, u.scenario_id, u.uplift_eur, s.opex_frac, s.electrolyzer_mw, s.capex_eur_kw,
         CASE WHEN s.wacc = 0 THEN CAST(s.lifetime_years AS DOUBLE)
              ELSE (1 - pow(1 + s.wacc, -s.lifetime_years)) / s.wacc END AS af
  FROM uplift u JOIN h2_scenarios s USING (scenario_id)
), b AS (
  SELECT *, af * uplift_eur / (1 + opex_frac * af) AS k FROM a
)
SELECT site_id, scenario_id, uplift_eur, af AS annuity_factor, k AS breakeven_capex_eur,
       CASE WHEN electrolyzer_mw > 0 THEN k / (electrolyzer_mw * 1000.0) END AS breakeven_capex_eur_kw,
       capex_eur_kw,
       CASE WHEN capex_eur_kw <> 0 AND electrolyzer_mw > 0
            THEN 100.0 * (k / (electrolyzer_mw * 1000.0) - capex_eur_kw) / capex_eur_kw END AS capex_headroom_pct
FROM b"""

ELECTROLYZER_UTILIZATION_SQL = f"""WITH {DISPATCH_SQL}, m AS (
  SELECT site_id, scenario_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS hours,
         count(*) FILTER (WHERE electrolyzer_mw > 0) AS operating_hours,
         sum(electrolyzer_mw) AS energy_mwh, sum(h2_kg) AS h2_kg
  FROM dispatch GROUP BY ALL
)
SELECT m.site_id, m.scenario_id, m.month, m.hours, m.operating_hours, m.energy_mwh, m.h2_kg,
       CASE WHEN s.electrolyzer_mw > 0 THEN m.energy_mwh / s.electrolyzer_mw END AS full_load_hours,
       CASE WHEN s.electrolyzer_mw > 0 THEN 100.0 * m.energy_mwh / (s.electrolyzer_mw * m.hours) END
         AS utilization_pct
FROM m JOIN h2_scenarios s USING (scenario_id)"""
