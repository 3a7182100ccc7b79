"""Investment jobs: settlement by market day, appraisal over any span, recovery of curtailed power, electrolyzer size.

Hourly rows are expanded by scenarios (and sizes) in place and only their sums are shuffled.  Each job writes its
totals, one row per farm and scenario, and appraises from there, so the wind feed is cleaned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.calendar import LOCAL_ZONE
from gustline.operators import dispatch as D
from gustline.operators import finance as V
from gustline.operators.dims import checked_broadcast
from gustline.operators.ranking import running_totals
from gustline.plans.common import HOURLY_SQL, hourly_facts, scenarios
from gustline.plans.congestion import CONGESTION_FIRST_DISPATCH_SQL, CURTAILED_SQL, priced_curtailed_rows
from gustline.plans.economics import DISPATCH_SQL, KEYS
from gustline.session import new_run_dir
from gustline.sources.sinks import write_parquet
from gustline.sources.tables import read_table

#: Hours of the year that yearly figures refer to.
HOURS_PER_YEAR = 8760
#: Steps of electrolyzer size, in percent of the farm's capacity.
SIZE_STEP = 5


def market_days(hourly: DataFrame, zone: str = "UTC") -> DataFrame:
    """Energy and revenue per farm and calendar day of ``zone``; ``day_hours`` is the length of that day."""
    revenue = F.col("power_mw") * F.col("price_eur_mwh")
    days = hourly.groupBy("site_id", F.to_date(F.from_utc_timestamp("ts", zone)).alias("market_day")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("power_mw").alias("energy_mwh"),
        F.sum(revenue).alias("revenue_eur"),
        F.count_if(revenue < 0).alias("negative_hours"))
    start, end = (F.unix_timestamp(F.to_utc_timestamp(d.cast("timestamp"), zone))
                  for d in (F.col("market_day"), F.date_add("market_day", 1)))
    return days.select("site_id", "market_day", "n_hours", ((end - start) / 3600).cast("int").alias("day_hours"),
                       "energy_mwh", "revenue_eur", "negative_hours")


def market_day_settlement(spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Energy and revenue per farm and day of the market, whose days have 23 or 25 hours when clocks change."""
    return market_days(hourly_facts(spark, data_dir), zone)


def appraised(totals: DataFrame, scen: DataFrame) -> DataFrame:
    """Adds levelized cost, NPV and IRR to yearly totals per farm and scenario."""
    flows = V.cash_flows(totals, scen)
    return (totals.join(V.levelized_cost(totals, scen).select(*KEYS, "lcoh_eur_kg"), KEYS)
            .join(V.net_present_value(flows).select(*KEYS, "npv_eur"), KEYS)
            .join(V.internal_rate_of_return(flows), KEYS))


def per_year(totals: DataFrame, years_covered: float | None = None) -> DataFrame:
    """Totals as yearly averages; the years covered follow from the farm's hours unless given."""
    years = F.lit(float(years_covered)) if years_covered else F.col("hours") / HOURS_PER_YEAR
    return totals.withColumn("years_covered", years).withColumns(
        {c: F.col(c) / F.col("years_covered") for c in ("uplift_eur", "h2_kg", "opportunity_cost_eur")})


def multi_year_appraisal_study(spark: SparkSession, data_dir: str, years_covered: float | None = None) -> DataFrame:
    """Appraisal from average yearly values, for data of several years or of part of one."""
    run, scen = new_run_dir(spark, "multi_year_appraisal_study", data_dir), scenarios(spark, data_dir)
    totals = D.hybrid_uplift(D.price_dispatch(hourly_facts(spark, data_dir), scen))
    totals = spark.read.parquet(write_parquet(totals, f"{run}/totals"))
    return appraised(per_year(totals, years_covered), scen).select(
        *KEYS, "hours", "years_covered", F.col("uplift_eur").alias("yearly_uplift_eur"),
        F.col("h2_kg").alias("yearly_h2_kg"), "lcoh_eur_kg", "npv_eur", "irr")


def recovery_investment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an electrolyzer earns that takes curtailed power first, per farm and scenario.

    Writes the hourly dispatch and the summary.  Regions without redispatch rows, or all regions if there is no
    redispatch log, are uncongested.
    """
    run, scen = new_run_dir(spark, "recovery_investment_study", data_dir), scenarios(spark, data_dir)
    hourly = D.congestion_first_dispatch(priced_curtailed_rows(spark, data_dir), scen).select(
        *KEYS, "ts", "lost_mw", "recovered_mw", "electrolyzer_mw", "h2_kg", "grid_revenue_eur", "baseline_eur", "uplift_eur")
    hourly = spark.read.parquet(write_parquet(hourly, f"{run}/hourly_dispatch"))
    totals = hourly.groupBy(*KEYS).agg(
        F.sum("lost_mw").alias("lost_mwh"), F.sum("recovered_mw").alias("recovered_mwh"), F.sum("h2_kg").alias("h2_kg"),
        F.sum("uplift_eur").alias("uplift_eur"),
        (F.sum("baseline_eur") - F.sum("grid_revenue_eur")).alias("opportunity_cost_eur"))
    totals = spark.read.parquet(write_parquet(totals, f"{run}/totals"))
    summary = appraised(totals, scen).drop("opportunity_cost_eur")
    return spark.read.parquet(write_parquet(summary, f"{run}/summary"))


def size_totals(hourly: DataFrame, sites: DataFrame, scen: DataFrame, step: int = SIZE_STEP) -> DataFrame:
    """Energy taken and its market value per farm, dispatch rule and electrolyzer size from none to full capacity.

    Dispatch depends on a scenario through its breakeven price and minimum load only, so hours are expanded by the
    distinct pairs of those, and scenarios that share them share the work.
    """
    rules = scen.select(*dispatch_rule()).distinct()
    size = F.col("capacity_mw") * F.col("size_pct") / 100.0
    idle = (F.col("price_eur_mwh") >= F.col("breakeven")) | (F.col("power_mw") < size * F.col("min_load_frac"))
    taken = F.when(idle, 0.0).otherwise(F.least("power_mw", size))
    return (hourly.join(checked_broadcast(sites.select("site_id", "capacity_mw")), "site_id")
            .crossJoin(checked_broadcast(rules))
            .withColumn("size_pct", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step))))
            .groupBy("site_id", "breakeven", "min_load_frac", "size_pct")
            .agg(F.first(size).alias("size_mw"), F.count(F.lit(1)).alias("hours"), F.sum(taken).alias("taken_mwh"),
                 F.sum(taken * F.col("price_eur_mwh")).alias("forgone_eur")))


def dispatch_rule() -> list[F.Column]:
    """The scenario values that decide when an electrolyzer of a given size runs."""
    return [D.gross_breakeven(F.col("h2_price_eur_kg"), F.col("kwh_per_kg")).alias("breakeven"), F.col("min_load_frac")]


def size_values(totals: DataFrame, scen: DataFrame) -> DataFrame:
    """Yearly hydrogen, yearly uplift and NPV of every size in ``size_totals``, per scenario."""
    terms = scen.select("scenario_id", *dispatch_rule(), "h2_price_eur_kg", "kwh_per_kg", "capex_eur_kw", "opex_frac",
                        V.annuity_factor(F.col("wacc"), F.col("lifetime_years")).alias("annuity"))
    years, capex = F.col("hours") / HOURS_PER_YEAR, F.col("size_mw") * 1000.0 * F.col("capex_eur_kw")
    h2 = F.col("taken_mwh") * 1000.0 / F.col("kwh_per_kg")
    rows = totals.join(checked_broadcast(terms), ["breakeven", "min_load_frac"]).select(
        *KEYS, "size_pct", "size_mw", (h2 / years).alias("yearly_h2_kg"),
        ((h2 * F.col("h2_price_eur_kg") - F.col("forgone_eur")) / years).alias("yearly_uplift_eur"),
        capex.alias("capex"), "opex_frac", "annuity")
    npv = F.col("annuity") * (F.col("yearly_uplift_eur") - F.col("opex_frac") * F.col("capex")) - F.col("capex")
    return rows.withColumn("npv_eur", npv).drop("capex", "opex_frac", "annuity")


def electrolyzer_sizing_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """NPV of electrolyzers from none to full farm capacity, with the best size marked and written."""
    run, scen = new_run_dir(spark, "electrolyzer_sizing_study", data_dir), scenarios(spark, data_dir)
    rows = size_values(size_totals(hourly_facts(spark, data_dir), read_table(spark, data_dir, "farm_sites"), scen), scen)
    best = Window.partitionBy(*KEYS).orderBy(F.desc("npv_eur"), "size_pct")
    sizes = spark.read.parquet(write_parquet(rows.withColumn("is_best", F.row_number().over(best) == 1), f"{run}/sizes"))
    write_parquet(sizes.where("is_best").drop("is_best"), f"{run}/best_sizes")
    return sizes


def funded_farms(candidates: DataFrame, target: str, budget: float | None = None) -> DataFrame:
    """Farms in order of NPV per EUR of CAPEX, with the CAPEX so far and whether the budget covers it, per scenario.

    ``candidates``: scenario_id, site_id, size_mw, capex_eur, npv_eur.  Farms without CAPEX come first, ties go to the
    smaller site_id, and the first farm that doesn't fit ends the funding.  By default the budget is a quarter of the
    scenario's whole CAPEX.
    """
    cost = F.when(F.col("capex_eur") == 0, float("-inf")).otherwise(-F.col("npv_eur") / F.col("capex_eur"))
    ranked = running_totals(candidates.withColumn("_cost", cost), "scenario_id", ["_cost", "site_id"], "capex_eur", target)
    limit = candidates.groupBy("scenario_id").agg((F.sum("capex_eur") / 4 if budget is None else F.max(F.lit(float(budget)))).alias("_budget"))
    return ranked.join(checked_broadcast(limit), "scenario_id").select(
        "scenario_id", "rank", "site_id", "size_mw", "capex_eur", "npv_eur", "cumulative_capex_eur",
        (F.col("cumulative_capex_eur") <= F.col("_budget") + 0.01).alias("funded"))


def investment_budget_study(spark: SparkSession, data_dir: str, budget: float | None = None) -> DataFrame:
    """Which farms to equip with an electrolyzer of their best size when the budget doesn't suffice for all."""
    run, scen = new_run_dir(spark, "investment_budget_study", data_dir), scenarios(spark, data_dir)
    best = electrolyzer_sizing_study(spark, data_dir).where("is_best and size_mw > 0")
    capex = F.col("size_mw") * 1000.0 * F.col("capex_eur_kw")
    candidates = best.join(checked_broadcast(scen.select("scenario_id", "capex_eur_kw")), "scenario_id").select(
        "scenario_id", "site_id", "size_mw", capex.alias("capex_eur"), "npv_eur")
    return funded_farms(candidates, f"{run}/ranked", budget)


# ---- SQL statements of the same results (DuckDB dialect), used to check the jobs; rates of return have none ----

MARKET_DAY_SETTLEMENT_SQL = f"""WITH {HOURLY_SQL}, d AS (
  SELECT site_id, CAST(timezone('Europe/Berlin', ts) AS DATE) AS market_day, power_mw, power_mw * price_eur_mwh AS eur
  FROM hourly)
SELECT site_id, market_day, count(*) AS n_hours,
       CAST(date_diff('hour', timezone('Europe/Berlin', CAST(market_day AS TIMESTAMP)),
                      timezone('Europe/Berlin', CAST(market_day + 1 AS TIMESTAMP))) AS INTEGER) AS day_hours,
       sum(power_mw) AS energy_mwh, sum(eur) AS revenue_eur, count(*) FILTER (WHERE eur < 0) AS negative_hours
FROM d GROUP BY site_id, market_day"""

PRESENT_VALUE_SQL = """(SELECT sum(({yearly} - c.opex_eur) / pow(1 + c.wacc, y))
        FROM (SELECT unnest(range(1, c.lifetime_years + 1)) AS y)) - c.capex_eur"""

MULTI_YEAR_APPRAISAL_SQL = f"""WITH {DISPATCH_SQL}, a AS (SELECT *, hours / 8760.0 AS years FROM uplift)
SELECT a.site_id, a.scenario_id, a.hours, a.years AS years_covered, a.uplift_eur / a.years AS yearly_uplift_eur,
       a.h2_kg / a.years AS yearly_h2_kg,
       CASE WHEN a.h2_kg <> 0 THEN (c.capex_eur * c.crf + c.opex_eur + a.opportunity_cost_eur / a.years)
                                   / (a.h2_kg / a.years) END AS lcoh_eur_kg,
       {PRESENT_VALUE_SQL.format(yearly='a.uplift_eur / a.years')} AS npv_eur
FROM a JOIN costs c USING (scenario_id)"""

RECOVERY_INVESTMENT_SQL = f"""WITH k AS ({CONGESTION_FIRST_DISPATCH_SQL}),
l AS (WITH {CURTAILED_SQL} SELECT site_id, ts, power_mw - actual_mw AS lost_mw FROM curtailed),
t AS (
  SELECT site_id, scenario_id, sum(lost_mw) AS lost_mwh, sum(recovered_mw) AS recovered_mwh, sum(h2_kg) AS h2_kg,
         sum(uplift_eur) AS uplift_eur, sum(baseline_eur) - sum(grid_revenue_eur) AS forgone_eur
  FROM k JOIN l USING (site_id, ts) GROUP BY site_id, scenario_id),
costs AS (
  SELECT *, electrolyzer_mw * 1000.0 * capex_eur_kw AS capex_eur,
         opex_frac * electrolyzer_mw * 1000.0 * capex_eur_kw AS opex_eur,
         CASE WHEN wacc = 0 THEN 1.0 / lifetime_years ELSE wacc / (1 - pow(1 + wacc, -lifetime_years)) END AS crf
  FROM h2_scenarios)
SELECT t.site_id, t.scenario_id, t.lost_mwh, t.recovered_mwh, t.h2_kg, t.uplift_eur,
       CASE WHEN t.h2_kg <> 0 THEN (c.capex_eur * c.crf + c.opex_eur + t.forgone_eur) / t.h2_kg END AS lcoh_eur_kg,
       {PRESENT_VALUE_SQL.format(yearly='t.uplift_eur')} AS npv_eur
FROM t JOIN costs c USING (scenario_id)"""

ELECTROLYZER_SIZING_SQL = f"""WITH {HOURLY_SQL}, x AS (
  SELECT h.site_id, s.*, z.pct AS size_pct, f.capacity_mw * z.pct / 100.0 AS size_mw, h.price_eur_mwh,
         CASE WHEN h.price_eur_mwh >= (1000.0 / s.kwh_per_kg) * s.h2_price_eur_kg
                OR h.power_mw < f.capacity_mw * z.pct / 100.0 * s.min_load_frac THEN 0.0
              ELSE least(h.power_mw, f.capacity_mw * z.pct / 100.0) END AS el
  FROM hourly h JOIN farm_sites f USING (site_id) CROSS JOIN h2_scenarios s
  CROSS JOIN (SELECT CAST(unnest(range(0, 101, 5)) AS INTEGER) AS pct) z),
t AS (
  SELECT site_id, scenario_id, size_pct, any_value(size_mw) AS size_mw,
         sum(el * 1000.0 / kwh_per_kg) / (count(*) / 8760.0) AS yearly_h2_kg,
         sum(el * 1000.0 / kwh_per_kg * h2_price_eur_kg - el * price_eur_mwh) / (count(*) / 8760.0) AS yearly_uplift_eur
  FROM x GROUP BY site_id, scenario_id, size_pct),
costs AS (
  SELECT t.*, s.wacc, s.lifetime_years, size_mw * 1000.0 * s.capex_eur_kw AS capex_eur,
         s.opex_frac * size_mw * 1000.0 * s.capex_eur_kw AS opex_eur
  FROM t JOIN h2_scenarios s USING (scenario_id)),
n AS (
  SELECT c.site_id, c.scenario_id, c.size_pct, c.size_mw, c.yearly_h2_kg, c.yearly_uplift_eur,
         {PRESENT_VALUE_SQL.format(yearly='c.yearly_uplift_eur')} AS npv_eur
  FROM costs c)
SELECT *, row_number() OVER (PARTITION BY site_id, scenario_id ORDER BY npv_eur DESC, size_pct) = 1 AS is_best FROM n"""
