"""Investment appraisal of the electrolyzer per site and scenario.

The hourly input is taken as one year of operation: the yearly uplift is the
sum over the input.  Cash flows are rows ``(keys, year, cash_flow)``, so NPV is
a grouped sum and IRR a grouped bisection over a short array of flows (one
element per year of the project's lifetime).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.dims import checked_broadcast

KEYS = ("site_id", "scenario_id")


def electrolyzer_costs(scenarios: DataFrame) -> DataFrame:
    """CAPEX, yearly OPEX, capital recovery factor and annualized CAPEX."""
    r, n = F.col("wacc"), F.col("lifetime_years").cast("double")
    growth = F.pow(F.lit(1.0) + r, n)
    crf = F.when(r == 0, F.lit(1.0) / n).otherwise(r * growth / (growth - 1.0))
    capex = F.col("electrolyzer_mw") * 1000.0 * F.col("capex_eur_kw")
    return scenarios.select(
        "scenario_id",
        capex.alias("capex_eur"),
        (F.col("opex_frac") * capex).alias("opex_eur"),
        crf.alias("crf"),
        (capex * crf).alias("annualized_capex_eur"))


def _with_costs(uplift: DataFrame, scenarios: DataFrame) -> DataFrame:
    costs = electrolyzer_costs(scenarios).join(
        scenarios.select("scenario_id", "wacc", "lifetime_years", "h2_price_eur_kg"), "scenario_id")
    return uplift.join(checked_broadcast(costs), "scenario_id")


def simple_payback(uplift: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Years to recover CAPEX from the yearly uplift (OPEX ignored)."""
    x = _with_costs(uplift, scenarios)
    return x.select(*KEYS, "uplift_eur",
                    F.when(F.col("uplift_eur") != 0, F.col("capex_eur") / F.col("uplift_eur"))
                    .alias("payback_years"))


def levelized_cost(uplift: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Levelized cost of hydrogen and its margin to the hydrogen price."""
    x = _with_costs(uplift, scenarios)
    lcoh = F.when(F.col("h2_kg") != 0,
                  (F.col("annualized_capex_eur") + F.col("opex_eur") + F.col("opportunity_cost_eur"))
                  / F.col("h2_kg"))
    return x.select(*KEYS, "h2_kg", "opportunity_cost_eur", lcoh.alias("lcoh_eur_kg"),
                    (F.col("h2_price_eur_kg") - lcoh).alias("margin_eur_kg"))


def cash_flows(uplift: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Year 0: -CAPEX; years 1..lifetime: uplift - OPEX; with discounted values."""
    x = _with_costs(uplift, scenarios)
    x = x.withColumn("year", F.explode(F.sequence(F.lit(0), F.col("lifetime_years"))))
    cf = F.when(F.col("year") == 0, -F.col("capex_eur")).otherwise(F.col("uplift_eur") - F.col("opex_eur"))
    return x.select(*KEYS, F.col("year").cast("int").alias("year"), cf.alias("cash_flow_eur"),
                    (cf / F.pow(F.lit(1.0) + F.col("wacc"), F.col("year"))).alias("discounted_eur"))


def net_present_value(flows: DataFrame) -> DataFrame:
    """Sum of discounted flows per key; profitable when above zero."""
    return (flows.groupBy(*KEYS).agg(F.sum("discounted_eur").alias("npv_eur"))
            .withColumn("profitable", F.col("npv_eur") > 0))


# NPV at growth q = 1 + r of the yearly flows, last year first, as a Spark SQL lambda body.  Dividing once per year never
# divides by a power that has shrunk to zero, however long the project.
_NPV = "aggregate(flows, 0D, (acc, f) -> acc / {q} + f.cf)"
_STEPS = 100


def internal_rate_of_return(flows: DataFrame) -> DataFrame:
    """Rate r > -1 at which the NPV of a key's flows (one per year, from year 0) is 0.

    With a CAPEX K in year 0 and later flows of at least 0, the first of them a and the largest m, the NPV falls with
    q = 1 + r, is not below 0 at q = a / K and not above 0 at q = 1 + m / K.  Bisection between these finds the rate
    for any lifetime.  All other flows, also those that never repay anything, have no rate: NULL.
    """
    grouped = flows.groupBy(*KEYS).agg(
        F.sort_array(F.collect_list(F.struct(F.col("year").alias("year"), F.col("cash_flow_eur").alias("cf"))), asc=False).alias("flows"),
        (-F.max(F.when(F.col("year") == 0, F.col("cash_flow_eur")))).alias("capex"),
        F.max(F.when(F.col("year") == 1, F.col("cash_flow_eur"))).alias("first"),
        F.min(F.when(F.col("year") > 0, F.col("cash_flow_eur"))).alias("least"),
        F.max(F.when(F.col("year") > 0, F.col("cash_flow_eur"))).alias("most"))
    mid = "((s.lo + s.hi) / 2D)"
    bracket = (f"aggregate(sequence(1, {_STEPS}), named_struct('lo', first / capex, 'hi', 1D + most / capex), "
               f"(s, i) -> IF({_NPV.format(q=mid)} > 0, named_struct('lo', {mid}, 'hi', s.hi), named_struct('lo', s.lo, 'hi', {mid})))")
    return (grouped.withColumn("_bracket", F.expr(f"IF(capex > 0 AND least >= 0 AND most > 0, {bracket}, NULL)"))
            .select(*KEYS, ((F.col("_bracket.lo") + F.col("_bracket.hi")) / 2.0 - 1.0).alias("irr")))


def annuity_factor(rate: F.Column, years: F.Column) -> F.Column:
    """Present value of 1 EUR a year for ``years`` years at ``rate``: sum of (1 + r)^-t, t = 1..n."""
    n = years.cast("double")
    return F.when(rate == 0, n).otherwise((F.lit(1.0) - F.pow(F.lit(1.0) + rate, -n)) / rate)


def breakeven_capex(uplift: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Highest CAPEX at which the electrolyzer investment still breaks even (NPV 0).

    With yearly uplift ``U``, OPEX share ``f`` of CAPEX and annuity factor
    ``A`` of the lifetime at the WACC, the NPV is linear in the CAPEX ``K``:
    ``NPV(K) = A * U - K * (1 + f * A)``, so it is zero at
    ``K* = A * U / (1 + f * A)``.  Also per kW of electrolyzer (NULL for a
    zero-sized one) and as headroom over the scenario's CAPEX per kW.
    """
    params = scenarios.select("scenario_id", "wacc", "lifetime_years", "opex_frac",
                              "electrolyzer_mw", "capex_eur_kw")
    x = uplift.join(checked_broadcast(params), "scenario_id").withColumn(
        "annuity_factor", annuity_factor(F.col("wacc"), F.col("lifetime_years")))
    k = F.col("annuity_factor") * F.col("uplift_eur") / (1.0 + F.col("opex_frac") * F.col("annuity_factor"))
    x = x.withColumn("breakeven_capex_eur", k).withColumn(
        "breakeven_capex_eur_kw",
        F.when(F.col("electrolyzer_mw") > 0, F.col("breakeven_capex_eur") / (F.col("electrolyzer_mw") * 1000.0)))
    headroom = F.when(F.col("capex_eur_kw") != 0,
                      100.0 * (F.col("breakeven_capex_eur_kw") - F.col("capex_eur_kw")) / F.col("capex_eur_kw"))
    return x.select(*KEYS, "uplift_eur", "annuity_factor", "breakeven_capex_eur", "breakeven_capex_eur_kw",
                    "capex_eur_kw", headroom.alias("capex_headroom_pct"))
