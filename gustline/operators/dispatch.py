"""Hourly sell-or-convert dispatch of farm power for every hydrogen scenario.

Scenarios are a small dimension of assumptions (electrolyzer size, prices,
switches).  Hourly rows are expanded by the scenarios through a broadcast of
the checked dimension, and every rule is a projection of ``when``/``least``
expressions, so the expanded rows are never shuffled before they are
aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators.dims import checked_broadcast


def gross_breakeven(h2_price: Column, kwh_per_kg: Column) -> Column:
    """Price (EUR/MWh) at which hydrogen pays as much as selling power."""
    return (F.lit(1000.0) / kwh_per_kg) * h2_price


def net_breakeven(h2_price: Column, var_om: Column, kwh_per_kg: Column) -> Column:
    """Breakeven net of variable O&M, in this order of operations."""
    return ((h2_price - var_om) / kwh_per_kg) * F.lit(1000.0)


def breakeven_prices(scenarios: DataFrame) -> DataFrame:
    """Gross and net breakeven price per scenario."""
    return scenarios.select(
        "scenario_id",
        gross_breakeven(F.col("h2_price_eur_kg"), F.col("kwh_per_kg")).alias("gross_breakeven_eur_mwh"),
        net_breakeven(F.col("h2_price_eur_kg"), F.col("var_om_eur_kg"),
                      F.col("kwh_per_kg")).alias("net_breakeven_eur_mwh"))


def scenario_params(scenarios: DataFrame) -> DataFrame:
    """Scenario columns the dispatch rules read, with derived thresholds."""
    return scenarios.select(
        "scenario_id",
        F.col("electrolyzer_mw").alias("_size"),
        (F.col("electrolyzer_mw") * F.col("min_load_frac")).alias("_min_load"),
        F.col("kwh_per_kg").alias("_kwh_per_kg"),
        F.col("h2_price_eur_kg").alias("_h2_price"),
        F.col("var_om_eur_kg").alias("_var_om"),
        F.col("strict_decision").alias("_strict"),
        F.col("allow_grid_import").alias("_allow_import"),
        F.col("store_threshold_eur_mwh").alias("_store_threshold"),
        gross_breakeven(F.col("h2_price_eur_kg"), F.col("kwh_per_kg")).alias("_gross_be"),
        net_breakeven(F.col("h2_price_eur_kg"), F.col("var_om_eur_kg"),
                      F.col("kwh_per_kg")).alias("_net_be"))


def expand_scenarios(hourly: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every hourly row once per scenario (the scenario table is broadcast)."""
    return hourly.crossJoin(checked_broadcast(scenario_params(scenarios)))


def _drop_params(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def price_take(power: Column, price: Column) -> Column:
    """Electrolyzer MW under price dispatch (needs the scenario columns of ``expand_scenarios``).

    Nothing if the price is at or above the gross breakeven or the power is
    below the minimum load; otherwise ``min(power, size)``.
    """
    sell_all = (price >= F.col("_gross_be")) | (power < F.col("_min_load"))
    return F.when(sell_all, F.lit(0.0)).otherwise(F.least(power, F.col("_size")))


def congestion_take(lost: Column, actual: Column, price: Column) -> tuple[Column, Column]:
    """``(recovered_mw, from_grid_mw)`` under congestion-first dispatch, before the run check.

    Curtailed power goes to the electrolyzer first, up to its size; below the
    gross breakeven it also draws ``min(max(actual, 0), size - recovered)``.
    """
    recovered = F.least(lost, F.col("_size"))
    from_grid = F.when(price < F.col("_gross_be"),
                       F.least(F.greatest(actual, F.lit(0.0)),
                               F.col("_size") - recovered)).otherwise(F.lit(0.0))
    return recovered, from_grid


def price_dispatch(hourly: DataFrame, scenarios: DataFrame,
                   power: str = "power_mw", price: str = "price_eur_mwh") -> DataFrame:
    """Price-gated dispatch against the gross breakeven.

    Sell everything if the price is at or above the breakeven, or if power is
    below the electrolyzer's minimum load.  Otherwise the electrolyzer takes
    ``min(power, size)`` and the rest is sold, even at a negative price.
    Adds ``electrolyzer_mw, grid_revenue_eur, h2_revenue_eur, h2_kg``.
    """
    x = expand_scenarios(hourly, scenarios)
    p, pr = F.col(power), F.col(price)
    x = x.withColumn("electrolyzer_mw", price_take(p, pr))
    x = x.withColumn("h2_kg", F.col("electrolyzer_mw") * 1000.0 / F.col("_kwh_per_kg"))
    x = x.withColumns({
        "grid_revenue_eur": (p - F.col("electrolyzer_mw")) * pr,
        "h2_revenue_eur": F.col("h2_kg") * F.col("_h2_price"),
    })
    return _drop_params(x)


def decision_take(power: Column, price: Column, decision: Column) -> Column:
    """Electrolyzer MW under an order-gated rule (needs the columns of ``expand_scenarios``).

    ``min(power, size)`` when the decision is 1, and (strict_decision or price
    <= net breakeven), and (that take reaches the minimum load or grid import
    is allowed); otherwise nothing.
    """
    take = F.least(power, F.col("_size"))
    run = ((decision == 1)
           & (F.col("_strict") | (price <= F.col("_net_be")))
           & ((take >= F.col("_min_load")) | F.col("_allow_import")))
    return F.when(run, take).otherwise(F.lit(0.0))


def decision_dispatch(hourly: DataFrame, scenarios: DataFrame,
                      power: str = "power_mw", price: str = "price_eur_mwh",
                      decision: str = "store_decision") -> DataFrame:
    """Dispatch gated by an operator's STORE order and the net breakeven.

    Runs when the decision is 1, and (strict_decision or price <= net
    breakeven), and (min(power, size) >= minimum load or allow_grid_import).
    Grid import is never bought; the switch only waives the minimum load.
    """
    x = expand_scenarios(hourly, scenarios)
    p, pr = F.col(power), F.col(price)
    x = x.withColumn("electrolyzer_mw", decision_take(p, pr, F.col(decision)))
    x = x.withColumns({
        "sold_mw": p - F.col("electrolyzer_mw"),
        "h2_kg": F.col("electrolyzer_mw") * 1000.0 / F.col("_kwh_per_kg"),
    })
    x = x.withColumns({
        "revenue_electricity_eur": F.col("sold_mw") * pr,
        "revenue_h2_eur": F.col("h2_kg") * F.col("_h2_price"),
        "var_om_cost_eur": F.col("h2_kg") * F.col("_var_om"),
        "import_cost_eur": F.lit(0.0),
        "sell_only_eur": p * pr,
    })
    x = x.withColumn("net_eur", F.col("revenue_electricity_eur") + F.col("revenue_h2_eur")
                     - F.col("var_om_cost_eur") - F.col("import_cost_eur"))
    return _drop_params(x)


def congestion_first_dispatch(curtailed: DataFrame, scenarios: DataFrame,
                              price: str = "price_eur_mwh") -> DataFrame:
    """Curtailed power feeds the electrolyzer first at no cost; arbitrage second.

    ``recovered = min(lost, size)``; below the gross breakeven the electrolyzer
    also draws ``min(max(actual, 0), size - recovered)`` from the farm's
    deliverable output.  It runs only if the total reaches minimum load.
    """
    x = expand_scenarios(curtailed, scenarios)
    pr = F.col(price)
    recovered, from_grid = congestion_take(F.col("lost_mw"), F.col("actual_mw"), pr)
    x = x.withColumns({"_rec": recovered, "_from_grid": from_grid})
    run = (F.col("_rec") + F.col("_from_grid")) >= F.col("_min_load")
    x = x.withColumns({
        "recovered_mw": F.when(run, F.col("_rec")).otherwise(F.lit(0.0)),
        "electrolyzer_mw": F.when(run, F.col("_rec") + F.col("_from_grid")).otherwise(F.lit(0.0)),
        "_sold": F.when(run, F.col("actual_mw") - F.col("_from_grid")).otherwise(F.col("actual_mw")),
    })
    x = x.withColumns({
        "h2_kg": F.col("electrolyzer_mw") * 1000.0 / F.col("_kwh_per_kg"),
        "grid_revenue_eur": F.col("_sold") * pr,
        "baseline_eur": F.col("actual_mw") * pr,
    })
    x = x.withColumn("uplift_eur", F.col("grid_revenue_eur") + F.col("h2_kg") * F.col("_h2_price")
                     - F.col("baseline_eur"))
    return _drop_params(x)


def hybrid_uplift(dispatched: DataFrame, keys: tuple[str, ...] = ("site_id", "scenario_id")) -> DataFrame:
    """Totals of price dispatch per key, and the uplift over selling everything."""
    agg = dispatched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("grid_revenue_eur").alias("grid_revenue_eur"),
        F.sum("h2_revenue_eur").alias("h2_revenue_eur"),
        F.sum("h2_kg").alias("h2_kg"),
        F.sum(F.col("power_mw") * F.col("price_eur_mwh")).alias("baseline_revenue_eur"))
    return agg.withColumns({
        "hybrid_revenue_eur": F.col("grid_revenue_eur") + F.col("h2_revenue_eur"),
    }).withColumns({
        "uplift_eur": F.col("hybrid_revenue_eur") - F.col("baseline_revenue_eur"),
        "opportunity_cost_eur": F.col("baseline_revenue_eur") - F.col("grid_revenue_eur"),
    })


def strategy_totals(dispatched: DataFrame) -> DataFrame:
    """Sell-only and hybrid net totals per site and scenario, and the difference."""
    return (dispatched.groupBy("site_id", "scenario_id")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.sum("sell_only_eur").alias("sell_only_eur"),
                 F.sum("net_eur").alias("hybrid_eur"))
            .withColumn("delta_eur", F.col("hybrid_eur") - F.col("sell_only_eur")))


def curtailment_recovery(curtailed: DataFrame, scenarios: DataFrame, keys: list[str],
                         price: str = "price_eur_mwh") -> DataFrame:
    """Curtailed energy the electrolyzer recovers, per key and scenario.

    ``curtailed`` holds hourly ``power_mw`` (potential), ``actual_mw``
    (deliverable after curtailment), ``lost_mw`` and the price.  Each hour is
    expanded by the scenarios once and both rules are evaluated side by side:
    congestion-first dispatch (curtailed power first, then arbitrage) and
    price-only dispatch of the deliverable output, which can never use
    curtailed power.  The expanded rows are only aggregated (map-side partial
    sums), never shuffled whole.

    Returns ``keys, scenario_id, hours, potential_mwh, lost_mwh, recovered_mwh,
    recovered_pct, recovered_h2_kg, congestion_first_uplift_eur,
    price_only_uplift_eur, recovery_gain_eur``.
    """
    x = expand_scenarios(curtailed, scenarios)
    pr, actual = F.col(price), F.col("actual_mw")
    recovered, from_grid = congestion_take(F.col("lost_mw"), actual, pr)
    run = (recovered + from_grid) >= F.col("_min_load")
    rec = F.when(run, recovered).otherwise(F.lit(0.0))
    el_cf = F.when(run, recovered + from_grid).otherwise(F.lit(0.0))
    sold_cf = F.when(run, actual - from_grid).otherwise(actual)
    h2_eur_per_mwh = F.lit(1000.0) / F.col("_kwh_per_kg") * F.col("_h2_price")
    uplift_cf = sold_cf * pr + el_cf * h2_eur_per_mwh - actual * pr
    el_po = price_take(actual, pr)
    uplift_po = (actual - el_po) * pr + el_po * h2_eur_per_mwh - actual * pr
    agg = x.groupBy(*keys, "scenario_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("power_mw").alias("potential_mwh"),
        F.sum("lost_mw").alias("lost_mwh"),
        F.sum(rec).alias("recovered_mwh"),
        F.sum(rec * 1000.0 / F.col("_kwh_per_kg")).alias("recovered_h2_kg"),
        F.sum(uplift_cf).alias("congestion_first_uplift_eur"),
        F.sum(uplift_po).alias("price_only_uplift_eur"))
    return agg.select(
        *keys, "scenario_id", "hours", "potential_mwh", "lost_mwh", "recovered_mwh",
        F.when(F.col("lost_mwh") != 0, 100.0 * F.col("recovered_mwh") / F.col("lost_mwh"))
        .alias("recovered_pct"),
        "recovered_h2_kg", "congestion_first_uplift_eur", "price_only_uplift_eur",
        (F.col("congestion_first_uplift_eur") - F.col("price_only_uplift_eur")).alias("recovery_gain_eur"))


def order_label_agreement(ordered: DataFrame, scenarios: DataFrame, keys: list[str],
                          power: str = "farm_power_mw", price: str = "price_eur_mwh",
                          decision: str = "store_decision") -> DataFrame:
    """How often operator orders agree with the price-threshold label, and what it is worth.

    ``ordered`` holds hours with a valid 0/1 order.  Per scenario the label is
    STORE (1) when the price is below the scenario's STORE threshold.  Both
    the order and the label gate the same dispatch rule, so their net revenue
    differs only in hours where they disagree; ``order_minus_label_eur`` is
    what following the operators earned (positive) or lost (negative) against
    the label.  One scenario expansion, then a grouped sum.
    """
    x = expand_scenarios(ordered, scenarios)
    p, pr, order = F.col(power), F.col(price), F.col(decision)
    label = F.when(pr < F.col("_store_threshold"), F.lit(1)).otherwise(F.lit(0))

    def net(el: Column) -> Column:
        h2 = el * 1000.0 / F.col("_kwh_per_kg")
        return (p - el) * pr + h2 * F.col("_h2_price") - h2 * F.col("_var_om")

    net_order, net_label = net(decision_take(p, pr, order)), net(decision_take(p, pr, label))
    agg = x.groupBy(*keys, "scenario_id").agg(
        F.count(F.lit(1)).alias("ordered_hours"),
        F.count_if(order == label).alias("agree_hours"),
        F.count_if((order == 1) & (label == 0)).alias("store_order_sell_label_hours"),
        F.count_if((order == 0) & (label == 1)).alias("sell_order_store_label_hours"),
        F.sum(net_order).alias("order_net_eur"),
        F.sum(net_label).alias("label_net_eur"))
    return agg.select(
        *keys, "scenario_id", "ordered_hours", "agree_hours",
        (100.0 * F.col("agree_hours") / F.col("ordered_hours")).alias("agreement_pct"),
        "store_order_sell_label_hours", "sell_order_store_label_hours", "order_net_eur",
        "label_net_eur", (F.col("order_net_eur") - F.col("label_net_eur")).alias("order_minus_label_eur"))
