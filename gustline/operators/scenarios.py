"""One-at-a-time variants of the hydrogen scenarios, for sensitivity studies.

Each base scenario is expanded into a ``base`` variant and one variant per
(parameter, factor) in which only that parameter is scaled.  Every variant is
a full scenario row with its own ``scenario_id``, so the dispatch and
appraisal operators run on variants unchanged; ``base_scenario_id``,
``parameter`` and ``factor`` tie a variant back to what was varied.

The variant table has ``scenarios x (1 + parameters x factors)`` rows, a small
dimension that grows with the scenario table, not with the hourly data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scenario parameters the sensitivity study varies, one at a time.
SENSITIVITY_PARAMETERS = ("h2_price_eur_kg", "electrolyzer_mw", "capex_eur_kw")
#: Factors applied to the varied parameter (the base case is factor 1.0).
SENSITIVITY_FACTORS = (0.8, 0.9, 1.1, 1.2)
#: Parameters that change only the appraisal, not the hourly dispatch.
APPRAISAL_ONLY = ("capex_eur_kw",)
#: Variant ids are ``base_scenario_id * ID_STRIDE + code``; codes stay below the stride.
ID_STRIDE = 100


def variant_code(parameter_index: int, factor_index: int) -> int:
    """Code of a variant within its base scenario: 0 for the base case."""
    return 10 * (parameter_index + 1) + factor_index + 1


def scenario_variants(scenarios: DataFrame, parameters: tuple[str, ...] = SENSITIVITY_PARAMETERS,
                      factors: tuple[float, ...] = SENSITIVITY_FACTORS) -> DataFrame:
    """Every scenario as a base variant plus one variant per varied parameter and factor.

    Returns the scenario columns (with the one parameter scaled) and
    ``scenario_id`` (the variant's id), ``base_scenario_id``, ``parameter``
    (``'base'`` for the base case), ``factor`` and ``value`` (the varied
    parameter's value, NULL for the base case).
    """
    if len(parameters) > 9 or len(factors) > 9:
        raise ValueError("at most 9 parameters and 9 factors keep variant ids unique")
    specs = [F.struct(F.lit("base").alias("parameter"), F.lit(1.0).alias("factor"), F.lit(0).alias("code"))]
    for i, p in enumerate(parameters):
        for j, f in enumerate(factors):
            specs.append(F.struct(F.lit(p).alias("parameter"), F.lit(float(f)).alias("factor"),
                                  F.lit(variant_code(i, j)).alias("code")))
    x = scenarios.withColumn("_v", F.explode(F.array(*specs)))
    varied = F.col("_v.parameter")
    x = x.withColumns({p: F.when(varied == p, F.col(p) * F.col("_v.factor")).otherwise(F.col(p))
                       for p in parameters})
    value = F.lit(None).cast("double")
    for p in parameters:
        value = F.when(varied == p, F.col(p)).otherwise(value)
    return x.select(
        *[c for c in scenarios.columns if c != "scenario_id"],
        (F.col("scenario_id") * ID_STRIDE + F.col("_v.code")).alias("scenario_id"),
        F.col("scenario_id").alias("base_scenario_id"),
        varied.alias("parameter"), F.col("_v.factor").alias("factor"), value.alias("value"))
