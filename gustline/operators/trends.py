"""Per-key least-squares trend fits (polynomials) and their error metrics.

A fleet has one fit per farm, so fitting one MLlib model per farm does not
suit.  Instead Spark aggregates the normal-equation sums per key (x scaled to
[-1, 1] for conditioning), a vectorized NumPy solve turns each key's small
system into coefficients (one Arrow batch holds many keys), and the fitted
values are joined back.  Only sufficient statistics travel, never a key's rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The solver runs in Python workers; shipping this module by value lets
# workers run it without the package being installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _scaled(x: str) -> F.Column:
    lo, hi = F.col("_xlo"), F.col("_xhi")
    return F.when(hi > lo, (2.0 * F.col(x) - lo - hi) / (hi - lo)).otherwise(F.lit(0.0))


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve each key's normal equations for its degree (power sums s0.., moments t0.. of y, degree)."""
    for pdf in batches:
        top = sum(c.startswith("t") for c in pdf.columns) - 1
        out = np.zeros((len(pdf), top + 1))
        s = pdf[[f"s{k}" for k in range(2 * top + 1)]].to_numpy(dtype=float)
        t = pdf[[f"t{k}" for k in range(top + 1)]].to_numpy(dtype=float)
        deg = pdf["degree"].to_numpy()
        for d in np.unique(deg):
            rows = np.nonzero(deg == d)[0]
            d = int(d)
            idx = np.add.outer(np.arange(d + 1), np.arange(d + 1))
            a = s[rows][:, idx]
            b = t[rows][:, : d + 1]
            try:
                sol = np.linalg.solve(a, b[..., None])[..., 0]
            except np.linalg.LinAlgError:
                sol = np.stack([np.linalg.lstsq(a[i], b[i], rcond=None)[0] for i in range(len(rows))])
            out[rows, : d + 1] = sol
        res = pdf[[c for c in pdf.columns if c.startswith("_k")]].copy()
        for k in range(top + 1):
            res[f"c{k}"] = out[:, k]
        yield res


def poly_fit(points: DataFrame, keys: list[str], x: str, y: str, max_degree: int,
             weight: str | None = None, name: str = "fitted") -> DataFrame:
    """Least-squares polynomial of y on x per key, fitted values added as ``name``.

    Degree per key is ``min(max_degree, distinct x - 1)`` (0: the mean).
    ``weight`` counts each point as that many observations (for points that
    stand for several rows with the same x); a point of weight 0 does not
    shape the fit but gets its fitted value.  Adds ``degree`` too.
    """
    w = F.col(weight) if weight else F.lit(1.0)
    coefficients = [f"c{k}" for k in range(max_degree + 1)]
    bounds = points.groupBy(*keys).agg(F.min(x).alias("_xlo"), F.max(x).alias("_xhi"),
                                       F.count_distinct(F.when(w > 0, F.col(x))).alias("_nx"))
    p = points.join(bounds, keys).withColumn("_z", _scaled(x))
    sums = [F.sum(w * F.pow("_z", k)).alias(f"s{k}") for k in range(2 * max_degree + 1)]
    sums += [F.sum(w * F.pow("_z", k) * F.col(y)).alias(f"t{k}") for k in range(max_degree + 1)]
    stats = (p.groupBy(*keys).agg(*sums, F.first("_nx").alias("_nx"))
             .withColumn("degree", F.least(F.lit(max_degree), F.col("_nx") - 1).cast("int")))
    renamed = stats.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                           *[f"s{k}" for k in range(2 * max_degree + 1)],
                           *[f"t{k}" for k in range(max_degree + 1)], "degree")
    schema = ", ".join([f"_k{i} {renamed.schema[f'_k{i}'].dataType.simpleString()}"
                        for i in range(len(keys))] + [f"c{k} double" for k in range(max_degree + 1)])
    coefs = renamed.mapInPandas(_solve, schema).select(
        *[F.col(f"_k{i}").alias(k) for i, k in enumerate(keys)], *coefficients)
    fitted = sum((F.col(f"c{k}") * F.pow("_z", k) for k in range(max_degree + 1)), F.lit(0.0))
    return (p.join(coefs, keys).join(stats.select(*keys, "degree"), keys)
            .withColumn(name, fitted)
            .drop("_xlo", "_xhi", "_nx", "_z", *coefficients))


def fit_metrics(fitted: DataFrame, keys: list[str], y: str, f: str) -> DataFrame:
    """R2, RMSE and MAE of fitted values ``f`` against ``y`` per key.

    R2 is 1 - SSE/SST; with a constant y (SST 0) it is 1 for an exact fit, else 0.
    """
    e = F.col(y) - F.col(f)
    agg = fitted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(e * e).alias("_sse"),
        F.sum(F.abs(e)).alias("_sae"), F.var_pop(y).alias("_var"),
        F.sum(F.col(y) * F.col(y)).alias("_yy"))
    sst = F.col("_var") * F.col("_n")
    exact = F.col("_sse") <= 1e-18 * (F.lit(1.0) + F.col("_yy"))
    r2 = F.when(sst > 1e-18 * (F.lit(1.0) + F.col("_yy")), F.lit(1.0) - F.col("_sse") / sst) \
        .otherwise(F.when(exact, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select(*keys, F.col("_n").cast("int").alias("n_points"), r2.alias("r2"),
                      F.sqrt(F.col("_sse") / F.col("_n")).alias("rmse"),
                      (F.col("_sae") / F.col("_n")).alias("mae"))
