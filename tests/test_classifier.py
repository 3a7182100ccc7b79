"""Classifier: split sizes and repeatability, report arithmetic, accuracy on held-out hours."""

import math

import numpy as np
import pytest

from compare import close
from gustline.operators import classifier as K
from gustline.plans import classifier as CL


def test_report_worked_example(spark):
    pred = spark.createDataFrame([(1, 1), (1, 1), (1, 0), (0, 0), (0, 1)], "label int, prediction int")
    rep = {r.row_name: r for r in K.classification_report(pred).collect()}
    assert close(rep["class_1"].f1, 2 / 3) and close(rep["class_0"].f1, 0.5)
    assert close(rep["accuracy"].f1, 0.6) and close(rep["macro avg"].f1, 0.583333, rel=1e-5)
    assert rep["class_1"].support == 3 and rep["class_0"].support == 2


def test_report_zero_denominators(spark):
    pred = spark.createDataFrame([(1, 1), (1, 1)], "label int, prediction int")
    rep = {r.row_name: r for r in K.classification_report(pred).collect()}
    assert rep["class_0"].precision == 0.0 and rep["class_0"].f1 == 0.0 and rep["class_0"].support == 0


def test_split_is_exact_and_repeatable(spark):
    rows = [(s, t, 1 if (s * 7 + t) % 5 == 0 else 0) for s in range(3) for t in range(400)]
    df = spark.createDataFrame(rows, "site_id long, ts long, label int")
    a = K.stratified_split(df, ["site_id", "ts"], buckets=16)
    b = K.stratified_split(df.repartition(5), ["site_id", "ts"], buckets=16)
    got = {(r.site_id, r.ts): r.is_test for r in a.collect()}
    assert got == {(r.site_id, r.ts): r.is_test for r in b.collect()}
    for lab in (0, 1):
        n = sum(1 for r in rows if r[2] == lab)
        assert sum(1 for r in rows if r[2] == lab and got[(r[0], r[1])]) == math.ceil(0.25 * n)


def test_class_balance_single_class(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0)], "site_id long, label int")
    r = K.class_balance(df).first()
    assert r.n_classes == 1 and r.min_class_size == 3 and r.n_store == 0 and not r.can_stratify


def test_logistic_matches_newton_solution(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.uniform(0, 100, 600), rng.uniform(-20, 150, 600), rng.choice([0.8, 1.0, 1.2], 600)])
    y = (x[:, 1] + rng.normal(0, 15, 600) < 25).astype(int)
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)],
                               "farm_power_mw double, price_eur_mwh double, seasonal_factor double, label int")
    m = K.train(df)
    # Newton's method on 0.5*|w|^2 + sum(log-loss), intercept unpenalized
    xa = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(4)
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (p - y) + np.r_[w[:3], 0]
        h = xa.T @ (xa * (p * (1 - p))[:, None]) + np.diag([1, 1, 1, 0])
        w -= np.linalg.solve(h, g)
    assert np.allclose(list(m.coefficients) + [m.intercept], w, rtol=1e-3, atol=1e-4)


def test_predictions_and_laws(spark, sf001):
    pred = CL.store_classifier_predictions(spark, sf001).collect()
    assert pred
    acc = sum(r.label == r.prediction for r in pred) / len(pred)
    assert acc >= 0.95
    assert all(0.0 <= r.probability <= 1.0 and (r.prediction == 1) == (r.probability > 0.5) for r in pred)
    coef = {r.feature: r.coefficient for r in CL.classifier_coefficients(spark, sf001).collect()}
    assert set(coef) == {"Power", "Price", "Seasonal Demand", "Intercept"} and coef["Price"] < 0


def test_study_rows(spark, sf001):
    rows = {r.label: r for r in CL.store_classifier_study(spark, sf001).collect()}
    assert set(rows) == {"0", "1", "all"} and rows["all"].f1 >= 0.95


@pytest.mark.parametrize("job", [CL.classification_report, CL.classifier_coefficients])
def test_labels_are_computed_once(spark, sf001, monkeypatch, job):
    """Balance, split and training read labels from files instead of deriving them from the feeds each time."""
    seen, fit = [], CL.fit_and_predict
    monkeypatch.setattr(CL, "fit_and_predict", lambda s, labels, path: seen.append(labels) or fit(s, labels, path))
    assert job(spark, sf001).count() > 0
    assert all("/labels/" in f for f in seen[0].inputFiles())
