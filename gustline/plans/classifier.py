"""Classifier job: learn STORE hours from power, price and seasonal factor.

The label is a price threshold and price is a feature, so high accuracy shows
the pipeline works, not forecasting skill.  Exports and dispatch use the
label or the operators' orders, never the prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import classifier as K
from gustline.plans.decisions import store_day_rows, store_hour_rows, store_labels
from gustline.session import new_run_dir
from gustline.sources.decisions import decision_table, write_decision_table
from gustline.sources.sinks import write_csv, write_parquet

KEYS = ["site_id", "ts"]


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label classes, the rarest class's size, and whether the split can be stratified."""
    return K.class_balance(store_labels(spark, data_dir))


def _split(labels: DataFrame) -> DataFrame:
    can = K.class_balance(labels).select("can_stratify").first()
    return K.stratified_split(labels, KEYS, stratify=bool(can and can[0]))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 75/25 train/test assignment of the labelled hours, stratified by label."""
    return _split(store_labels(spark, data_dir)).select("site_id", "ts", "label", "is_test")


def saved_labels(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The labelled hours, written once: balance, split and training each go over them."""
    return spark.read.parquet(write_parquet(store_labels(spark, data_dir), f"{run}/labels"))


def fit_and_predict(spark: SparkSession, labels: DataFrame, model_path: str):
    """Split, train on the training rows, save the model, predict the test rows."""
    split = _split(labels)
    path = write_parquet(split, model_path + "_split")
    split = spark.read.parquet(path)
    model = K.train(split.filter(~F.col("is_test")))
    model.write().save(model_path)
    pred = K.predict(model, split.filter(F.col("is_test")))
    return model, pred


def store_classifier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the pooled logistic classifier for the held-out hours."""
    run = new_run_dir(spark, "store_classifier", data_dir)
    _, pred = fit_and_predict(spark, saved_labels(spark, data_dir, run), f"{run}/model")
    return pred.select("site_id", "ts", "label", "prediction", "probability")


def classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the fitted classifier per named feature, plus the intercept."""
    run = new_run_dir(spark, "store_classifier", data_dir)
    model, _ = fit_and_predict(spark, saved_labels(spark, data_dir, run), f"{run}/model")
    return K.coefficients(spark, model)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the classifier on the test hours."""
    return K.classification_report(store_classifier_predictions(spark, data_dir))


def store_classifier_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole classifier job.

    Writes the STORE hours and STORE days files, the decision table (UTC date
    and hour, power, price, label), the fitted model and its coefficients;
    returns precision, recall, F1 and support per label and over all test rows.
    """
    run = new_run_dir(spark, "store_classifier_study", data_dir)
    labels = saved_labels(spark, data_dir, run)
    write_csv(store_hour_rows(labels), f"{run}/store_hours")
    write_csv(store_day_rows(labels), f"{run}/store_days")
    write_decision_table(decision_table(labels), f"{run}/decisions")
    model, pred = fit_and_predict(spark, labels, f"{run}/model")
    write_parquet(K.coefficients(spark, model), f"{run}/coefficients")
    report = K.classification_report(pred)
    per_label = report.filter(F.col("row_name").startswith("class_")).select(
        F.regexp_replace("row_name", "class_", "").alias("label"), "precision", "recall", "f1", "support")
    overall = report.filter(F.col("row_name") == "accuracy").select(
        F.lit("all").alias("label"), "precision", "recall", "f1", "support")
    return per_label.unionByName(overall)
