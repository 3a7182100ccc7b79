"""STORE/SELL classifier: class balance, a repeatable stratified split,
pooled logistic regression and its report.

The split is exact and distributed: each row gets a seeded hash of its key;
rows are counted per (stratum, hash bucket), the bucket counts give each
bucket's rank offset, and a row's rank is that offset plus its position
inside its bucket.  No stratum is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEATURES = ["farm_power_mw", "price_eur_mwh", "seasonal_factor"]
FEATURE_NAMES = ["Power", "Price", "Seasonal Demand"]
SEED = 42
TEST_FRACTION = 0.25
HASH_BUCKETS = 4096
MAX_ITER = 1000


def class_balance(labels: DataFrame, label: str = "label") -> DataFrame:
    """One row: rows, classes, size of the rarest class, STORE rows and whether to stratify."""
    per = labels.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_classes"),
        F.min("_n").alias("min_class_size"),
        F.coalesce(F.sum(F.when(F.col(label) == 1, F.col("_n"))), F.lit(0)).cast("long").alias("n_store"),
    ).withColumn("can_stratify", (F.col("n_classes") >= 2) & (F.col("min_class_size") >= 2))


def stratified_split(labels: DataFrame, keys: list[str], label: str = "label",
                     stratify: bool = True, seed: int = SEED, test_fraction: float = TEST_FRACTION,
                     buckets: int = HASH_BUCKETS) -> DataFrame:
    """Add ``is_test``: ceil(test_fraction * n) rows of each stratum, chosen by a seeded hash.

    The choice depends only on the key columns and the seed, not on the
    partitioning or the cluster size.
    """
    stratum = F.col(label) if stratify else F.lit(0)
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    x = labels.withColumn("_stratum", stratum).withColumn("_h", h) \
        .withColumn("_bucket", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = x.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("_stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_stratum")
    offsets = counts.select(
        "_stratum", "_bucket",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
        F.ceil(F.sum("_c").over(whole) * F.lit(test_fraction)).alias("_k"))
    inner = Window.partitionBy("_stratum", "_bucket").orderBy("_h", *keys)
    # offsets has at most (strata x buckets) rows whatever the data size.
    ranked = x.join(F.broadcast(offsets), ["_stratum", "_bucket"]) \
        .withColumn("_rank", F.col("_offset") + F.row_number().over(inner))
    return ranked.withColumn("is_test", F.col("_rank") <= F.col("_k")).drop(
        "_stratum", "_h", "_bucket", "_offset", "_k", "_rank")


def train(train_rows: DataFrame, label: str = "label", features: list[str] = FEATURES,
          max_iter: int = MAX_ITER) -> LogisticRegressionModel:
    """Pooled L2 logistic regression on unscaled features, with an intercept.

    The penalty is ``1 / n`` (``n`` training rows), so the objective is that of
    a classic solver minimizing ``0.5 * |w|^2 + sum(loss)``.
    """
    n = train_rows.count()
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(train_rows)
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, tol=1e-9)
    return lr.fit(assembled.withColumn(label, F.col(label).cast("double")))


def predict(model: LogisticRegressionModel, rows: DataFrame,
            features: list[str] = FEATURES) -> DataFrame:
    """Add ``prediction`` (0/1) and ``probability`` (of class 1)."""
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    out = model.transform(assembled)
    return (out.withColumn("probability", vector_to_array("probability")[1])
            .withColumn("prediction", F.col("prediction").cast("int"))
            .drop("features", "rawPrediction"))


def coefficients(spark: SparkSession, model: LogisticRegressionModel,
                 names: list[str] = FEATURE_NAMES) -> DataFrame:
    """The model's weights as rows ``(feature, coefficient)``, intercept last."""
    rows = list(zip(names, [float(c) for c in model.coefficients]))
    rows.append(("Intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def classification_report(pred: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Ratios with a zero denominator are 0.  The confusion counts are one small
    aggregate; the report rows are built from it with column arithmetic.
    """
    y, p = F.col(label), F.col(prediction)
    c = pred.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp1"), F.count_if((y == 0) & (p == 0)).alias("tp0"),
        F.count_if(p == 1).alias("pp1"), F.count_if(p == 0).alias("pp0"),
        F.count_if(y == 1).alias("s1"), F.count_if(y == 0).alias("s0"),
        F.count(F.lit(1)).alias("n"))

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    def f1(pr, rc):
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    x = c.select("*", ratio("tp0", "pp0").alias("p0"), ratio("tp0", "s0").alias("r0"),
                 ratio("tp1", "pp1").alias("p1"), ratio("tp1", "s1").alias("r1"))
    x = x.withColumns({"f0": f1(F.col("p0"), F.col("r0")), "f1": f1(F.col("p1"), F.col("r1")),
                       "acc": ratio("tp0", "n") + ratio("tp1", "n")})

    def wavg(a0, a1):
        return F.when(F.col("n") > 0, (F.col(a0) * F.col("s0") + F.col(a1) * F.col("s1")) / F.col("n")) \
            .otherwise(F.lit(0.0))

    def row(name, pr, rc, f, sup):
        return F.struct(F.lit(name).alias("row_name"), pr.alias("precision"), rc.alias("recall"),
                        f.alias("f1"), F.col(sup).alias("support"))

    c_ = F.col
    rows = F.array(
        row("class_0", c_("p0"), c_("r0"), c_("f0"), "s0"),
        row("class_1", c_("p1"), c_("r1"), c_("f1"), "s1"),
        row("accuracy", c_("acc"), c_("acc"), c_("acc"), "n"),
        row("macro avg", (c_("p0") + c_("p1")) / 2, (c_("r0") + c_("r1")) / 2, (c_("f0") + c_("f1")) / 2, "n"),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), "n"))
    return x.select(F.inline(rows))
