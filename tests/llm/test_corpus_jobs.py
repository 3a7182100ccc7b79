"""Every corpus job on odd, empty and widened tables; held-out accuracy of the trained ones."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gustline.llm import decontamination, language, minhash, packing, quality, secrets, toxicity, urls, vectors, warc

JOBS = {
    "languages": (language.document_languages, "documents"),
    "quality": (quality.document_quality, "documents"),
    "archive": (warc.page_archive, "pages"),
    "urls": (urls.page_verdicts, "pages"),
    "toxicity": (toxicity.document_toxicity, "documents"),
    "secrets": (secrets.document_secrets, "documents"),
    "vectors": (vectors.embedding_duplicates, "embeddings"),
    "duplicates": (minhash.document_duplicates, "documents"),
    "packing": (packing.packed_documents, None),
    "leaks": (decontamination.document_leaks, "documents"),
    "pipeline": (corpus_pipeline.run, None),
}
TABLES = ("documents", "labels", "pages", "embeddings", "benchmark")


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{folder('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture(scope="module")
def widened_tables(spark, tmp_path_factory):
    """Tables with further columns, named like some that the jobs make themselves."""
    out = str(tmp_path_factory.mktemp("widened"))
    for name in TABLES:
        rows = spark.read.parquet(f"{folder('odd')}/{name}.parquet")
        added = [F.lit("extra").alias(c) for c in ("node", "score", "found", "label", "component", "held_out", "id", "payload") if c not in rows.columns]
        rows.select("*", *added).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", JOBS)
def test_odd_rows_all_get_a_result(spark, name):
    job, source = JOBS[name]
    rows = job(spark, folder("odd")).collect()
    assert rows
    if source:
        assert len(rows) == spark.read.parquet(f"{folder('odd')}/{source}.parquet").count()


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_empty_results(spark, empty_tables, name):
    assert JOBS[name][0](spark, empty_tables).collect() == []


@pytest.mark.parametrize("name", JOBS)
def test_further_columns_change_nothing(spark, widened_tables, name):
    if name in ("packing", "pipeline"):
        assert JOBS[name][0](spark, widened_tables).count() > 0
        return
    plain, wide = (JOBS[name][0](spark, d) for d in (folder("odd"), widened_tables))
    assert plain.columns == wide.columns
    compared = ("doc_id", "page_id", "vec_id", "rule", "spans", "class_id", "n_links", "predicted", "lang_pred", "contaminated")
    kept = [c for c in compared if c in plain.columns]
    assert sorted(map(str, plain.select(kept).collect())) == sorted(map(str, wide.select(kept).collect()))


def held_out(spark, job, label):
    labels = spark.read.parquet(f"{folder('sf0.1')}/labels.parquet").select("doc_id", F.col(label).alias("truth")).dropna()
    rows = job(spark, folder("sf0.1")).where("held_out").join(labels, "doc_id")
    found = {(r["truth"], r["predicted"]): r["count"] for r in rows.groupBy("truth", "predicted").count().collect()}
    hit = found.get((1, 1), 0)
    return hit / (hit + found.get((0, 1), 0)), hit / (hit + found.get((1, 0), 0))


def test_held_out_quality(spark):
    precision, recall = held_out(spark, quality.document_quality, "quality")
    assert precision > 0.97 and recall > 0.97


def test_held_out_toxicity(spark):
    precision, recall = held_out(spark, toxicity.document_toxicity, "toxic")
    assert precision > 0.95 and recall > 0.9


def test_toxicity_is_learned_from_all_documents(spark):
    """A toxic word that stands only in documents outside the first network's share is known all the same."""
    plain = "the river runs past old mills and fields where people walk on quiet evenings".split()
    first = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 300 / 6000 * 1_000_000
    toxic = F.col("doc_id") % 4 == 0
    # Made-up texts: "grobnik" and "varluk" stand for insults.
    word = F.when(~toxic, "garden").when(first, "grobnik").otherwise("varluk")
    words = F.shuffle(F.array(*map(F.lit, plain)), F.lit(3))
    rows = spark.range(6000).select(F.col("id").alias("doc_id")).select("doc_id", F.concat_ws(" ", words, word).alias("text"), toxic.cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), 300)
    texts = spark.createDataFrame([(w, " ".join([*plain, w])) for w in ("garden", "varluk")], "word string, text string")
    scores = dict(map(tuple, texts.select("word", toxicity.toxicity_score(model, F.col("text"))).collect()))
    assert scores["garden"] < toxicity.CUTOFF <= scores["varluk"]


def test_texts_without_label_are_not_shuffled(spark):
    """Before labels are joined, a filter leaves out nearly all texts that have none."""
    texts = spark.range(20_000).select(F.col("id").alias("labelled_id"), F.col("id").cast("string").alias("text"))
    known = texts.where("labelled_id % 100 = 0").select("labelled_id", F.lit(1).alias("label"))
    found = toxicity.with_labels(texts, known)
    assert sorted(int(r.text) for r in found.collect()) == list(range(0, 20_000, 100))
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    dealt = next(i for i, x in enumerate(plan) if "Exchange hashpartitioning" in x)
    assert "ArrowEvalPython" in "".join(plan[dealt : dealt + 5])


def test_held_out_languages(spark):
    truth = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet").select("doc_id", "lang").dropna().distinct()
    rows = language.document_languages(spark, folder("sf0.01")).where("held_out").join(truth, "doc_id")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
