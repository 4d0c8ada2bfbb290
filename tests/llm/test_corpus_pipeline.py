import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postgrain.llm import decontaminate, personal, similar, toxicity


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_decide_and_keep_the_rest(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, root), "test")
        assert docs.columns == columns
        now = docs.count()
        assert now == before if name == "personal data" else 0.5 * before < now < before, name
        before = now
    assert similar.similar_documents(docs).where("n_links > 0 and doc_id != class_id").count() <= 0.01 * before
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    assert decontaminate.benchmark_matches(docs, benchmark).count() == 0
    assert personal.find_personal_data(docs).agg(F.sum(F.expr("n_email + n_ip + n_card + n_phone"))).first()[0] == 0
    packed = corpus_pipeline.pack(spark, docs, root)
    assert packed.where("piece = 0").count() == before


def test_held_out_labels_are_predicted(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = toxicity.toxic_documents(spark, root).where("held_out").join(
        spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right >= 0.97


def test_no_documents(spark, data_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_further_columns_stay_as_they_are(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("score", F.col("doc_id") + 7.5)
    kept = corpus_pipeline.drop_toxic(spark, docs, root)
    assert kept.columns == docs.columns and kept.count() > 0
    assert kept.where("score != doc_id + 7.5").count() == 0
