"""Prepare a folder of tables for language-model training.

`STAGES` take `documents` from raw texts to packed token sequences: toxic
documents go, one document of each group of near copies stays, documents that
hold benchmark passages go, personal data is masked, and the rest is packed.

    from postgrain.session import build_session
    import corpus_pipeline
    corpus_pipeline.run(build_session("local[8]"), "/data/corpus").show()

Each stage takes (spark, docs, root), where `docs` is what the stage before it
kept and `root` holds the other tables, and all but the last return the columns
of `documents`.  Rows without an id are kept; rows that repeat an id stand or
fall together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgrain.llm import decontaminate, packing, personal, similar, toxicity
from postgrain.llm.stage import read_table, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(~toxicity.held_out()))
    scored = toxicity.score_toxicity(docs, model, names=("_toxicity", "_offending"))
    return scored.where("_toxicity < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones, and all documents without similar ones."""
    copies = similar.similar_documents(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages."""
    found = decontaminate.benchmark_matches(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of the documents in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the `documents` of a folder of tables."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
