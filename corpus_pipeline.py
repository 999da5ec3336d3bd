"""Prepare a text corpus for training, stage by stage.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before kept, and returns what it
keeps, with the columns of ``documents``; the last adds the encoding. ``run`` writes every stage's result to the
shared folder, so that a lost executor never costs more than one stage.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/corpus').write.parquet('/data/encoded')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontamination import find_test_items
from panelkit.llm.near_duplicates import similarity_groups
from panelkit.llm.pseudonyms import pseudonymise
from panelkit.llm.sentence_pieces import default_model, encode_pieces
from panelkit.llm.toxicity import fit_toxicity, score_toxicity
from panelkit.session import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier learnt from ``labels`` doesn't take for toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model, name="_toxicity", worst="_worst").where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group that shares 80 % of its five-word shingles, once if its row is repeated."""
    groups = similarity_groups(docs).select(F.col("doc_id").alias("_id"), "component_id")
    copies = groups.where("_id <> component_id").select("_id")
    kept = docs.join(copies, docs["doc_id"] == copies["_id"], "left_anti")
    # Ids alone tell whether rows can be repeated, so that texts are only shuffled where they are.
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any item of ``benchmark``."""
    found = find_test_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(F.col("doc_id").alias("_id"))
    return docs.join(found, docs["doc_id"] == found["_id"], "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal numbers, dates and addresses, and their new lengths."""
    changed = pseudonymise(docs, key="panelkit", count="_pseudonyms")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus."""
    out, docs = job_dir(spark, "corpus"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
