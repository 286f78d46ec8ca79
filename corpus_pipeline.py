"""From raw documents to packed training sequences, in stages that are written and read again.

Each stage takes the documents that its predecessor kept. All but the last return rows of the
``documents`` table; the last returns where each piece lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm.blocks import sent_if_few
from leadline.llm.contamination import without_benchmark
from leadline.llm.packing import packed_pieces
from leadline.llm.quality import keep_quality
from leadline.llm.queries import quality_model
from leadline.llm.set_join import similar_sets
from leadline.session import scratch_folder
from leadline.sources.tables import read_table

LEAST_QUALITY = 0.5  # a document that is likelier bad than good goes


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model rejects. A NULL text is judged as an empty one, repeated rows alike."""
    return keep_quality(docs, quality_model(spark, folder), LEAST_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares at least four fifths of its five-word shingles.

    The one with the smallest id stays. Documents without words or without an id all stay; of
    rows that repeat a document, one stays. Rows with different texts may share an id: each is
    judged by its own text.
    """
    groups = similar_sets(docs, words=5, similarity=0.8)
    copies = sent_if_few(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_id"), "text_hash").distinct())
    kept = docs.join(copies, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("text_hash")), "left_anti")
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id IS NULL"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item. NULL and empty texts hold none."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 tokens. NULL texts are empty, repeated rows are packed each time."""
    return packed_pieces(docs, capacity=2048, end_id=50256)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written to shared storage and read again."""
    docs = read_table(spark, folder, "documents")
    written = scratch_folder(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{k}")
        docs = spark.read.parquet(f"{written}/{k}")
    return docs
