"""The columns that text operators work on, sent to Python in batches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = "8m"  # of texts that a Python worker holds at a time; one longer text makes its own batch


def bound_batches(spark: SparkSession) -> None:
    """Keep Python workers small where texts are long; by default a batch is bounded at 64 MB."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """The documents as ``(doc_id, text)``, and the type of the id. Other columns play no part."""
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts, texts.schema["doc_id"].dataType.simpleString()
