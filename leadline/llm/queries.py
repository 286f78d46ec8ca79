"""Corpus jobs over the tables of a folder, each with the settings it runs with in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm import warc
from leadline.llm.contamination import benchmark_passages
from leadline.llm.filter_audit import filter_audit
from leadline.llm.language_profiles import guess_languages, learn_languages
from leadline.llm.license_templates import license_statements
from leadline.llm.link_trust import judged_urls
from leadline.llm.packing import packed_pieces
from leadline.llm.quality import PassageModel, fit_quality, score_quality
from leadline.llm.set_join import similar_sets
from leadline.llm.token_alignment import aligned_tokens
from leadline.llm.token_counts import token_counts
from leadline.llm.token_matrices import token_matrices
from leadline.llm.vector_join import similar_vectors
from leadline.session import reliable_checkpoint, scratch_folder
from leadline.sources.tables import read_table

ACCEPTED = 0.7  # least score of a document that is predicted to be good


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, kept from learning to measure what was learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_model(spark: SparkSession, folder: str) -> PassageModel:
    """A model of ``labels.quality``, fitted on documents that are not held out."""
    return fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    scores = score_quality(read_table(spark, folder, "documents"), quality_model(spark, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, with their places."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of each document."""
    return token_counts(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed."""
    return judged_urls(read_table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return packed_pieces(read_table(spark, folder, "documents"), capacity=1024, end_id=2)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar_sets(read_table(spark, folder, "documents"), words=3, similarity=0.9).drop("text_hash")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.98."""
    return similar_vectors(read_table(spark, folder, "embeddings"), similarity=0.98)


def training_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as matrices of token ids."""
    return token_matrices(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and statements in each document."""
    return license_statements(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and returns what the archives say of each page's capture."""
    pages = read_table(spark, folder, "pages")
    archives = scratch_folder(spark, "archives")
    warc.write_archives(pages, archives)
    field = F.col("metadata.fields")
    id_type = pages.schema["page_id"].dataType
    result = reliable_checkpoint(warc.read_captures(spark, archives, keep_payload=False).select(
        field["page-id"].cast(id_type).alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), field["refers-to-page"].cast(id_type).alias("refers_to")))
    warc.remove_archives(spark, archives)
    return result


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in all orders of applying them."""
    return filter_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer correspond in each document."""
    return aligned_tokens(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the documents."""
    docs = read_table(spark, folder, "documents")
    kept_back = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    guessed = guess_languages(docs, learn_languages(docs.where(~kept_back)))
    return guessed.select("doc_id", kept_back.alias("held_out"), "lang_pred", "score")
