"""Corpus operations with their production settings, over the tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import new_path, written
from .decontamination import benchmark_matches
from .jaccard_join import near_duplicates
from .language_id import fit_languages, id_remainder, predict_languages
from .line_dedup import remove_repeated_lines
from .main_text import extract_main_text
from .mixing import mix_sources, word_count
from .personal_data import find_personal_data, fit_shapes
from .quality import fit_quality, score_quality
from .repeated_text import remove_repeated_text
from .topk_search import top_inner_products
from .warc import read_warc, write_warc

# Shares among siblings of the source tree; what is not named weighs 1.
MIXTURE_WEIGHTS = {
    "form": {"long": 2.0, "medium": 3.0, "short": 1.0},
    "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
    "source": {},
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixture(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by length, language and source, as many tokens as they have."""
    words = word_count(F.col("text"))
    form = F.when(words < 200, "short").when(words < 2000, "medium").otherwise("long")
    return mix_sources(docs, {"form": form, "lang": F.col("lang"), "source": F.col("source")}, MIXTURE_WEIGHTS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the mixture takes, in which epochs, and how many of their tokens."""
    return mixture(_table(spark, folder, "documents")).select("doc_id", "lang", "source", "epoch", "taken_tokens")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, percent=90)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = fit_quality(docs.select(F.col("doc_id").alias("id"), "text"), _table(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("id"), "quality"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(_table(spark, folder, "documents"), fit_shapes())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 5) == 0
    model = fit_languages(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return predict_languages(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False))).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold part of a benchmark item, also with other numbers or names."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(F.col("id").alias("doc_id"), "item_id", "windows", "verbatim")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus."""
    return remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows with the highest inner product for every hundredth vector, components in 1024ths."""
    rows = _table(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("x"))
    usable = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = written(rows.where(usable).select("id", F.transform("x", lambda v: F.floor(v * 1024).cast("double")).alias("vector")), "vectors")
    return top_inner_products(whole, whole.where("id % 100 = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives written from the pages hold when they are read back."""
    path = new_path(spark, "warc")
    write_warc(_table(spark, folder, "pages"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur twice."""
    return remove_repeated_text(_table(spark, folder, "documents")).drop("kept")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts, comments and the like."""
    pages = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
