"""Prepare a training corpus: keep good documents, one of each near copy, without secrets, mixed and encoded.

Each stage takes (spark, docs, sf_dir) and returns what it keeps of ``docs``,
with the columns of documents; the last returns encoded documents. ``run``
writes each stage's result to the shared folder and starts the next from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordenia.llm.common import read_rows, stored, text_key
from ordenia.llm.mixing import mix_sources
from ordenia.llm.neardup import group_copies
from ordenia.llm.pieces import encode_texts, read_model
from ordenia.llm.ranking import held_out, score_documents
from ordenia.llm.secrets import mask_secrets


def _with_found(docs: DataFrame, found: DataFrame, *values: str) -> DataFrame:
    """``row``, with the columns of a document, and what a stage found for it, by doc_id and text.

    Of repeated rows each takes one finding. Packed into one column, documents may have columns of any name.
    """
    docs = docs.select(F.struct(*docs.columns).alias("row")).select("row", F.col("row.doc_id").alias("id"), text_key(F.col("row.text")).alias("key"))
    docs = docs.withColumn("number", F.row_number().over(Window.partitionBy("id", "key").orderBy(F.lit(1))))
    found = found.withColumn("number", F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy(F.lit(1))))
    same = docs["id"].eqNullSafe(found["doc_id"]) & (docs["key"] == found["text_key"]) & (docs["number"] == found["number"])
    return docs.join(found, same).select("row", *values)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking places above its threshold.

    Null and empty texts are scored like any other, and repeated rows each stay or go. Without labels all stay.
    """
    scored = score_documents(docs, read_rows(spark, sf_dir, "labels"), ~held_out(F.col("doc_id")))
    return scored.where(F.col("score") >= 0.5).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near copies: the one with the least doc_id, null last.

    Of repeated rows one stays. All null texts are copies of each other, and so are all empty ones.
    """
    first = group_copies(docs).where("is_first").select("doc_id", "text_key").distinct()
    return _with_found(docs, first).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, repeated rows and null texts too, with credentials in their texts replaced by a mark."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to three times.

    A null source is a source of its own. Repeated rows are drawn one by one. A document without words may be left out.
    """
    taken = _with_found(docs, mix_sources(docs), "copies").where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, and each text's piece ids with the source bytes that they cover; null and empty texts have none."""
    return encode_texts(docs, read_model())


STAGES = [("quality", keep_good), ("near copies", drop_copies), ("secrets", hide_secrets), ("mix", mix), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_rows(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
