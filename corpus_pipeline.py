"""From raw documents to token ids: filter, deduplicate, mix and encode.

``STAGES`` lists the stages in order.  Each takes the session, the documents that
the stage before it left, and the folder of tables; all but the last
return documents with the columns they came with.  Each result is written and read back,
so a lost executor costs part of one stage.  Rows without a doc_id leave at the first deduplication, which needs ids to tell documents apart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.bpe import encoded
from coverwise.llm.chunks import exact_duplicates
from coverwise.llm.jaccard_join import near_duplicates
from coverwise.llm.mixing import mixed
from coverwise.llm.quality import accepted, fit_quality
from coverwise.llm.steps import saved


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents named by ``ids``; a repeated row stays once."""
    return docs.join(ids.distinct(), "doc_id", "left_semi").dropDuplicates()


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return accepted(docs, model)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose texts differ at most in white space."""
    return _only(docs, exact_duplicates(docs).where("kept").select("doc_id"))


def distinct_contents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return _only(docs, near_duplicates(docs).where("doc_id = component_id").select("doc_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = mixed(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(copies, "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, with the word-end tokenizer in ``TOKENIZER_DIR``."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_decoded=False)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("mix", mixed_sources),
    ("encode", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
