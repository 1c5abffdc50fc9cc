"""From raw documents to token ids: the cleaning stages of a training corpus.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before it
kept, and the folder of the corpus tables. Every stage but the last returns
documents with the columns of the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import chunked_encoding, passage_quality, phrase_index, repeated_text, simhash
from lakeloom.llm.tables import written

#: Bytes from which a repeated passage is cut: about 50 short words.
PASSAGE_BYTES = 200


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = passage_quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    if model is None:
        return docs
    return docs.where(passage_quality.quality_score(model)("text") >= passage_quality.THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = simhash.near_copies(simhash.fingerprints(docs))
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that another one holds; each passage stays in one place."""
    # The other columns travel as one, so none can clash with those that the cut adds.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    packed = docs.select("doc_id", "text", others)
    cut = repeated_text.remove_repeats(packed, PASSAGE_BYTES, keep_one=True, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(new.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    found = phrase_index.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    return chunked_encoding.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
