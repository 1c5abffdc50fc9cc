"""The text operators over a folder of corpus tables.

Each job takes ``(spark, folder)`` and applies one operator, with production
settings, to the whole of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import (
    chunked_encoding,
    folds,
    language,
    license_notices,
    nearest_vectors,
    page_text,
    passage_quality,
    personal_data,
    phrase_index,
    repeated_text,
    simhash,
    token_store,
)
from lakeloom.workspace import new_lake_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids under the word tokenizer, and of their decoded text."""
    encoded = chunked_encoding.encode_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), decode=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def store_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token shards, then read each one back by its key."""
    docs = _table(spark, folder, "documents")
    store = token_store.write_store(docs, _tokenizer("byte_bpe_50k.json"), new_lake_root(spark, "token-store"))
    rows = token_store.read_documents(store, store.entries)
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_copies(simhash.fingerprints(_table(spark, folder, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = repeated_text.remove_repeats(docs, 400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and of which."""
    found = phrase_index.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), near=True)
    return found.select(
        "doc_id",
        "n_words",
        F.size("words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        F.size("near").cast("long").alias("n_near_items"),
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of the learning rows."""
    docs = _table(spark, folder, "documents")
    model = passage_quality.learn_quality(docs, _table(spark, folder, "labels").where(~folds.held_out()))
    scored = docs.select("doc_id", passage_quality.quality_score(model)("text").alias("score"))
    return scored.select(
        "doc_id",
        folds.held_out().alias("held_out"),
        "score",
        (F.col("score") >= passage_quality.THRESHOLD).cast("int").alias("predicted"),
    )


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the languages of the learning rows."""
    docs = _table(spark, folder, "documents")
    found = language.identify_languages(docs, language.reference_texts(docs.where(~folds.held_out())))
    return found.select("doc_id", folds.held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings of highest inner product for every twentieth embedding."""
    vectors = nearest_vectors.whole_vectors(_table(spark, folder, "embeddings"))
    return nearest_vectors.top_scores(vectors, vectors.where("vec_id % 20 = 0"), 20)


def find_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_notices.find_notices(_table(spark, folder, "documents"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length."""
    return page_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    named = F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]))
    return F.array_join(named, ",")


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How many addresses and numbers every document holds, and where."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(_listed("plain").cast("binary"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )
