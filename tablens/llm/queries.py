"""The operators applied to the tables of a data folder, each ``query(spark, data_dir) -> DataFrame``.

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablens.llm.chat import conversation_digests, format_conversations
from tablens.llm.decontamination import benchmark_overlap
from tablens.llm.embeddings import similar_vectors
from tablens.llm.html_text import extract_text
from tablens.llm.jaccard import similar_documents
from tablens.llm.manifest import dataset_manifest
from tablens.llm.packing import pack
from tablens.llm.pieces import round_trip
from tablens.llm.pii import personal_spans
from tablens.llm.quality import held_out, quality_score, train
from tablens.llm.resampling import importance_sample
from tablens.llm.search import top_matches
from tablens.llm.tokens import tokenize_pieces
from tablens.llm.warc import archive_round_trip
from tablens.sources.tables import read_table

#: Tokens in a training sequence.
SEQUENCE = 2048
#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def tokenizer_file(name: str) -> Path:
    """A file of the tokenizer folder."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Tokenise ``doc_id`` and ``text`` and pack the pieces into training sequences."""
    return pack(tokenize_pieces(docs, tokenizer_file("byte_bpe_50k.json").read_text(), longest=SEQUENCE), capacity=SEQUENCE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return round_trip(read_table(spark, data_dir, "documents"), model)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, by a model learnt from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in each document."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_spans("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*base))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Write the conversations ``turns`` as training text, read the text back and return its digests."""
    return conversation_digests(format_conversations(turns))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each embedding belongs to."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's record, read back from the archives that it was written to."""
    return archive_round_trip(read_table(spark, data_dir, "pages"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn so that their words resemble the benchmark's."""
    return importance_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_with_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and a digest of the items that it comes from."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def verified_documents(docs: DataFrame) -> DataFrame:
    """Check documents as received (struct column ``received``) against a manifest of the originals, by language."""
    manifest = dataset_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], "doc_id", "lang", received="received")
    return manifest.withColumnRenamed("siblings_digest", "proof_sha256")
