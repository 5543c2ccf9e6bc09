"""From raw documents to training sequences: rejects poor texts, near copies and personal data, then packs.

Each stage takes the documents that its predecessor kept and a folder with the labels, and returns the documents
that it keeps with the same columns; the last returns where each piece lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablens.llm.jaccard import similar_documents
from tablens.llm.pii import mask_texts
from tablens.llm.quality import quality_score, train
from tablens.llm.queries import LEAST_QUALITY, pack_texts
from tablens.sources.tables import read_table
from tablens.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose quality score is too low."""
    model = train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(model, "text") >= LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share an id stay or go together, and rows without an id stay.
    """
    copies = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(materialize(copies, "pipeline"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the names of its kinds."""
    return mask_texts(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("PII", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), "pipeline")
    return STAGES[-1][1](spark, docs, data_dir)
