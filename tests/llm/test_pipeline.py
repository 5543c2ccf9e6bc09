"""The corpus pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

CONTACT = "write to someone@example.org about it"


def made_up() -> tuple[list, list]:
    """Documents and labels: prose, noise, copies of prose (ids from 2000 on) and a text that holds personal data."""
    chosen = random.Random(9)
    words = ["".join(chosen.choices("abcdefghilmnoprstu", k=chosen.randint(2, 9))) for _ in range(3000)]

    def prose() -> str:
        return " ".join(" ".join(chosen.choices(words, k=12)).capitalize() + "." for _ in range(12))

    def noise() -> str:
        return " ".join(chosen.choices(["$$$", "###", "!!", "BUY", "0x0", "<<", "||"], k=120))

    texts = {i: prose() if i % 2 else noise() for i in range(800)}
    texts[801] = f"{prose()} {CONTACT} {prose()}"
    texts |= {2000 + i: texts[i] if i % 4 == 1 else texts[i].replace(".", "", 1) + " End." for i in range(1, 101, 2)}
    docs = [(i, t, "en", "made", len(t)) for i, t in texts.items()] + [(3000, None, None, None, None)]
    return docs, [(i, i % 2, 0) for i in range(700)]


def test_stages_keep_one_good_text_of_each_kind_without_personal_data(spark, tmp_path):
    docs, labels = made_up()
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    schema, seen = kept.schema, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert kept.schema == schema
        seen.append({r.doc_id: r.text for r in kept.collect()})
    good, single, masked = seen
    prose = {d[0]: d[1] for d in docs if d[0] % 2 and d[0] < 3000}
    assert {i: t for i, t in good.items() if i != 3000} == prose
    assert single.keys() - {3000} == {i for i in prose if i < 2000}
    assert "someone@example.org" in single[801] and "someone@example.org" not in masked[801]
    assert {i for i in single if single[i] != masked[i]} == {801}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == masked.keys()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
