"""Operators on documents against the libraries and brute-force versions, on small rows with odd cases."""

from __future__ import annotations

import os
import random
import re
import zlib
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablens.llm import jaccard, pii
from tablens.llm.bloom import likely_among
from tablens.llm.jaccard import similar_documents
from tablens.llm.packing import best_fit_runs, pack
from tablens.llm.pieces import encode, round_trip
from tablens.llm.quality import held_out, quality_score, train
from tablens.llm.tokens import tokenize_pieces

DOCS = "doc_id long, text string, length int, tag string"
BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with white space, wide characters, control strings and very long words."""
    chosen = random.Random(4)
    parts = ["a", "The", " ", "  ", "\n", "\t", "'s", "tion", ".", "12", "é", " ", "▁", "　", "漢", "😀", "\x00", "<|endoftext|>", "</s>", "=="]
    made = ["".join(chosen.choices(parts, k=chosen.randint(0, 14))) for _ in range(1500)]
    return [None, "", " ", "a" * 3000, " " * 700, "ab1 " * 4000, "word", "word", *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], DOCS).repartition(3)


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def test_token_pieces_match_the_tokenizer(docs, texts):
    definition = tokenizer_file(BYTE_BPE).read_text()
    library = Tokenizer.from_str(definition)
    want = {}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range((len(ids) - 1) % 100 + 1, len(ids) + 1, 100)]
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            want[i, k] = (a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
    rows = tokenize_pieces(docs, definition, longest=100).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want


def test_packing_fills_sequences_without_gaps(spark):
    lengths = random.Random(1).choices([1, 2, 3, 30, 51, 64, 64, 64, 99, 100], k=3000)
    packed = pack(spark.createDataFrame([(n, "same") for n in lengths], "length int, size string"), capacity=100).collect()
    assert sorted(r.length for r in packed) == sorted(lengths)
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100
    assert len(ends) == len(one_by_one(lengths, 100))


def one_by_one(lengths: list[int], capacity: int) -> list[int]:
    """Best fit of single pieces, longest first: the room left in each sequence."""
    gaps: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - n)
    return gaps


def test_packing_of_nothing_and_of_impossible_lengths(spark):
    assert pack(spark.createDataFrame([], "length int")).count() == 0
    with pytest.raises(ValueError, match="doesn't fit"):
        best_fit_runs({101: 1}, 100)


def test_runs_of_packed_pieces_need_no_python_worker(spark, capsys):
    pack(spark.createDataFrame([(60,), (30,)], "length int"), capacity=100).explain()
    plan = capsys.readouterr().out
    assert "run_length" in plan and "ExistingRDD" not in plan


def test_sentencepiece_ids_and_texts_match_the_library(docs, texts):
    model = tokenizer_file(PIECE_BPE).read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = [library.encode(t or "") for t in texts]
    assert {r.doc_id: r.ids for r in encode(docs, model).collect()} == dict(enumerate(want))
    hashed = docs.sparkSession.createDataFrame([(i, len(w), ",".join(map(str, w)), library.decode(w)) for i, w in enumerate(want)], "i long, n long, ids string, text string")
    expected = hashed.select("i", "n", F.sha2("ids", 256), F.sha2("text", 256))
    assert sorted(map(tuple, round_trip(docs, model).collect())) == sorted(map(tuple, expected.collect()))


def near_copies() -> list[tuple[int, str | None, int, str]]:
    """Made-up texts with groups of near copies, exact copies, short, empty and null ones."""
    chosen = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    bases = [chosen.choices(words, k=60) for _ in range(10)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO"), (5, "one two three")]
    for i in range(6, 900):
        text = list(chosen.choice(bases))
        for _ in range(chosen.choice([0, 1, 1, 2, 3, 5])):
            text[chosen.randrange(60)] = chosen.choice(words)
        rows.append((i, chosen.choice([" ", "\n"]).join(text + chosen.choices(words, k=chosen.choice([0, 0, 0, 20])))))
    return [(i, t, 7, "x") for i, t in rows]


@pytest.mark.parametrize("task_shingles", [4_000_000, 5_000])
def test_similar_documents_match_all_pairs(spark, task_shingles):
    rows = near_copies()
    sets, groups = {}, {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        groups[i] = {i}
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[i]:
                    groups[k] = groups[i]
    found = similar_documents(spark.createDataFrame(rows, DOCS), task_shingles=task_shingles)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (len(sets[i]), min(groups[i])) for i in sets}


def test_copies_are_joined_as_one_set(spark, monkeypatch):
    """Every text passes the filter here, as most do when very many sets have links."""
    joined, copies = jaccard._joined, []

    def watched(cells, by, sets, similarity):
        copies.append(sets.groupBy("tag").count().agg(F.max("count")).first()[0])
        return joined(cells, by, sets, similarity)

    monkeypatch.setattr(jaccard, "_joined", watched)
    monkeypatch.setattr(jaccard, "likely_among", lambda keys, key: F.lit(True))
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words)) for i in range(50)] + [(50, " ".join(words[:-1]))]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}
    assert copies and set(copies) == {1}


def test_likely_keys_are_found_without_a_python_worker(spark, capsys):
    """Tasks that go on in Python then have one worker each, not two."""
    rows = spark.range(-20_000, 20_000).withColumnRenamed("id", "key")
    keys = rows.where("key % 7 = 0")
    found = rows.where(likely_among(keys, "key"))
    assert keys.join(found, "key", "left_anti").count() == 0
    assert keys.count() <= found.count() < 1.1 * keys.count()
    assert rows.where(likely_among(keys.limit(0), "key")).count() == 0
    found.explain()
    plan = capsys.readouterr().out
    assert "Filter" in plan and "Python" not in plan


def test_texts_with_one_common_passage_are_not_compared_in_pairs(monkeypatch):
    """Besides each set's distance to the pivot, only sets that share a rare shingle are counted."""
    chosen, counted = np.random.default_rng(5), []

    class Counting:
        add = property(lambda self: self)

        def __getattr__(self, name):
            return getattr(np, name)

        def reduceat(self, marks, starts, dtype):
            counted.append(len(marks))
            return np.add.reduceat(marks, starts, dtype=dtype)

    passage = chosen.integers(0, 2**63, 16).astype(np.uint64)
    sets = [np.unique(np.append(passage, chosen.integers(0, 2**63, 34).astype(np.uint64))) for _ in range(1000)]
    sets += [s[1:] for s in sets[:10]]
    monkeypatch.setattr(jaccard, "np", Counting())
    links = jaccard.set_links(sets, Fraction(3, 4))
    assert {tuple(sorted(link)) for link in links} == {(i, 1000 + i) for i in range(10)}
    assert sum(counted) < 2 * sum(map(len, sets))


def test_similar_documents_of_an_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = docs.join(labels, "doc_id").where(held_out(F.col("doc_id"))).withColumn("score", quality_score(train(docs, labels), "text"))
    right, total = scored.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert total > 50
    assert right > 0.95


def test_quality_without_labels_or_text(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = docs.select(quality_score(train(docs, none), "text").alias("score")).distinct().collect()
    assert [r.score for r in scores] == [0.5]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data_matches_the_plain_patterns():
    """The addresses and numbers are made up."""
    chosen = random.Random(3)
    parts = ["a", "b.", "@", ".", "1", "22", "255", "300", "+", " ", "-", "(", ")", "é", "x@y.z", "4111111111111111", "4111 1111 1111 1111", "+49 30 1234567", "1.2.3.4", "\n"]
    valid = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split("."))}
    valid["card"] = lambda s: 14 <= len(pii.digits(s)) <= 19 and pii.luhn(pii.digits(s))
    valid["phone"] = lambda s: 10 <= len(pii.digits(s)) <= 15
    for _ in range(5000):
        text = "".join(chosen.choices(parts, k=chosen.randint(0, 14)))
        want = [(m.start(), k, m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid[k](m[0])]
        found = [(s["start"], s["kind"], s["end"]) for s in pii.find_spans(text) if s["kind"] in PLAIN]
        assert found == sorted(want, key=lambda s: (s[0], list(PLAIN).index(s[1])))


def test_personal_data_is_masked(spark):
    """The addresses and numbers are made up."""
    rows = [("write to a@b.co or +49 30 1234567", "write to [EMAIL] or [PHONE]"), ("IBAN GB82 WEST 1234 5698 7654 32", "IBAN [IBAN]"), ("", ""), (None, None), ("plain", "plain")]
    frame = spark.createDataFrame(rows, "text string, want string")
    assert pii.mask_texts(frame).where(~F.col("text").eqNullSafe(F.col("want"))).count() == 0
    assert [len(r.s) for r in frame.select(pii.personal_spans("text").alias("s")).collect()] == [2, 1, 0, 0, 0]
