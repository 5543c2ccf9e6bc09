"""Resampling, decontamination and manifests against plain versions in Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablens.llm.decontamination import benchmark_overlap
from tablens.llm.manifest import dataset_manifest
from tablens.llm.resampling import importance_sample, smallest_key

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows() -> tuple[list, list]:
    """Made-up documents and items; items are cut from documents, and some hold few words or none."""
    chosen = random.Random(3)
    parts = ["a", "The", "É", "b2", "x_y", "漢字", "it's", "ΑΣ", "of", "K", "\x00", "w" * 300]
    made = ["".join(chosen.choice([" ", "-", "\n"]) + chosen.choice(parts) for _ in range(chosen.randint(0, 60))) for _ in range(150)]
    long = " ".join(chosen.choices(parts, k=9000))
    docs = [(i, t, chosen.choice("xyz"), 1) for i, t in enumerate([None, "", " -!", "THE", "a a a a", long, made[7], *made])]
    items = [(1, None), (2, ""), (3, "漢字 - É"), (4, "a a A"), (4, "a a A"), (None, made[3]), (10, "The K")]
    for i, text in enumerate(made[::9]):
        cut = text.split(" ")
        items.append((100 + i, " ".join(cut[len(cut) // 3 :]) + " end"))
    return docs + [docs[9], (docs[9][0], "the k, the K", "x", 1), (None, made[9], None, 1)], items


def overlap(text: str | None, items: list, window: int) -> tuple[int, int, list[str]]:
    words, hit, listed = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[start : start + size]:
                    hit.update(range(at, at + size))
                    listed.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in listed if i is not None)


@pytest.mark.parametrize(("window", "shingle"), [(10, 5), (7, 3)])
def test_overlap_equals_comparing_all_words(spark, rows, window, shingle):
    docs, items = rows
    got = benchmark_overlap(
        spark.createDataFrame(docs, "doc_id long, text string, items string, n_hit int").repartition(4),
        spark.createDataFrame(items, "item_id long, text string").withColumn("window", F.lit(1)),
        window,
        shingle,
    ).collect()
    want = [(d[0], *overlap(d[1], items, window)) for d in docs]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_overlap_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap(docs, items).collect()] == [(1, 2, 0, [])]
    assert benchmark_overlap(docs.limit(0), items).count() == 0


def drawn(docs: list, target: list, percent: int, least: int, run: int, buckets: int) -> dict:
    def features(text):
        words = words_of(text)
        return [" ".join(words[i : i + k]).encode() for k in range(1, run + 1) for i in range(len(words) - k + 1)]

    source, wanted = (Counter(zlib.crc32(f) % buckets for t in texts for f in features(t)) for texts in (docs_texts(docs), target))
    n_source, n_target = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1.0) * (n_source + buckets) / ((source[b] + 1.0) * (n_target + buckets)))) for b in range(buckets)]
    out = {}
    for doc_id, text, *_ in docs:
        own = features(text)
        weight = sum(gain[zlib.crc32(f) % buckets] for f in own) // max(len(own), 1)
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = [d for d, text, *_ in docs if len(words_of(text)) >= least]
    for rank, d in enumerate(sorted(able, key=lambda d: (-out[d][2], d))[: len(able) * percent // 100], 1):
        out[d][3] = rank
    return out


def docs_texts(docs: list) -> list:
    return [text for _, text, *_ in docs]


@pytest.mark.parametrize(("percent", "run"), [(25, 2), (100, 3), (0, 1)])
def test_importance_sample_equals_sorting_all(spark, rows, percent, run):
    docs = list({d[0]: d for d in rows[0] if d[0] is not None}.values())
    target = [t for _, t in rows[1]]
    got = importance_sample(
        spark.createDataFrame(docs, "doc_id long, text string, score string, below int").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent,
        run=run,
        buckets=97,
    ).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == drawn(docs, target, percent, 20, run, 97)
    assert len(got) == len(docs)


def test_importance_sample_with_repeated_rows_and_without_ids(spark):
    docs = spark.createDataFrame([(i, "word " * 30) for i in [5, 5, 5, 5, None, None, 2**62, 8]], "doc_id long, text string")
    got = importance_sample(docs, docs.limit(0), percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert importance_sample(docs.limit(0), docs).count() == 0


def test_smallest_key_finds_every_place(spark):
    chosen = random.Random(5)
    keys = [(chosen.randint(-3, 3), chosen.randint(0, 4), i) for i in range(200)]
    table = spark.createDataFrame(keys, "below long, id long, row long").repartition(7).cache()
    for n in (1, 2, 57, 199, 200):
        assert smallest_key(table, n) == sorted(keys)[n - 1]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and what stands before and after each node's path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            first = i // fanout * fanout
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
        at = [i // fanout for i in at]
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def manifest(rows: list, fanout: int) -> list[tuple]:
    """Rows are (id, group, value, received value)."""
    def leaf(*fields):
        return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    groups: dict = {}
    for i, g, v, r in rows:
        groups.setdefault(g, []).append((i is not None, i or 0, leaf(i, g, v), leaf(i, g, r), i))
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([x[2] for x in sorted(groups[g])], fanout) for g in ordered}
    root, above = tree([built[g][0] for g in ordered], fanout)
    out = []
    for g, outer in zip(ordered, above, strict=True):
        for (*_, own, got, i), path in zip(sorted(groups[g]), built[g][1], strict=True):
            proof = path + outer
            for before, after in proof:
                got = digest(before, got, after)
            out.append((i, own, built[g][0], root, digest(*(b + a for b, a in proof)), got, got == root))
    return out


@pytest.mark.parametrize(("fanout", "levels"), [(2, 10), (2, 1), (2, 2), (3, 2)])
def test_manifest_equals_one_plain_tree(spark, fanout, levels):
    big = 2**53 + 1
    made = [(i, "en", f"t{i}", f"t{i}" if i % 3 else "other") for i in range(37)]
    made += [(big + i, None, "é\n", "é\n") for i in range(2)] + [(None, None, None, None), (5, "zh", "漢" * 5000, ""), (6, "é", "", None), (6, "é", "", None)]
    table = spark.createDataFrame(made, "id long, lang string, value string, changed string")
    received = F.struct("id", "lang", F.col("changed").alias("value"))
    table = table.select("id", "lang", "value", received.alias("received"), F.lit(1).alias("digest"), F.lit(2).alias("place"))
    got = dataset_manifest(table, ["id", "lang", "value"], "id", "lang", "received", fanout, levels).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, manifest(made, fanout)))


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "en")], "id long, lang string")
    (row,) = dataset_manifest(one, ["id", "lang"], "id", "lang").collect()
    assert row.leaf == row.subroot == row.root == digest("1:12:en") and row.siblings_digest == digest() and row.verified
    assert dataset_manifest(one.limit(0), ["id"], "id", "lang").count() == 0
