"""Which words of each document also stand in benchmark items, word for word, in long enough runs.

An item is cut into windows of consecutive words, and every occurrence of a window in a document counts.  A prefix
filter finds them: the shingles of each window (runs of a few words) are ordered by how often they occur in
the documents, and only where a document holds the rarest one can the window lie around it.  That place must leave room for
the window in the document, and then all of the window's words are compared.

Only DataFrame functions are used.  The shingles of the documents meet those of the items in a join whose form Spark
picks by the measured size of the items' side; afterwards only shingles that some item holds are moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablens.workspace import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What separates words: ASCII characters other than digits and letters.  A to Z are read as a to z before.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """The words of a text column in lower case; none if it is null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), SEPARATORS), "")


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``docs`` (``doc_id, text``).

    ``items`` has ``item_id`` and ``text``.  ``n_hit`` counts the document's words that lie in an occurrence of one of the
    windows, runs of ``window`` words of an item or all words of a shorter item; ``items`` lists, as sorted strings, the
    ids of the items with such a window.  Texts that are null or without words have no windows and no hits.  Repeated
    documents each get their own row, repeated items count once, and an item without an id marks words but isn't
    listed.  Other columns are ignored, and empty tables are fine.
    """
    cut = items.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    runs = F.transform(starts, lambda i: F.slice("words", i, length))
    windows = materialize(cut.select("item_id", F.explode(runs).alias("window")), "benchmark_windows")
    shingles = materialize(_shingles(windows.select("window").distinct(), shingle), "benchmark_shingles")

    hits = materialize(_shingle_hits(docs, shingles), "benchmark_hits")
    found = materialize(_occurrences(hits, shingles), "benchmark_occurrences")
    listed = found.select("doc", "window").distinct().join(windows, "window").groupBy("doc").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    counts = docs.select("doc_id", _document().alias("doc"), F.size(words("text")).cast("long").alias("n_words"))
    return counts.join(_covered(found), "doc", "left").join(listed, "doc", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _document() -> Column:
    """What a document's hits are joined on: its id, and a hash of its text in case ids repeat."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def _shingles(windows: DataFrame, size: int) -> DataFrame:
    """``window, length, size, offset, shingle`` of every shingle of every window; short windows are one shingle."""
    length = F.size("window")
    own = F.least(length, F.lit(size))
    return windows.select("window", length.alias("length"), own.alias("size"), F.explode(F.sequence(F.lit(0), length - own)).alias("offset")).select(
        "*", F.array_join(F.slice("window", F.col("offset") + 1, F.col("size")), " ").alias("shingle")
    )


def _shingle_hits(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """``doc, n_words, place, shingle`` wherever a document holds a shingle of a window."""
    texts = docs.select(_document().alias("doc"), words("text").alias("words"))
    # Windows are of few lengths, so there are at most as many sizes as words in a shingle, and mostly one.
    sizes = [row["size"] for row in shingles.select("size").distinct().orderBy("size").collect()] or [1]

    def of_size(size: int) -> DataFrame:
        parts = [f"w{i}" for i in range(size)]
        run = F.arrays_zip(*[F.slice("words", i + 1, F.size("words")).alias(p) for i, p in enumerate(parts)])
        placed = texts.select("doc", F.size("words").alias("n_words"), F.posexplode(run).alias("place", "run"))
        inside = placed.where(F.col("place") + size <= F.col("n_words"))
        own = F.split("shingle", " ")
        # Written first, so that Spark can split a very frequent shingle if it has to shuffle both sides.
        marks = materialize(
            shingles.where(F.col("size") == size).select(F.xxhash64(*[own[i] for i in range(size)]).alias("mark")).distinct(), "benchmark_marks"
        )
        # Numbers make a fast join; the words themselves are compared later on.
        marked = inside.withColumn("mark", F.xxhash64(*[F.col("run")[p] for p in parts])).join(marks, "mark", "left_semi")
        return marked.select("doc", "n_words", "place", F.concat_ws(" ", *[F.col("run")[p] for p in parts]).alias("shingle"))

    return reduce(DataFrame.unionByName, map(of_size, sizes))


def _occurrences(hits: DataFrame, shingles: DataFrame) -> DataFrame:
    """``doc, start, length, window`` of every occurrence of a window in a document."""
    frequency = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    ranked = shingles.join(frequency, "shingle", "left").groupBy("window", "length", "size").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest")
    )
    probes = ranked.where("rarest.n > 0").select("window", "length", "size", F.col("rarest.offset").alias("offset"), F.col("rarest.shingle").alias("shingle"))
    start = F.col("place") - F.col("offset")
    placed = hits.join(probes, "shingle").where((start >= 0) & (start + F.col("length") <= F.col("n_words")))

    # Shingles side by side, the last one moved back to end with the window, hold all of its words.
    last = F.col("length") - F.col("size")
    tiles = F.array_union(F.sequence(F.lit(0), last, F.col("size")), F.array(last))
    expected = placed.select("doc", start.alias("start"), "length", "window", "size", F.size(tiles).alias("n_tiles"), F.explode(tiles).alias("tile"))
    expected = expected.withColumn("shingle", F.array_join(F.slice("window", F.col("tile") + 1, F.col("size")), " "))
    there = hits.select("doc", "place", "shingle").distinct()
    same = expected.withColumn("place", F.col("start") + F.col("tile")).join(there, ["doc", "place", "shingle"])
    return same.groupBy("doc", "start", "length", "window", "n_tiles").agg(F.count_distinct("tile").alias("n")).where("n = n_tiles").select(
        "doc", "start", "length", "window"
    )


def _covered(found: DataFrame) -> DataFrame:
    """``doc, n_hit``: how many words of a document lie in at least one occurrence."""
    spans = found.groupBy("doc", "start").agg((F.col("start") + F.max("length")).alias("end"))
    earlier = F.max("end").over(Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(earlier, F.lit(0))), F.lit(0))
    return spans.select("doc", new.alias("new")).groupBy("doc").agg(F.sum("new").alias("n_hit"))
