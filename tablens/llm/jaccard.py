"""Exact Jaccard join of documents on their word shingles, as a join of regions around pivots.

Two texts link when their shingle sets are at most ``1 - similarity`` apart, a metric.  The steps:

1. The shingles whose hashes lie in a fixed range are a document's head, about a third of its set.  Each of
   them names a pivot, the smallest of the sets that hold it, and a document touches the region of each pivot that its
   head names.
2. Linked sets have so much of their heads in common that a document must only be in some of the regions it
   touches: those that come first in one order for all, smallest first, until the rest of its head is too
   small to hold what a link needs.  A document on a boundary is replicated to every region it must be in; one with too
   many shingles that no other set has can't link with anything and is set apart.
3. Within a region, sets are compared if they share one of their rarest shingles and, by the triangle inequality, lie in
   one window of distances to its pivot.  Linked sets join the component and aren't compared again.
4. A region too large for one task is joined recursively: in blocks that share some pivots, then what is still
   apart from the region's main component against every block.

Equal sets are one set throughout, so copies cost nothing.  64-bit hashes stand for shingles and sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablens.llm.bloom import likely_among
from tablens.operators.components import connected_components
from tablens.llm.flat import slices, text_array
from tablens.llm.shingles import set_tags, shingle_sets
from tablens.workspace import materialize

#: Documents looked at to find frequent shingles, and how many of them make a shingle frequent.
SAMPLE, FREQUENT = 5000, 10
#: Head entries compared in one task, and shingles of the sets joined in one task.
TASK_ENTRIES, TASK_SHINGLES = 500_000, 2_000_000
#: The head's share of a set beyond the share that linked sets may lack.
HEAD = 0.1
#: Members of a large region that every one of its blocks holds.
SHARED_PIVOTS = 16


def similar_documents(
    docs: DataFrame,
    similarity: float = 0.75,
    words: int = 5,
    key: str = "doc_id",
    text: str = "text",
    task_shingles: int = TASK_SHINGLES,
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, for every document.

    Documents without words link with nothing.  Rows with equal texts are always linked; a null key takes no part in
    ``component_id`` but of its own row.  Other columns of ``docs`` are left out.
    """
    docs = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    least = Fraction(str(similarity))

    def describe(hashes: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        return {"n": np.diff(bounds), "head": head_sizes(hashes, bounds, least), "tag": set_tags(hashes, bounds)}

    tagged = materialize(_per_slice(docs, "key", "n long, head long, tag long", describe, words), "jaccard")
    links = region_links(docs, tagged, least, words, task_shingles)
    roots = connected_components(links)
    found = tagged.join(roots.withColumnRenamed("node", "tag"), "tag", "left").select(
        "key", "n", F.coalesce("root", "tag").alias("root")
    )
    first = found.where("n > 0").groupBy("root").agg(F.min("key").alias("least"))
    return found.join(first, "root", "left").select(
        F.col("key").alias(key),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"),
    )


def region_links(docs: DataFrame, tagged: DataFrame, similarity: Fraction, words: int, task_shingles: int) -> DataFrame:
    """Links ``a``, ``b`` between set tags that connect exactly the sets which links connect."""
    members = materialize(_members(docs, tagged, similarity, words), "jaccard")
    # Other texts pass the filter too: some find no member to join, and of copies one is enough.
    texts = docs.where(likely_among(members, "key"))
    hashed = _per_slice(texts, "key", "tag long, hashes binary", lambda h, b: {"tag": set_tags(h, b), "hashes": _cells(h, b)}, words)
    sets = materialize(hashed.select("tag", "hashes").dropDuplicates(["tag"]), "jaccard")
    weights = members.groupBy("pivot").agg(F.ceil(F.sum("n") / task_shingles).alias("blocks"), F.count(F.lit(1)).alias("size"))
    placed = members.select("pivot", "tag", "n").join(weights, "pivot")
    # A region that fits a task has one block.  Otherwise some members go to every block.
    block = F.pmod(F.xxhash64("tag"), F.col("blocks"))
    shared = F.pmod(F.xxhash64("tag", F.lit(1)), F.col("size")) < SHARED_PIVOTS
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    first = placed.withColumn("cell", F.explode(F.when(shared, every).otherwise(F.array(block))))
    links = materialize(_joined(first, ["pivot", "cell"], sets, similarity), "jaccard")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    roots = connected_components(links).withColumnRenamed("node", "tag")
    rooted = materialize(large.join(roots, "tag", "left").withColumn("root", F.coalesce("root", "tag")), "jaccard")
    main = rooted.groupBy("pivot", "root").count().groupBy("pivot").agg(F.max_by("root", "count").alias("main"))
    rooted = rooted.join(main, "pivot")
    apart = rooted.where("root != main")
    parts = apart.groupBy("pivot").agg(F.ceil(F.sum("n") / task_shingles).alias("parts"))
    part = F.pmod(F.xxhash64("tag", F.lit(2)), F.col("parts"))
    of_parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    rest = apart.join(parts, "pivot").withColumn("cell", F.explode(every)).withColumn("part", part)
    whole = rooted.join(parts, "pivot").withColumn("cell", block).withColumn("part", F.explode(of_parts))
    columns = ["pivot", "cell", "part", "tag"]
    second = rest.select(columns).union(whole.select(columns)).distinct()
    return links.union(_joined(second, columns[:3], sets, similarity))


def _members(docs: DataFrame, tagged: DataFrame, similarity: Fraction, words: int) -> DataFrame:
    """``pivot``, ``tag``, ``n`` and one ``key`` for each set in each region that can hold links."""
    spark = docs.sparkSession
    count, total = tagged.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    sample = docs.where(F.pmod(F.xxhash64("key"), F.lit(max(count // SAMPLE, 1))) == 0)
    seen = _per_slice(sample, "key", "tag long, hashes array<long>", lambda h, b: {"tag": set_tags(h, b), "hashes": _lists(h, b)}, words)
    # At most a tenth of the sample's shingles, however large the table is.
    frequent = (
        seen.select("tag", F.explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("many"), F.min("tag").alias("pivot"))
        .where(F.col("many") >= FREQUENT)
        .toArrow()
    )
    order = np.argsort(hashes := frequent["hash"].to_numpy().view(np.uint64))
    known = spark.sparkContext.broadcast((hashes[order], frequent["pivot"].to_numpy()[order]))
    buckets = max(int(total * (float(1 - similarity) + HEAD)) // TASK_ENTRIES, 1)

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slices(batches, "text"):
            hashes, bounds = shingle_sets(text_array(batch.column("text")), words)
            tags = set_tags(hashes, bounds)
            once = np.isin(np.arange(len(tags)), np.unique(tags, return_index=True)[1])
            short = head_sizes(hashes, bounds, similarity) <= spare(np.diff(bounds), similarity)
            owner = np.repeat(np.arange(len(tags)), np.diff(bounds))
            chosen = once[owner] & (short[owner] | in_head(hashes, similarity))
            yield hashes[chosen], tags[owner[chosen]]

    def heads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, tags in _gathered(entries(batches), TASK_ENTRIES):
            often = np.isin(hashes, known.value[0])
            yield from _buckets(hashes[~often], tags[~often], buckets, frequent=False)
            yield from _buckets(hashes[often], tags[often], buckets, frequent=True)

    def name_pivots(table: pa.Table) -> pa.Table:
        hashes, tags = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("hashes", np.uint64), ("tags", np.int64)))
        order = np.lexsort((tags, hashes))
        hashes, tags = hashes[order], tags[order]
        fresh = _changes(hashes, tags)
        hashes, tag = hashes[fresh], tags[fresh]
        if table["frequent"][0].as_py():
            common, pivots = known.value
            pivot = pivots[np.searchsorted(common, hashes)]
        else:
            starts = np.flatnonzero(_changes(hashes))
            sizes = np.diff(np.append(starts, len(hashes)))
            several = np.repeat(sizes > 1, sizes)
            pivot, tag = np.repeat(tag[starts], sizes)[several], tag[several]
        order = np.lexsort((pivot, tag))
        pivot, tag = pivot[order], tag[order]
        starts = np.flatnonzero(_changes(pivot, tag))
        return pa.table({"pivot": pivot[starts], "tag": tag[starts], "shared": np.diff(np.append(starts, len(tag)))})

    packed = docs.mapInArrow(heads, "bucket int, frequent boolean, hashes binary, tags binary")
    named = packed.groupBy("bucket", "frequent").applyInArrow(name_pivots, "pivot long, tag long, shared long")
    regions = materialize(named.groupBy("pivot", "tag").agg(F.sum("shared").alias("shared")), "jaccard")
    sizes = regions.groupBy("pivot").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sets = tagged.where("n > 0").groupBy("tag").agg(F.min("n").alias("n"), F.min("head").alias("head"), F.min("key").alias("key"))
    need = F.col("head") - spare(F.col("n"), similarity)
    earlier = Window.partitionBy("tag").orderBy("size", "pivot").rowsBetween(Window.unboundedPreceding, -1)
    members = (
        regions.join(sizes, "pivot")
        .join(sets, "tag")
        .withColumn("before", F.coalesce(F.sum("shared").over(earlier), F.lit(0)))
        .withColumn("all", F.sum("shared").over(Window.partitionBy("tag")))
        .where((need < 1) | (F.col("before") <= F.col("all") - need))
        .select("pivot", "tag", "n", "key")
    )
    members = materialize(members, "jaccard")
    several = members.groupBy("pivot").count().where("count > 1")
    return members.join(several.select("pivot"), "pivot")


def spare(sizes, similarity: Fraction):
    """How many members of a set of each size a linked set can lack: numbers or a column."""
    lacking = 1 - similarity
    product = sizes * lacking.numerator
    return F.floor(product / lacking.denominator) if isinstance(product, Column) else product // lacking.denominator


def in_head(hashes: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Marks the shingles in the range that makes up the heads."""
    return hashes < np.uint64(int((float(1 - similarity) + HEAD) * 2**64))


def head_sizes(hashes: np.ndarray, bounds: np.ndarray, similarity: Fraction) -> np.ndarray:
    """How many shingles of each set are in its head."""
    return np.diff(np.concatenate([[0], np.cumsum(in_head(hashes, similarity))])[bounds])


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from the row before."""
    marks = np.ones(len(columns[0]), bool)
    marks[1:] = np.any([c[1:] != c[:-1] for c in columns], 0)
    return marks


def _gathered(entries: Iterable[tuple[np.ndarray, np.ndarray]], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The entries in fewer parts, each but the last of at least ``least`` rows, so that a bucket's cells are long."""
    parts, many = [], 0
    for part in entries:
        parts.append(part)
        many += len(part[0])
        if many >= least:
            yield tuple(map(np.concatenate, zip(*parts, strict=True)))
            parts, many = [], 0
    if many:
        yield tuple(map(np.concatenate, zip(*parts, strict=True)))


def _buckets(hashes: np.ndarray, tags: np.ndarray, many: int, frequent: bool) -> Iterator[pa.RecordBatch]:
    """Entries packed by bucket: equal hashes meet in one; frequent ones, whose pivots are known, are dealt by tag."""
    bucket = ((tags.view(np.uint64) if frequent else hashes) % np.uint64(many)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    bounds = np.append(starts, len(order))
    yield pa.RecordBatch.from_pydict(
        {
            "bucket": pa.array(found, pa.int32()),
            "frequent": pa.array(np.full(len(found), frequent)),
            "hashes": _cells(hashes[order], bounds),
            "tags": _cells(tags[order], bounds),
        }
    )


def _cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Spans of 64-bit values as binary cells."""
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    )


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _per_slice(docs: DataFrame, key: str, returns: str, make, words: int) -> DataFrame:
    """``key`` and what ``make(hashes, bounds)`` returns for the shingle sets of each slice of texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            made = make(*shingle_sets(text_array(batch.column("text")), words))
            yield pa.RecordBatch.from_pydict({key: batch.column(key), **made})

    return docs.select(key, "text").mapInArrow(run, f"{key} {docs.schema[key].dataType.simpleString()}, {returns}")


def _joined(cells: DataFrame, by: list[str], sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Links within each cell, whose sets fit one task."""

    def join(table: pa.Table) -> pa.Table:
        tags = table["tag"].to_numpy()
        found = set_links([np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()], similarity)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": tags[a], "b": tags[b]})

    return cells.select(*by, "tag").join(sets, "tag").groupBy(*by).applyInArrow(join, "a long, b long")


def set_links(sets: list[np.ndarray], similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect exactly the sets connected by pairs of at least ``similarity``.

    Linked sets share one of their rarest shingles, as many as a link can lack and one more.  So only sets that
    do are compared, and texts that merely have a common passage cost no more than reading them.
    """
    top, bottom = similarity.numerator, similarity.denominator
    size = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(size)])
    owner = np.repeat(np.arange(len(sets)), size)
    data, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    # Shingles are numbered from the rarest to the most frequent, and each set is sorted by these numbers.
    number = np.empty(len(often), np.int64)
    number[np.argsort(often, kind="stable")] = np.arange(len(often))
    data = np.sort(owner * len(often) + number[data]) - owner * len(often)
    marks = np.zeros(len(often), bool)

    def common(one: int, others: np.ndarray) -> np.ndarray:
        own = data[bounds[one] : bounds[one + 1]]
        marks[own] = True
        counts = np.add.reduceat(marks[data[_spans(bounds[others], size[others])]], np.cumsum(size[others]) - size[others], dtype=np.int64)
        marks[own] = False
        return counts

    rare = np.arange(len(data)) - bounds[owner] <= spare(size, similarity)[owner]
    term, holder = data[rare], owner[rare]
    several = np.bincount(term, minlength=len(often))[term] > 1
    term, holder = term[several], holder[several]
    if not len(term):
        return []
    shared = common(0, np.arange(len(sets)))
    distance = 1 - shared / (size[0] + size - shared)
    window = float(1 - similarity) + 1e-9
    firsts = np.searchsorted(holder, np.arange(len(sets) + 1))
    # Sets still without a component, and the index of those that hold each rare shingle.
    open_ = np.ones(len(sets), bool)
    holders, starts = _index(term, holder, len(often))
    links, passed = [], 0
    for seed in np.flatnonzero(np.diff(firsts)).tolist():
        queue = [seed] if open_[seed] else []
        open_[seed] = False
        while queue:
            one = queue.pop()
            terms = term[firsts[one] : firsts[one + 1]]
            found = holders[_spans(starts[terms], starts[terms + 1] - starts[terms])]
            near = found[open_[found]]
            passed += len(found) - len(near)
            near = np.unique(near[np.abs(distance[near] - distance[one]) <= window])
            if len(near):
                shared = common(one, near)
                near = near[shared * bottom >= top * (size[one] + size[near] - shared)]
                links += [(one, other) for other in near.tolist()]
                queue += near.tolist()
                open_[near] = False
            if passed > len(holders):
                # Sets with a component were passed over often enough to pay for an index without them.
                left = open_[holder]
                holders, starts = _index(term[left], holder[left], len(often))
                passed = 0
    return links


def _index(term: np.ndarray, holder: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The holders of each of ``many`` terms in a row, and the offsets of each term's."""
    return holder[np.argsort(term, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(term, minlength=many))])


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``starts[i]`` to ``starts[i] + sizes[i]`` of every span in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
