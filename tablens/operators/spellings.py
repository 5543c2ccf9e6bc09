"""Pairs of texts that are one edit apart, without comparing all texts.

An edit inserts, deletes or replaces a character, or swaps two neighbours.  Two texts are one edit apart exactly if leaving
out one character of each, or of the longer one, gives the same text.  So all texts meet in the texts that they give this
way, which few others share.  An edit also leaves the first or the last half of a text as it is.  Texts that share neither
half with another are set aside first, so long ones, which are seldom alike, aren't taken apart.

The joins are merges by request: Spark judges a table by its compressed file, and would broadcast the many rows that a small
file of texts is taken apart into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablens.workspace import materialize

#: Characters of a text that are taken apart together; the rest before and after them is hashed once.
STEP = 32


def _shared_halves(texts: DataFrame) -> DataFrame:
    """Those of ``texts`` whose first or last half begins or ends another text of the group."""
    # Texts one character longer or shorter have halves of another size, so each text has two of them.
    length = F.length("text")
    sizes = F.array_distinct(F.array(F.floor((length - 2) / 2), F.floor((length - 1) / 2)))

    def halves(size: Column) -> Column:
        size = size.cast("int")
        first, last = F.left(F.col("text"), size), F.right(F.col("text"), size)
        return F.array(*[F.xxhash64("group", F.lit(side), size, part) for side, part in enumerate((first, last))])

    keyed = texts.select("id", F.explode(F.flatten(F.transform(sizes, halves))).alias("half"))
    shared = keyed.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    return texts.join(keyed.join(shared.hint("merge"), "half").select("id").distinct().hint("merge"), "id", "left_semi")


def _shortened(texts: DataFrame) -> DataFrame:
    """``id, key, gone``: a hash of each text, and of what is left of it without the character at ``gone`` (from 0)."""
    steps = F.sequence(F.lit(0), F.floor(F.length("text") / STEP).cast("int"))
    at = F.col("step") * STEP
    cut = texts.select("id", "group", "text", F.explode(steps).alias("step")).select(
        "id",
        F.xxhash64("group", "step", F.substring("text", F.lit(1), at)).alias("before"),
        F.substring("text", at + 1, F.lit(STEP + 1)).alias("part"),
        F.xxhash64(F.substring("text", at + STEP + 1, F.length("text"))).alias("after"),
        F.xxhash64(F.substring("text", at + STEP + 2, F.length("text"))).alias("after_next"),
        at.alias("at"),
    )
    part = F.col("part")

    def without(i: Column) -> Column:
        rest = F.concat(F.substring(part, F.lit(1), i - 1), F.substring(part, i + 1, F.lit(STEP + 1)))
        whole = F.xxhash64("before", F.substring(part, F.lit(1), F.lit(STEP)), "after")
        return F.struct(
            F.when(i == 0, whole).otherwise(F.xxhash64("before", rest, "after_next")).alias("key"), F.when(i > 0, F.col("at") + i - 1).alias("gone")
        )

    return cut.select("id", F.inline(F.transform(F.sequence(F.lit(0), F.length(part)), without)))


def one_edit_apart(texts: DataFrame) -> DataFrame:
    """``id, other`` for all texts of a group that are one edit apart, in both directions.

    ``texts`` has ``id, group, text``: no id and no text of a group repeats, and texts have at least two characters.
    """
    likely = materialize(_shared_halves(texts.select("id", "group", "text")), "likely_spellings")
    short = _shortened(likely)
    met = short.join(short.select(F.col("id").alias("other"), "key", F.col("gone").alias("other_gone")).hint("merge"), "key")
    # A character gone from both texts is a replaced one at the same place, or one of two swapped neighbours.
    near = F.coalesce(F.abs(F.col("gone") - F.col("other_gone")) <= 1, F.col("gone").isNotNull() | F.col("other_gone").isNotNull())
    pairs = met.where((F.col("id") != F.col("other")) & near)
    others = likely.select(F.col("id").alias("other"), F.col("text").alias("other_text"))
    both = pairs.join(likely.select("id", "text").hint("merge"), "id").join(others.hint("merge"), "other")
    return both.where(_confirmed(F.col("text"), F.col("gone"), F.col("other_text"), F.col("other_gone"))).select("id", "other").distinct()


def _confirmed(a: Column, gone: Column, b: Column, other_gone: Column) -> Column:
    """Whether what is left of both texts is really equal, and if neighbours were swapped, that they are the same."""

    def rest(text: Column, i: Column) -> Column:
        return F.when(i.isNull(), text).otherwise(F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.length(text))))

    swapped = F.substring(a, gone + 1, F.lit(1)) == F.substring(b, other_gone + 1, F.lit(1))
    return (rest(a, gone) == rest(b, other_gone)) & F.coalesce((gone == other_gone) | swapped, F.lit(True))
