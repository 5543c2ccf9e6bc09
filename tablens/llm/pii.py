"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their scores.

Kinds are ``email``, ``ip``, ``card`` (payment cards, by the Luhn checksum), ``phone`` and ``iban`` (bank accounts, by
the remainder modulo 97).  Every search is linear in the text's length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablens.llm.flat import slices

KINDS = ("email", "ip", "card", "phone", "iban")
SPANS = "array<struct<kind:string, start:int, end:int, score:double>>"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: No match starts inside a run of digits, so each run is read once.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

#: How sure a span is by its pattern and checksum alone.
CERTAINTY = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8}
#: Words that make a kind likelier when they stand near.
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|credit|payment|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto|cuenta|compte", re.I),
}
NEAR, BONUS = 40, 0.1


def luhn(digits: str) -> bool:
    """Whether the digits end in their Luhn check digit."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number without spaces has the remainder 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses: from each domain back over the name before it."""
    last = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


def matching(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Finds leftmost matches and leaves out those that aren't valid."""
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


FIND = {
    "email": emails,
    "ip": matching(IP, lambda s: all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in s.split("."))),
    "card": matching(CARD, lambda s: 14 <= len(d := digits(s)) <= 19 and luhn(d)),
    "phone": matching(PHONE, lambda s: 10 <= len(digits(s)) <= 15),
    "iban": matching(IBAN, lambda s: mod97(s.replace(" ", ""))),
}


def find_spans(text: str) -> list[dict]:
    """All spans of a text by start, then kind; ``start`` and ``end`` count code points."""
    found = []
    for order, (kind, find) in enumerate(FIND.items()):
        for start, end in find(text):
            near = text[max(start - NEAR, 0) : start] + " " + text[end : end + NEAR]
            score = CERTAINTY[kind] + (BONUS if CONTEXT[kind].search(near) else 0)
            found.append((start, order, {"kind": kind, "start": start, "end": end, "score": score}))
    return [span for *_, span in sorted(found, key=lambda x: x[:2])]


def mask(text: str) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap become one, named by the first."""
    out, last, kind, start, end = [], 0, None, 0, 0
    for span in [*find_spans(text), None]:
        if span and kind and span["start"] < end:
            end = max(end, span["end"])
            continue
        if kind:
            out += [text[last:start], f"[{kind.upper()}]"]
            last = end
        if span:
            kind, start, end = span["kind"], span["start"], span["end"]
    return "".join(out) + text[last:]


def _spans(texts: pa.Array) -> pa.Array:
    fields = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
    return pa.array([find_spans(t.as_py() or "") for t in texts], pa.list_(fields))


def personal_spans(text: Column | str) -> Column:
    """The spans of personal data in a text column: an array of kind, start, end and score; none in a null text."""
    return F.arrow_udf(_spans, SPANS)(text)


def mask_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in column ``text`` replaced by the kinds' names; null stays null."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            at = batch.schema.get_field_index(text)
            clean = [None if (t := x.as_py()) is None else mask(t) for x in batch.column(at)]
            yield batch.set_column(at, text, pa.array(clean, pa.string()))

    return docs.mapInArrow(run, docs.schema)
