"""Semantic detectors: rules that say whether a cell holds a zip code, a school name, a colour...

A detector is data: its reported type, its kind and its payload.

- ``pattern``: a Java regular expression searched in the cell (anchor it to match the whole cell)
- ``keywords``: the cell contains any keyword anywhere, even inside a word
  (or only as a whole word, with ``whole_word``)
- ``vocabulary``: the whole, untrimmed cell equals an entry

Unless ``case_sensitive`` is set, the cell is lower-cased first.  A detector
compiles to a boolean ``Column`` of built-in functions, so counting twenty of
them is one aggregate over the cells.  NULL cells never match.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablens.functions.vocabularies import load


@dataclass(frozen=True)
class Detector:
    semantic_type: str
    kind: str
    payload: str | tuple[str, ...]
    case_sensitive: bool = False
    whole_word: bool = False

    def matches(self, value: Column) -> Column:
        """Boolean column: does the cell match?  NULL cells give NULL, which counts as no match."""
        v = value if self.case_sensitive else F.lower(value)
        if self.kind == "pattern":
            return v.rlike(self.payload)
        if self.kind == "keywords" and self.whole_word:
            words = "|".join(re.escape(w) for w in self.payload)
            return v.rlike(rf"(?<![a-z0-9])(?:{words})(?![a-z0-9])")
        if self.kind == "keywords":
            hit = F.lit(False)
            for word in self.payload:
                hit = hit | v.contains(word)
            return F.when(value.isNotNull(), hit)
        if self.kind == "vocabulary":
            words = list(self.payload) if self.case_sensitive else sorted({w.lower() for w in self.payload})
            return v.isin(words)
        raise ValueError(f"unknown detector kind {self.kind!r}")


def pattern(semantic_type: str, regex: str, case_sensitive: bool = False) -> Detector:
    return Detector(semantic_type, "pattern", regex, case_sensitive)


def keywords(semantic_type: str, words: Sequence[str], whole_word: bool = False) -> Detector:
    """Keywords found anywhere in the cell, or only as whole words with ``whole_word``."""
    return Detector(semantic_type, "keywords", tuple(words), whole_word=whole_word)


def whole_words(detector: Detector) -> Detector:
    """The same keyword detector, matching whole words only (``STANDARD`` is then no street)."""
    return Detector(detector.semantic_type, detector.kind, detector.payload, detector.case_sensitive, True)


def vocabulary(semantic_type: str, words: Sequence[str], case_sensitive: bool = False) -> Detector:
    return Detector(semantic_type, "vocabulary", tuple(words), case_sensitive)


# Format patterns.  Digits and whitespace classes are ASCII (Java's defaults).
ZIP_CODE = pattern("zip_code", r"^1[01][0-9]{3}\z")
PHONE_NUMBER = pattern(
    "phone_number", r"^\s*(\+?[0-9]{1,3})?[-. (]*[0-9]{3}[-. )]*[0-9]{3}[-. ]*[0-9]{4}( *x[0-9]+)?\s*\z"
)
LAT_LON_CORD = pattern("lat_lon_cord", r"^\(40\.[0-9]+[,\s]{1,2}-7[34]\.[0-9]+\)\z")
# A web address is www. or http(s):// before a host label, a dot and at least two more characters.
# A label has letters, digits and inner hyphens; with hyphens, http(s):// must start the cell.
HOST_LABEL = "[a-z0-9](?:[a-z0-9-]*[a-z0-9])?"
WEBSITE = pattern("website", rf"(?:www\.|^https?://){HOST_LABEL}\.\S\S|https?://[a-z0-9]+\.\S\S")
BUILDING_CLASSIFICATION = pattern("building_classification", r"^[A-Z][0-9A-Z]-[-A-Za-z0-9_]+\z", True)
MIDDLE_INITIAL = pattern("MiddleInitial", r"^[A-Z]\.?\z", True)

# Defined but not in the default registry.
LATITUDE = pattern("Latitude", r"^40\.[0-9]+\z")
LONGITUDE = pattern("Longitude", r"^-7[34]\.[0-9]+\z")
# Digits, one space, then words of letters, digits, dots or hyphens, each followed by at most
# one space, ending in a street suffix (which may close the last word).  Written so that each
# space-separated word is matched once, without nested repetition.
ADDRESS = pattern("address", r"[0-9]+ [a-z0-9.-]+(?: [a-z0-9.-]+)* ?(?:ave|dr|rd|blvd|ln|st|av)")

# Keyword lists (matched inside words too: 'STANDARD' is a street, 'Lincoln' a business).
SCHOOL_NAME = keywords("school_name", ["school", "academy"])
STREET_NAME = keywords(
    "street_name", ["avenue", "lane", "road", "boulevard", "drive", "street", "ave", "dr", "rd", "blvd", "ln", "st"]
)
COLLEGE_NAME = keywords("college_name", ["college", "university"])
PARK_PLAYGROUND = keywords("park_playground", ["park"])
BUSINESS_NAME = keywords("business_name", ["corp", "inc", "llc", "ltd"])
CITY_AGENCY = keywords(
    "city_agency",
    [
        "system", "tribunal", "agency", "library", "council", "board", "commission",
        "president", "services", "office", "department", "nyc", "administration", "authority",
    ],
)
SCHOOL_LEVEL = keywords(
    "school_level",
    ["elementary", "kindergarten", "middle", "nursery", "primary", "secondary", "senior", "high",
     "transfer", "k-2", "k-3", "k-8"],
)

# Vocabularies: the whole untrimmed cell must equal an entry.
BOROUGH = vocabulary("borough", ["manhattan", "brooklyn", "queens", "bronx", "staten island"])


def subject_in_school(words: Sequence[str] | None = None) -> Detector:
    return vocabulary("subject_in_school", words or load("school_subjects"))


def neighbourhood(words: Sequence[str] | None = None) -> Detector:
    return vocabulary("neighbourhood", words or load("neighbourhoods"))


def area_of_study(words: Sequence[str] | None = None) -> Detector:
    return vocabulary("area_of_study", words or load("areas_of_study"))


def car_make(words: Sequence[str] | None = None) -> Detector:
    return vocabulary("car_make", words or load("car_makes"), case_sensitive=True)


def location_type(words: Sequence[str] | None = None) -> Detector:
    return vocabulary("location_type", words or load("location_types"), case_sensitive=True)


def color(words: Sequence[str] | None = None) -> Detector:
    return vocabulary("color", words or load("colors"), case_sensitive=True)


def format_detectors() -> list[Detector]:
    return [ZIP_CODE, PHONE_NUMBER, LAT_LON_CORD, WEBSITE, BUILDING_CLASSIFICATION, MIDDLE_INITIAL]


def keyword_detectors() -> list[Detector]:
    return [SCHOOL_NAME, STREET_NAME, COLLEGE_NAME, PARK_PLAYGROUND, BUSINESS_NAME, CITY_AGENCY, SCHOOL_LEVEL]


def vocabulary_detectors(**lists: Sequence[str]) -> list[Detector]:
    """The seven vocabulary detectors; keyword arguments replace a default list by name."""
    return [
        BOROUGH,
        subject_in_school(lists.get("subject_in_school")),
        neighbourhood(lists.get("neighbourhood")),
        area_of_study(lists.get("area_of_study")),
        car_make(lists.get("car_make")),
        location_type(lists.get("location_type")),
        color(lists.get("color")),
    ]


def dormant_detectors() -> list[Detector]:
    return [LATITUDE, LONGITUDE, ADDRESS]


def registered_detectors() -> list[Detector]:
    """The default registry of twenty detectors, in reporting order."""
    voc = {d.semantic_type: d for d in vocabulary_detectors()}
    fmt = {d.semantic_type: d for d in format_detectors()}
    kw = {d.semantic_type: d for d in keyword_detectors()}
    order = [
        (fmt, "zip_code"), (fmt, "phone_number"), (kw, "school_name"), (kw, "street_name"),
        (fmt, "lat_lon_cord"), (kw, "college_name"), (voc, "borough"), (kw, "park_playground"),
        (fmt, "website"), (kw, "business_name"), (voc, "subject_in_school"), (voc, "neighbourhood"),
        (kw, "city_agency"), (kw, "school_level"), (fmt, "building_classification"),
        (voc, "area_of_study"), (fmt, "MiddleInitial"), (voc, "car_make"), (voc, "location_type"),
        (voc, "color"),
    ]
    return [table[name] for table, name in order]


# Column-name rules: (semantic type, tokens that must all be present, tokens of which one must be).
NAME_RULES: list[tuple[str, tuple[str, ...], tuple[str, ...]]] = [
    ("person_name", ("name",), ("first", "last")),
    ("vehicle_body_type", ("vehicle", "body", "type"), ()),
    ("vehicle_type_code", ("vehicle", "type", "code"), ()),
]


def name_tokens(column_name: Column) -> Column:
    """The lower-cased column name split on underscores."""
    return F.split(F.lower(column_name), "_", -1)


def name_rule_holds(tokens: Column, required: Sequence[str], any_of: Sequence[str]) -> Column:
    cond = F.lit(True)
    for t in required:
        cond = cond & F.array_contains(tokens, t)
    if any_of:
        cond = cond & F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in any_of]))
    return cond
