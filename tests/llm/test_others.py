"""Operators on pages, conversations and embeddings against brute-force versions and round trips."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import random
import time
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablens.llm.chat import conversation_digests, escape, format_conversations, unescape
from tablens.operators.components import connected_components
from tablens.llm.embeddings import similar_vectors
from tablens.llm.html_text import extract_text, main_text
from tablens.llm.search import top_matches
from tablens.llm.warc import archive_round_trip, arrow_uri, members


def test_main_text_leaves_page_furniture_out():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><header>No</header><nav><ul><li>No</ul></nav>
        <article><header><h1>A &amp; B</h1></header><p>One<b> two
        three<br><p>Four &lt;5<script>if (a < b) no("</p>")</script></p><p> </p><div class="comments">No</div></article>
        <div>No</div><footer>&copy; No</footer>"""
    assert main_text(page) == "A & B\nOne two three\nFour <5"
    assert main_text('<div id="cookie-notice">No</div><div>Yes<!-- no --></div></p>') == "Yes"
    assert [main_text(x) for x in ("", "<", "<p", "a < b", "<!-- open", "&am")] == ["", "<", "<p", "a < b", "", "&am"]


def test_names_of_layouts_leave_the_main_text():
    assert main_text('<body class="single right-sidebar"><p>Yes</p><div class="sidebar">No</div></body>') == "Yes"
    assert main_text('<body class="login"><div class="content no-sidebar"><p>Yes</p></div></body>') == "Yes"
    assert main_text('<article class="post comments-open"><p>Yes</p></article>') == "Yes"
    assert main_text('<div class="widget">No<main class="search"><p>Yes</p></main></div>') == "Yes"


def test_branches_that_repeat_on_a_site_are_removed(spark):
    rows = [(i, f"http://a.example/{i}", f"<div>Same menu</div><section><p>Text {i}</p></section>") for i in range(40)]
    rows += [(40, None, None), (41, "http://b.example", "<div>Same menu</div>")]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: (t := f"Text {i}", len(t)) for i in range(40)} | {40: ("", 0), 41: ("Same menu", 9)}


def test_copies_of_a_page_leave_other_pages_their_text(spark):
    same = "<html><body><div>Gone</div></body></html>"
    rows = [(i, None, same) for i in range(60)]
    rows += [(i, None, f"<html><body><div>Text {i}</div></body></html>") for i in range(60, 100)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "Gone" if i < 60 else f"Text {i}" for i in range(100)}
    rows = [(i, "http://a.example", same) for i in range(30)]
    rows += [(i, "http://a.example", f"<html><body><div>Menu</div><article>Text {i}</article></body></html>") for i in range(30, 34)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "Gone" if i < 30 else f"Text {i}" for i in range(34)}


def test_articles_in_repeated_branches_stay(spark):
    wrapped = "<html><body><section>Menu{}</section><p>Text {}</p></body></html>"
    rows = [(i, None, wrapped.format("<article>News</article>" if i == 0 else "", i)) for i in range(40)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text {i}" if i else "News" for i in range(40)}


def test_repeated_blocks_inside_wrappers_are_removed(spark):
    page = '<html><body><div class="a"><div class="b"><div class="c"><section>Same</section><p>Text {}</p></div></div></div></body></html>'
    rows = [(i, None, page.format(i)) for i in range(30)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}" for i in range(30)}


FURNITURE = "comment-list commentlist commentList user-comments site-footer main-nav left-sidebar ad-slot related-posts share-buttons"


def test_compound_names_of_page_furniture():
    for name in FURNITURE.split():
        assert main_text(f'<div class="x {name}">No</div><p>Yes</p>') == "Yes", name
    for name in "no-sidebar comments-open market-share search-results content-sidebar-wrap".split():
        assert main_text(f'<div class="{name}">Yes</div>') == "Yes", name


def test_images_and_fields_stay_inside_their_block():
    page = "<p>One <img src=x> two <input> <picture><source srcset=y><img></picture> three <ruby>A<rt>b</rt></ruby></p>"
    assert main_text(page) == "One two three Ab"


def test_lists_of_links_around_the_text_are_menus():
    links = "<ul>" + "<li><a href=x>Link</a>" * 3 + "</ul>"
    assert main_text(f"{links}<h1><a href=x>Title</a></h1><p>A <a>b</a></p>{links}<p>C</p>{links}") == "\n".join(["Title", "A b", "Link", "Link", "Link", "C"])
    assert main_text(links) == "Link\nLink\nLink"


def test_deep_pages_take_linear_time():
    many = 100_000
    started = time.monotonic()
    assert main_text("<div>" * many + "</section>" * many + "Yes") == "Yes"
    assert time.monotonic() - started < 20


def test_near_copies_of_a_page_keep_what_they_share(spark):
    rows = [(i, "http://a.example", f"<h1>{i}</h1><section><p>A long text that both pages hold</p></section>") for i in range(2)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"{i}\nA long text that both pages hold" for i in range(2)}


def plain_texts(pages: list[list[tuple[tuple[str, ...], str]]]) -> list[str]:
    """The texts of a site's pages, each given as blocks of a path and a text, from the entropies of all branches."""
    seen: dict = {}
    for page in {tuple(sorted(p)) for p in pages}:
        for branch in {path[:n] for path, _ in page for n in range(1, len(path) + 1)}:
            inside = [(path, text) for path, text in page if path[: len(branch)] == branch]
            contents = tuple(sorted(text for _, text in inside))
            styles = tuple(sorted(path[len(branch) : len(branch) + 1] for path, _ in inside))
            seen.setdefault(branch, []).append((contents, styles))

    def entropy(values: list) -> float:
        n = len(values)
        return 1.0 if n == 1 else -sum(m / n * math.log(m / n, n) for m in Counter(values).values())

    low = {b for b, both in seen.items() if max(map(entropy, zip(*both, strict=True))) < 0.5}
    out = []
    for page in pages:
        own = [text for path, text in page if not any(path[:n] in low for n in range(1, len(path) + 1))]
        enough = sum(map(len, own)) >= 0.1 * sum(len(text) for _, text in page)
        out.append("\n".join(own if enough else [text for _, text in page]))
    return out


def test_site_tree_equals_a_plain_version(spark):
    chosen = random.Random(4)
    sites, rows = {}, []
    for site in range(12):
        fixed = [(("div", "section"), "Menu"), (("div", "div"), "Notice of the site"), (("section",), "Imprint")]
        sites[site] = [
            [b for b in fixed if chosen.random() < 0.8] + [(chosen.choice([("div",), ("div", "p"), ("p",)]), f"Text {chosen.randint(0, 5)}") for _ in range(3)]
            for _ in range(site + 1)
        ]
        for number, page in enumerate(sites[site]):
            html = "".join("".join(f"<{t}>" for t in path) + text + "".join(f"</{t}>" for t in reversed(path)) for path, text in page)
            rows.append((100 * site + number, f"http://{site}.example/{number}", html))
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("x")).withColumn("part", F.lit("y"))
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert found == {100 * site + i: text for site, pages in sites.items() for i, text in enumerate(plain_texts(pages))}


def test_no_pages_give_no_texts(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archived_pages_come_back(spark, tmp_path):
    pages = [(1, "u 1", "<p>é"), (2, None, "same"), (3, "u3", "same"), (4, "u4", None), (5, "u5", ""), (6, "u6", "x\r\n\r\ny" * 9000)]
    rows = archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/archives").collect()
    first = {}
    for key, _, html in pages:
        first.setdefault(html or "", key)
    want = set()
    for key, _, html in pages:
        data, response = (html or "").encode(), first[html or ""]
        kind = ("response", None) if response == key else ("revisit", response)
        want.add((key, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind))
    assert set(map(tuple, rows)) == want


def test_paths_of_cluster_file_systems():
    paths = {"s3a://b/x": "s3://b/x", "s3n://b/x": "s3://b/x", "dbfs:/x/y": "file:///dbfs/x/y", "hdfs://h/x": "hdfs://h/x", "file:/x": "file:/x"}
    assert {p: arrow_uri(p) for p in paths} == paths


@pytest.mark.parametrize("wide", [False, True, "directory"])
def test_stored_members_are_found(wide, monkeypatch):
    if wide == "directory":
        # Small limits make the writer use the long form of all records.
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name in ("a", "b/c"):
            with archive.open(name, "w", force_zip64=bool(wide)) as member:
                member.write(name.encode() * 50)
        archive.writestr("packed", "x" * 100, zipfile.ZIP_DEFLATED)
    found = members(pa.BufferReader(out.getvalue()))
    assert {n: out.getvalue()[a : a + size] for n, (a, size) in found.items()} == {"a": b"a" * 50, "b/c": b"b/c" * 50}


def test_conversations_come_back(spark):
    """The turns are made up."""
    chosen = random.Random(5)
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<", "\\", "<\\s>", "<\\\\/s>", "\n", "é", "word ", "[\\INST]"]
    rows = [(i % 30, i, chosen.choice(["user", "assistant", "<s>", "a\nb", "\\n\\", None]), "".join(chosen.choices(parts, k=chosen.randint(0, 9)))) for i in range(600)]
    rows += [(99, None, "assistant", None), (99, 1, "assistant", "x" * 9_000_000), (99, 2, "user", "end"), (None, 0, "user", "alone")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = {r.conv_id: r for r in conversation_digests(format_conversations(frame)).collect()}
    assert found.keys() == {r[0] for r in rows}
    for key, row in found.items():
        turns = [(r or "", t or "") for c, _, r, t in rows if c == key]
        learnt = "".join(t for r, t in turns if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in turns)
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_escaped_texts_hold_no_control_strings():
    texts = pa.array(["</s><s>", "<\\s>", "[INST] [/INST]", "<<SYS>>a<</SYS>>", "<<s>", "plain < text"])
    escaped = escape(texts)
    assert unescape(escaped) == texts
    assert not any(c in t for t in escaped.to_pylist() for c in ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int, list | None, int]]:
    """Groups of near and exact copies among random vectors, and vectors that can't be compared."""
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((150, 16))
    rows = [(centres[draw.integers(150)] + draw.normal(0, draw.choice([0, 0.1, 0.3]), 16)).astype("f4").tolist() for _ in range(700)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16, [1.0, 2.0]]
    return [(i, v, 1) for i, v in enumerate(rows + odd)]


def comparable(rows, *, zero: bool) -> dict[int, np.ndarray]:
    found = {i: np.array(v, float) for i, v, _ in rows if v}
    return {i: v for i, v in found.items() if np.isfinite(v).all() and (zero or v.any())}


def test_similar_vectors_match_all_pairs(spark, vectors):
    good = comparable(vectors, zero=False)
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    near = {i: {j for j, b in unit.items() if j != i and len(a) == len(b) and a @ b >= 0.9} for i, a in unit.items()}
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(vectors, VECTORS)).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(near.get(i, ())) for i, *_ in vectors}
    for i, row in found.items():
        reached, queue = {i}, [i]
        while queue:
            new = near.get(queue.pop(), set()) - reached
            reached |= new
            queue += new
        assert (row.component_id, row.kept) == (min(reached), min(reached) == i)


def test_small_windows_find_most_pairs(spark, vectors):
    frame = spark.createDataFrame(vectors, VECTORS)
    all_links, found = (similar_vectors(frame, window=w).agg(F.sum("n_links")).first()[0] for w in (1024, 32))
    assert 0.9 * all_links <= found <= all_links


def test_links_in_a_large_group_of_near_copies_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    group = draw.standard_normal(16) + draw.normal(0, 0.02, (3000, 16))
    rows = np.concatenate([group, draw.standard_normal((1000, 16))]).astype("f4")
    unit = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], VECTORS)
    for window in (1024, 128):
        found = {r.vec_id: r for r in similar_vectors(frame, window=window).collect()}
        assert [found[i].n_links for i in range(3000)] == want[:3000].tolist()
        assert {found[i].component_id for i in range(3000)} == {0}


def test_top_matches_match_all_scores(spark, vectors):
    whole = {i: np.floor(v * 1024).astype(int) for i, v in comparable(vectors, zero=True).items()}
    found = top_matches(spark.createDataFrame(vectors, VECTORS), F.col("vec_id") % 10 == 0).collect()
    want = set()
    for i, a in whole.items():
        if i % 10 == 0:
            scores = sorted((-int(a @ b), j) for j, b in whole.items() if j != i and len(a) == len(b))
            want |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:10], 1)}
    assert set(map(tuple, found)) == want


def test_empty_tables_of_vectors(spark):
    nothing = spark.createDataFrame([], VECTORS)
    assert similar_vectors(nothing).count() == 0
    assert top_matches(nothing, F.col("vec_id") > 0).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (7, 7), (8, 7), (None, 1)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}
