"""Licenses, quality, page text and chat formatting on small made-up rows."""

from __future__ import annotations

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pressroom.llm import chat, html_text, licenses, quality


def documents(spark, *texts):
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, score STRING")


def test_licenses(spark):
    notice = licenses.TEMPLATES["mit-notice"]
    texts = ["see the MIT  License, or mit license", None, "", "x " * 5000 + notice, "Licensed under CC BY-NC 4.0.", "a b c"]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(documents(spark, *texts, *texts[:1])).collect()}
    assert len(found) == 7
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"], found[0]["base_labels"]) == (2, 2, 5, ["mit"])
    assert (found[1]["n_words"], found[1]["first_word"], found[1]["score"]) == (0, None, 0.0)
    assert {n["label"] for n in found[3]["notices"]} == {"mit-notice"}
    assert {n["label"] for n in found[4]["notices"]} == {"cc-by-nc"}
    assert found[5]["notices"] == [] and found[6]["n_base"] == 2
    assert licenses.scan_licenses(documents(spark, "x").limit(0)).count() == 0


def test_shorter_notice_beside_a_longer_one(spark):
    texts = [
        "The text is licensed under CC BY 4.0, the pictures under CC BY-SA 4.0.",
        "Licensed under a CC BY-SA 4.0 license; pictures: CC BY 4.0",
        "Licensed under CC BY-SA 4.0, written by 4 people",
    ]
    found = {r["doc_id"]: {n["label"] for n in r["notices"]} for r in licenses.scan_licenses(documents(spark, *texts)).collect()}
    assert found == {0: {"cc-by", "cc-by-sa"}, 1: {"cc-by", "cc-by-sa"}, 2: {"cc-by-sa"}}
    templates = {"short": "free to use", "long": "this is free to use and share"}
    texts = ["this is free to use and share", "this is free to use and share, and free to use"]
    got = licenses.scan_licenses(documents(spark, *texts), templates=templates).collect()
    assert {r["doc_id"]: {n["label"] for n in r["notices"]} for r in got} == {0: {"long"}, 1: {"long", "short"}}


def test_notice_blocks_equal_a_plain_count(spark):
    words = licenses.words_of(licenses.TEMPLATES["bsd-notice"])
    texts = [b" ".join(words[: len(words) - cut]).decode() for cut in range(5)]
    got = {r["doc_id"] for r in licenses.scan_licenses(documents(spark, *texts)).where(F.size("notices") > 0).collect()}
    whole = set(words)
    expected = {i for i, t in enumerate(texts) if len(whole & set(licenses.words_of(t))) >= licenses.CONTAINMENT * len(whole)}
    assert got == expected and 0 < len(got) < 5


def test_long_templates_are_found_wherever_they_start(spark):
    clause = " ".join(f"clause{i}" for i in range(200))
    texts = ["word " * before + clause + " word" * 300 for before in (0, 63, 100, 199, 201, 350)]
    found = licenses.scan_licenses(documents(spark, *texts, clause[: len(clause) // 2]), templates={"own": clause}).collect()
    best = {r["doc_id"]: max((n["share"] for n in r["notices"]), default=None) for r in found}
    assert best == dict.fromkeys(range(6), 1.0) | {6: None}


def test_quality_learns_shouting(spark):
    calm = [f"the text number {i} speaks calmly of {i * 7} different things and ends" for i in range(120)]
    loud = [t.upper() + "!!! $$$" for t in calm[:60]]
    docs = documents(spark, *calm, *loud, None, "")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)] + [(0, None)], "doc_id LONG, quality INT")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    unseen = range(1, 180, 2)
    assert sum((scores[i] >= 0.5) == (i < 120) for i in unseen) >= 0.95 * len(unseen)
    assert scores[180] == scores[181]
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


PAGE = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body>
<nav><ul><li>menu</ul></nav><div class="cookie-notice">we use</div><article><h1>A &amp; B</h1><p>one <b>two</b><br>three
<p>{text}<p>Follow us!</p><div id="comments"><p>first</p></div></article><footer>end</footer>"""


def test_page_text(spark):
    pages = [(i, "https://a.example/x", PAGE.format(text=f"text {i}")) for i in range(6)]
    pages += [(10, None, None), (11, "https://b.example/", "<p>only <i>this"), (12, "https://b.example/", "")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING")).collect()}
    # What all pages of the host say is part of their template.
    assert got[3] == "text 3" and got[10] == "" and got[11] == "only this" and got[12] == ""
    alone = html_text.main_text(PAGE.format(text="x"), set())
    assert alone == "A & B\none two three\nx\nFollow us!"


@pytest.mark.parametrize(
    "page, text",
    [
        ('<body class="single has-sidebar"><p>a</p></body>', "a"),
        ('<body class="sidebar"><main class="widget"><p>a</p></main></body>', "a"),
        ('<article><div class="entry-header"><h1>a</h1></div><div class="elementor-widget"><p>b</p></div></article>', "a\nb"),
        ('<article><div class="header"><h1>a</h1></div><div class="ad-slot">no</div></article>', "a"),
        ('<form id="form"><div class="widget"><main><p>a</p></main></div></form>', "a"),
        ('<div class="widget"><article><p>a</p></article></div><div class="site-footer">no</div>', "a"),
        ('<head><title>t</title><body><p>a</p></body>', "a"),
        # Comments and teasers are articles of their own kind.
        ('<article><p>a</p></article><div id="comments"><article>no</article></div><aside><article>no</article></aside>', "a"),
        ('<div><p>a</p></div><aside><article>b</article></aside>', "a\nb"),
    ],
)
def test_names_of_layouts_drop_no_text(page, text):
    assert html_text.main_text(page, set()) == text


def test_copies_of_a_page_are_no_template(spark):
    story = "".join(f"<p>{' '.join(f'word{k * 20 + i}' for i in range(20))}</p>" for k in range(6))
    page = "<body><article><h1>Title</h1>{}</article></body>"
    pages = [(i, f"https://same.example/{i}", page.format(story)) for i in range(8)]
    pages += [(10 + i, f"https://edited.example/{i}", page.format(story.replace("word47", f"edit{i}"))) for i in range(8)]
    # Copies of one article beside others: what all articles say is the template, the copied text is not.
    shared = "<p>All rights reserved</p>"
    pages += [(100 + i, f"https://mixed.example/{i}", page.format(story + shared)) for i in range(60)]
    pages += [(200 + i, f"https://mixed.example/o{i}", page.format(f"<p>{f'other{i} ' * 9}</p>{shared}")) for i in range(5)]
    frame = spark.createDataFrame(pages + pages[:2], "page_id LONG, url STRING, html STRING")
    got = {r["page_id"]: r["text"].split("\n") for r in html_text.extract_text(frame).collect()}
    assert len(got[0]) == len(got[13]) == 7 and "edit3" in got[13][3]
    assert len(got[130]) == 6 and got[203] == [" ".join(["other3"] * 9)]


@given(st.text(alphabet="<\\|>turnend a"))
def test_escape_can_be_undone(text):
    assert chat.unescape(chat.escape(text)) == text
    assert "<|" not in chat.escape(text)


def test_chat_round_trip(spark):
    # Made-up turns with control strings in them.
    turns = [(1, 1, "assistant", "<|end|> ok <"), (1, 0, "user", None), (1, 2, "assistant", "|x"), (None, 0, None, "é" * 60_000)]
    folder = os.environ["TOKENIZER_DIR"]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id LONG, turn INT, role STRING, text STRING"), folder)
    read = {r["conv_id"]: r for r in chat.read_formatted(formatted, folder).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [("user", ""), ("assistant", "<|end|> ok <"), ("assistant", "|x")]
    assert read[1]["loss_text"] == "<|end|> ok <|x"
    assert [tuple(t) for t in read[None]["turns"]] == [("", "é" * 60_000)] and read[None]["loss_text"] == ""


@pytest.mark.parametrize("text", ["", "plain words"])
def test_markers_are_reserved(text):
    encoding, reserved = chat.tokenizer(os.environ["TOKENIZER_DIR"])
    assert all(i < reserved for i in chat.encode_text(encoding, text + "<|turn|>"))
