"""Page text, web archives and preference pairs."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from podlens.llm import warc
from podlens.llm.chat import conversations_as_turns, format_preferences
from podlens.llm.html_text import extract_text, main_text
from podlens.llm.warc import read_archives, write_archives


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>Title</title></head><body><header>Site</header><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies, all of them, always.</div><div id="content"><h1>Head</h1><p>First,  one &amp; two.
    <p>Second<br>line.</p><ul><li>a<li>b</ul></div><div class="comments"><p>A comment, long, with commas, many</p></div>
    <script>var t = "</p>";</script><form>Name</form><footer>End</footer>"""
    assert main_text(page) == "Head\nFirst, one & two.\nSecond line.\na\nb"
    assert main_text("") == main_text("<p>") == ""
    assert main_text("plain, text") == "plain, text"


def test_main_text_keeps_what_stands_beside_a_long_body():
    body = [f"Paragraph {i}, with commas, and more, " + "long text " * 30 for i in range(40)]
    inner = "<h1>Head</h1><p>Lead</p><div>" + "".join(f"<p>{p}</p>" for p in body) + "</div>"
    expected = ["Head", "Lead", *(p.strip() for p in body)]
    article = f"<body><nav>Home</nav><article>{inner}<section><div>Short end</div></section></article><footer>End</footer>"
    assert main_text(article).split("\n") == [*expected, "Short end"]
    assert main_text(f"<body><div id='content'>{inner}</div><footer>End</footer>").split("\n") == expected


def test_names_that_only_mention_something_else_keep_the_article():
    article = "<article><h1>Head</h1><p>Text, with commas, and more.</p></article>"
    for name in ("layout has-sidebar", "site no-sidebar", "menu-closed", "sidebar"):
        assert main_text(f'<div class="{name}">{article}</div>') == "Head\nText, with commas, and more."
    page = """<article><div class="article-header"><h2>Title</h2></div><p>Text, long enough, to count.</p>
    <h3 id="side-effects">Side effects</h3><section id="search-algorithms"><p>Search.</p></section>
    <div class="comment-list"><p>A comment, with, commas</p></div><div id="share_buttons">Share</div></article>"""
    assert main_text(page) == "Title\nText, long enough, to count.\nSide effects\nSearch."


def test_deep_and_broken_pages():
    assert main_text("<div>a, b" * 3000).startswith("a, b")
    assert main_text("</p></div><b></i>x</b></td> y") == "x\ny"
    assert main_text("<ul>" * 500 + "<li>a<li>b" + "</ul>" * 900 + "<p>c") != ""


def test_null_pages_have_no_text(spark):
    pages = spark.createDataFrame([(None,), ("<p>x</p>",)], "html string")
    assert sorted(r.t for r in pages.select(extract_text("html").alias("t")).collect()) == ["", "x"]


def test_archives_round_trip_in_chunks(spark):
    payloads = [(1, b"same"), (2, b"same"), (2, b"same"), (3, None), (4, b""), (None, b"x" * 2500), (5, bytes(range(256)) * 9)]
    pages = spark.createDataFrame([(i, "http://a.example/ü\r\n", p) for i, p in payloads], "record_id bigint, url string, payload binary")
    chunks = read_archives(*write_archives(pages), chunk_bytes=1000)
    last = sorted((r.payload_bytes, r.record_type, r.record_id or 0, r.refers_to or 0) for r in chunks.where("last").collect())
    assert last == [(0, "response", 4, 0), (0, "revisit", 3, 4), (4, "response", 2, 0), (4, "revisit", 1, 2), (4, "revisit", 2, 2),
                    (2304, "response", 5, 0), (2500, "response", 0, 0)]
    parts = sorted(chunks.where("record_id = 5").collect(), key=lambda r: r.chunk)
    assert b"".join(p.content for p in parts) == payloads[-1][1] and len(parts) == 3
    assert parts[-1].payload_digest == base64.b32encode(hashlib.sha1(payloads[-1][1]).digest()).decode()


def test_archives_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "PART_BYTES", 500)
    pages = spark.range(200).selectExpr("id as record_id", "'http://a.example/' as url", "cast(repeat(cast(id as string), 300) as binary) as payload")
    folder, parts = write_archives(pages)
    chunks = read_archives(folder, parts)
    assert parts.count() > 20 and chunks.select(F.spark_partition_id()).distinct().count() > 10
    assert chunks.where("last").count() == 200
    folder, parts = write_archives(pages.limit(0))
    assert read_archives(folder, parts).count() == 0


def test_preferences_share_one_prompt(spark):
    """The conversations are made up for the test."""
    turn = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "Hi <|end|>"), ("assistant", "Hello"), ("assistant", None)
    pairs = spark.createDataFrame([(1, [ask, good], [ask, bad, ask]), (2, None, [ask]), (3, [ask], [ask])],
                                  f"pair_id int, chosen {turn}, rejected {turn}")
    rows = {r.pair_id: r for r in format_preferences(pairs.withColumn("prompt", F.lit("x"))).collect()}
    assert rows[1].prompt == "<|user|>\nHi < |end|><|end|>\n" and rows[1].n_shared == 1
    assert [tuple(s) for s in rows[1].chosen] == [("<|assistant|>\n", False), ("Hello<|end|>\n", True)]
    assert [s.learnt for s in rows[1].rejected] == [False, True, False, False]
    assert (rows[2].prompt, rows[2].chosen, rows[3].chosen, rows[3].rejected) == ("", [], [], [])


def test_messages_become_conversations(spark):
    """The messages are made up for the test."""
    messages = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (None, 1, "user", "x"), (None, 2, None, None)]
    rows = conversations_as_turns(spark.createDataFrame(messages, "conv_id int, turn int, role string, text string")).collect()
    assert sorted((r.conv_id or 0, [t.text for t in r.turns]) for r in rows if r.turns[0].text) == [(0, ["x"]), (1, ["a", "b"])]
    assert len(rows) == 3
