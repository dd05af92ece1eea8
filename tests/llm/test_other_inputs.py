"""Vectors, conversations, pages and token ids against brute-force versions and exact round trips."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tradelens.llm import chat, page_text, tokens, vectors
from tradelens.llm.settings import tokenizer_file


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 8)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 6))
    rows = [(i, [float(x) for x in base[i % 40] + rng.normal(size=6) * 0.3 * (i % 3)]) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(20)]
    odd = [(300, None), (301, [0.0] * 6), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (303, [float("nan")] * 6), (304, []), (305, [1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label string")
    found = {r["vec_id"]: r for r in vectors.similar_vectors(table, 0.9, block=40).collect()}
    ids, unit = [i for i, _ in rows], np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    label = np.arange(len(ids))
    for _ in ids:
        label = np.minimum(label, np.where(close, label, len(ids)).min(axis=1))
    assert [found[i]["n_links"] for i in ids] == close.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in ids] == [ids[k] for k in label]
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)
    assert vectors.similar_vectors(table.limit(0)).count() == 0


pieces = st.sampled_from(["[INST]", "[/INST]", "<s>", "</s>", "\\", " ", "[ROLE] ", " [TEXT] ", " [/ROLE]", "[\\INST]", "<\\\\/s>", "hi", "[", "<", "/s>", "\n"])
texts = st.lists(pieces, max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), texts), texts), max_size=6))
def test_conversations_read_back(turns):
    formatted, loss = chat.format_turns(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in loss] == [text for role, text in turns if role == "assistant"]


def test_conversation_digests(spark):
    """Turns made up for the test, out of order, with nulls and a repeated turn."""
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a </s>"), (2, None, None, None), (2, 0, "user", None), (3, 0, "user", "x"), (3, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    assert [found[i]["n_turns"] for i in (1, 2, 3)] == [2, 2, 2]
    assert found[1]["turns_sha256"] == chat._sha256("user\na </s>\nassistant\nb\n")
    assert (found[1]["loss_chars"], found[2]["loss_chars"]) == (1, 0)


# Made up for the test: a page with every kind of part that is not its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies, and we like them. Do you agree?</div>
<div class="content"><h2>A title</h2><p>First   paragraph, with <b>bold</b> text &amp; more; it goes on for some time.
<p>Second paragraph &lt;here&gt;, which is long enough too, and has marks.<br>New line.
<div class="ad">Buy this now, it is cheap, and good.</div>
<ul><li>A point</li><li>Another</li></ul></div>
<div id="comments"><p>I, a reader, disagree with all of this, and I say so at length.</p></div>
<aside>See also.</aside><form><p>Your name</p><input name="n"></form><footer>&copy; us</footer></body></html>"""


def test_article_text():
    assert page_text.article_text(PAGE).split("\n") == [
        "A title", "First paragraph, with bold text & more; it goes on for some time.",
        "Second paragraph <here>, which is long enough too, and has marks. New line.", "A point", "Another",
    ]
    assert [page_text.article_text(p) for p in (None, "", "<html></html>", "<nav>x</nav>")] == [""] * 4
    assert page_text.article_text("plain text") == "plain text"


def test_marked_article_is_taken_whole():
    # Made up for the test: long paragraphs beside short cells, and ids made from titles.
    long = "Words, and more words; they go on, and on, for a while. " * 6
    page = (
        f"<html><body><nav>Home</nav><article><h1>T</h1><p>{long}</p><h2 id='related-work'>Related work</h2><p>{long}</p>"
        f"<table><tbody><tr><td>7</td><td>kg</td></tr></tbody></table><section id='search'><h2>Search</h2><p>{long}</p></section>"
        "<div class='share'>Share this</div></article></body></html>"
    )
    paragraph = long.strip()
    assert page_text.article_text(page).split("\n") == [
        "T", paragraph, "Related work", paragraph, "7", "kg", "Search", paragraph,
    ]


def test_names_that_mislead_do_not_hide_text():
    # Made up for the test: pages whose layout classes and titles hold words that also name other parts.
    text = "A sentence, and one more; they go on for a while. " * 5
    for name in ("site-content has-sidebar", "no-sidebar", "sidebar-layout", "search-results-page"):
        for page in (f"<article><p>{text}</p></article>", f"<p>{text}</p>"):
            assert page_text.article_text(f"<body><div class='{name}'>{page}</div></body>") == text.strip()
    inside = (
        f"<article><p>{text}</p><blockquote class='comment-on-law'>Cited.</blockquote><h2 class='related'>Related</h2>"
        "<p>Press <label>Start</label> twice.</p><div class='comments'><p>A reader says so, too.</p></div></article>"
    )
    assert page_text.article_text(inside).split("\n") == [text.strip(), "Cited.", "Related", "Press Start twice."]


def test_path_ratios_choose_the_content_of_unmarked_pages():
    # Made up for the test: no element or name tells what is what, only length and punctuation do.
    long = "Words, and more words; they go on, and on, for a while. " * 6
    links = "".join(f"<td>Page {i}</td>" for i in range(30))
    page = f"<body><table><tr>{links}</tr></table><div><h2>Title</h2><p>{long}</p><p>{long}</p></div><div><b>12 items</b></div></body>"
    content = ["Title", long.strip(), long.strip()]
    assert page_text.article_text(page).split("\n")[:3] == content and "Page" not in page_text.article_text(page)
    assert "Page 7" in page_text.article_text(page, threshold=0)
    assert page_text.article_text(page, threshold=1).split("\n") == content[1:]


def test_a_page_cut_inside_a_tag_takes_no_longer():
    import time

    attributes = " ".join(f"data-a{i}='x' b{i}=\"y\"" for i in range(1000))
    start = time.monotonic()
    for tail in (f"<div {attributes}", f"<div {attributes} c='", f"<div {attributes} c=\" d", "<a '" * 5000):
        assert page_text.article_text(f"<p>Before.</p>{tail}").startswith("Before.")
    page_text.article_text("<" * 100_000)
    assert time.monotonic() - start < 2


def test_token_ids_equal_the_tokenizer_library():
    encoder = tokens.TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(2)
    made = ["".join(rng.choices("  \n\t'' stmdrevl'aéZ09.!\" 漢🙂", k=rng.randint(0, 30))) for _ in range(3000)]
    made += ["", "it's <|endoftext|> we'll", " \n ", "a" * 5000]
    expected = [np.array(e.ids, "<u4").tobytes() for e in encoder.whole.encode_batch(made, add_special_tokens=False)]
    assert encoder.encode(made) == expected
    assert encoder.encode(made) == expected
