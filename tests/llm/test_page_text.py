"""Extracted text of made-up pages against the paragraphs they were built from."""

from __future__ import annotations

import random

from tarmac.llm.page_text import align, content, digest, extract_main_text, main_text


def made_up_pages() -> list[tuple]:
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(999)}" for _ in range(n))
    rows = []
    for i in range(60):
        host = ["a.example.com", "b.example.com", "lonely.example.com"][i % 2 if i else 2]
        blocks = [words(rng.randint(1, 40)) for _ in range(rng.randint(1, 9))]
        body = "".join(f"<p>{b.replace(' ', ' &#32; ', 1)}\n" if rng.random() < 0.5 else f"<p>{b}</p>" for b in blocks)
        notice = "<p>Read our terms of use before you go on.</p>" if host != "lonely.example.com" else ""
        page = (
            f"<!DOCTYPE html><html><head><title>{words(3)}</title><style>p{{}}</style></head><body><nav><ul><li><a href='/x'>{words(1)}</a></ul></nav>"
            f"<script>var t='</p>';</script><header>{words(2)}</header><div class='ad'>{words(5)}</div><article><h1>T{i} &amp; co</h1>{notice}{body}"
            f"</article><section id='comments'><p>{words(9)}</section><form><p>{words(2)}</form><aside>{words(4)}</aside><footer>&copy; {words(2)}</footer>"
        )
        rows.append((i, f"https://{host}/{i}?q=1", page, " ".join([f"T{i} & co", *blocks])))
    return rows


def test_made_up_hosts(spark):
    rows = made_up_pages()
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, expected string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.text == r.expected


def keyed(page: str) -> list:
    return digest(content(page)[1])[0]


def test_alignment_is_the_largest_match():
    one, other = keyed("<div><p>a</p><ul><li>x</ul><p>b</p></div>"), keyed("<div><ul><li>x<li>y</ul><p>b</p><hr></div>")
    weight, same = align(one, other)
    assert (weight, len(same)) == (8, 2)


def test_alignment_against_all_matches():
    rng = random.Random(3)

    def tree(depth: int) -> list:
        return [rng.choice([b"x", b"y", b""]) if depth == 0 or rng.random() < 0.4 else (rng.choice("pq"), tree(depth - 1)) for _ in range(rng.randrange(5))]

    def heaviest(left: list, right: list) -> int:
        if not left or not right:
            return 0
        a, b = left[0], right[0]
        both = 0
        if isinstance(a, bytes) and isinstance(b, bytes):
            both = 1 + (a == b != b"")
        elif isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0]:
            both = 1 + heaviest(a[1], b[1])
        return max(heaviest(left[1:], right), heaviest(left, right[1:]), both + heaviest(left[1:], right[1:]) if both else 0)

    for _ in range(300):
        one, other = tree(2), tree(2)
        assert align(one, other)[0] == heaviest(one, other)


def test_fixed_notice_of_short_articles(spark):
    """The notice is longer than the articles, has no telling name, and half of the pages are copies of one article."""
    rng = random.Random(9)
    words = lambda n: " ".join(f"w{rng.randrange(999)}" for _ in range(n))
    notice, copied = words(60), words(30)
    rows = []
    for i in range(80):
        body = copied + f" v{i}" if i % 2 else words(12)
        layout = "<div class='wide'><article>" if i % 3 else "<article>"
        rows.append((i, "https://short.example.com/", f"{layout}<p>{body}</p><p>more {i}</p><p>{notice}</p></article>", f"{body} more {i}"))
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, expected string")).collect()
    assert len(got) == 80 and all(r.text == r.expected for r in got)


def test_copies_of_one_article_stay(spark):
    rows = [(i, "https://copies.example.com/", f"<article><h1>same</h1><p>{'one two three ' * 9}</p><p>copy {i}</p></article>") for i in range(40)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"same {'one two three ' * 9}copy {i}" for i in range(40)}


def test_names_count_as_a_whole():
    assert main_text("<div class='content has-sidebar'><article><p>text</p></article></div>") == "text"
    parts = "<h2 class='section-header'>a</h2><div id='related-work'>b</div><p class='market-share'>c</p><figure><table><tr><td>d</table><figcaption>e</figcaption></figure>"
    assert main_text(f"<article>{parts}<div class='comment-list'>x</div><div class='big ad'>y</div></article>") == "a b c d e"
    assert main_text("<div class='notice'><article>text</article></div><div class='notice'>x</div>") == "text"


def test_text_after_deep_elements_stays():
    page = "<div><article><p>first</p>" + "<div>" * 130 + "deep" + "</div>" * 130 + "<p>last</p></article></div>"
    assert main_text(page) == "first deep last"


def test_odd_pages(spark):
    assert main_text("a<b>b</b> c<br>d<div>e &lt; f</div>g") == "ab c d e < f g"
    assert main_text("<p><b>one<br><p>two</b></p> <3 three") == "one two <3 three"
    assert main_text("<div>" * 9_000 + "deep" + "</div>" * 9_000) == "deep"
    long = "<p>word</p>" * 20_000
    rows = [(1, None, None, "x"), (2, "", "", "x"), (None, "not a url", "text", "x"), (3, "http://h/", long, "x"), (3, "http://h/", long, "x"), (4, "http://h/2", long + "<p>end", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == pages.columns
    assert sorted(len(r.text) for r in got.collect()) == [0, 0, 4, 99_999, 99_999, 100_003]
    assert extract_main_text(pages.limit(0)).count() == 0
