"""Main text, web archives and license notices on small pages and texts made up here."""

import hashlib
import random
import time
from base64 import b32encode

import pytest

from roadwatch.llm import licenses, main_text, web_archives

PAGE = ("<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>"
        "<div class='ad'>Buy now, buy more</div><article><h1>Road &amp; rail</h1><p>One <b>bo</b>ld\n word<br>next"
        "<p>Last.</p><div id='comments'>first! nice text</div></article><aside>Also read</aside><footer>&copy; me</footer>")


def test_only_the_article_is_extracted():
    assert main_text.main_text(PAGE) == "Road & rail One bold word next Last."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain words", "plain words"), ("<nav>a b c</nav>", ""), ("<p>unclosed <i>text", "unclosed text"),
    ("<script>var a = '<p>no</p>'</script><main>yes</main>", "yes"), ("<article></article>", "")])
def test_odd_pages(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<div class='layout has-sidebar'><p>the page</p></div>", "the page"),
    ("<article class='post category-social'>the post</article>", "the post"),
    ("<div class='sidebar'><div id=menu><article class='social'>the post</article></div></div>", "the post"),
    ("<main id=notice>text<p class='Share wide'>tell all</p></main>", "text"),
    ("<article>the post</article><div id=comments><article>first!</article></div>", "the post"),
    ("<div id=comments><article>the only one</article></div>", "the only one"),
    *(("<article>the post<div class='" + name + "'>no part of it</div></article>", "the post")
      for name in ("comment-section", "reader-comments", "ad-slot", "share-links", "cookie-bar"))])
def test_classes_never_discard_the_article(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("rest", ["<body><p>the page</p></body>", "<p>the page</p>", "the page", "</head><body>the page",
                                  "<noscript><img src=x></noscript><style>p{}</style><body>the page"])
def test_a_head_may_lack_its_end_tag(rest):
    assert main_text.main_text("<html><head><meta charset=utf-8><title>Title</title>\n" + rest) == "the page"


@pytest.mark.parametrize("html, text", [
    ("<main><article>one two</article><article>three</article></main>", "one two three"),
    ("<main><h1>Title</h1><p>lead</p><article>a longer text</article></main>", "Title lead a longer text"),
    ("<p>lead of all</p><article>one two</article><article>three four</article>", "lead of all one two three four")])
@pytest.mark.parametrize("weights", [main_text.DEFAULT_WEIGHTS, {"word": 1.0, "h1": -4.0, "article": -0.5, "p": -0.1}])
def test_all_articles_of_the_stretch_are_whole(html, text, weights):
    assert main_text.main_text(html, weights) == text


def test_the_best_stretch_is_found():
    assert main_text.best_stretch([1, -5, 2, -1, 3, -9, 4]) == (2, 5)
    assert main_text.best_stretch([-1, -2]) == (0, 0)


def test_the_scan_equals_trying_all_stretches():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 12))]
        every = [sum(scores[i:j]) for i in range(len(scores) + 1) for j in range(i, len(scores) + 1)]
        start, end = main_text.best_stretch(scores)
        assert sum(scores[start:end]) == max(every)


@pytest.mark.parametrize("unclosed", ["<i>", "<div>x", "<i><hr>", "</b><b>a", "<li><b>", "<div class=ad><article>x"])
def test_unclosed_elements_take_linear_time(unclosed):
    def seconds(n):
        start = time.process_time()
        main_text.main_text("<p><div>" + unclosed * n)
        return time.process_time() - start

    # Eight times the length takes 64 times as long where time grows with the square.
    assert seconds(40_000) < 30 * max(seconds(5_000), 0.01)


def test_learned_weights_do_without_names(spark):
    """Neither the class of an advert nor the article element decides what the text is."""
    page = lambda i: PAGE.replace("Buy now, buy more", "Buy now and buy more " * (1 + i % 3)).replace("Last.", "Last words of the page. " * (3 + i % 40))
    pages = [page(i) for i in range(120)]
    weights = main_text.learn_weights(spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string"))
    for p in pages:
        text = main_text.main_text(p, weights)
        assert text.startswith("Road & rail One") and text.endswith("page.")
        assert main_text.main_text(p.replace("class='ad'", "class='xy'"), weights) == text
        assert main_text.main_text(p.replace("<article>", "").replace("</article>", ""), weights) == text


def test_all_pages_are_extracted_with_learned_weights(spark):
    pages = spark.createDataFrame([(i, None, PAGE) for i in range(20)] + [(20, "u", None)], "page_id long, url string, html string")
    assert main_text.learn_weights(pages)["nav"] < main_text.learn_weights(pages)["p"] < 0
    texts = {r["page_id"]: r["text"] for r in main_text.extract(pages).collect()}
    assert len(texts) == 21 and texts[0] == main_text.main_text(PAGE) and texts[20] == ""
    assert main_text.extract(pages.limit(0)).count() == 0


def test_archives_return_every_capture(spark, scratch_dir):
    rows = [(1, "http://a.b/c d", PAGE), (2, None, PAGE), (3, "http://a.b/\r\nx", "WARC/1.1\r\n\r\nfake\r\n\r\n"), (4, "u", None),
            (5, "u", ""), (6, "http://é.b", "ü\0"), (6, "http://é.b", "ü\0")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archives.write_captures(pages, f"{scratch_dir}/archives")
    found = web_archives.read_captures(spark, f"{scratch_dir}/archives").collect()
    assert len(found) == len(rows) and all(r["request"] and r["response"] and r["metadata"] for r in found)
    first = {2: 1, 5: 4}
    for r in found:
        page, response = r["metadata"]["page_id"], r["response"]
        html = (dict((i, h) for i, _, h in rows)[page] or "").encode()
        assert response["payload_bytes"] == len(html)
        assert response["payload_digest"] == b32encode(hashlib.sha1(html).digest()).decode()
        assert (response["type"], r["metadata"]["refers_to"]) == (("revisit", first[page]) if page in first else ("response", None))
        assert response["payload"] == (None if page in first else html.decode())
    assert {r["response"]["url"] for r in found} >= {None, "http://a.b/c%20d", "http://é.b"}


def test_license_notices_are_named(spark):
    texts = [None, "", "Some words.\nReleased under the MIT license\nMore.", "licensed under CC BY-NC 4.0", "the license of the dog",
             "Intro\n\n" + licenses.HEADERS["MIT"].replace(", ", ",\n") + "\n\nEnd", "Licensed under CC-BY 4.0!\nLicensed under CC BY 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in licenses.scan(docs).collect()}
    assert found == {(2, "MIT"), (3, "CC-BY-NC-4.0"), (5, "MIT"), (6, "CC-BY-4.0")}
    assert licenses.scan(docs.limit(0)).count() == 0


def test_notices_within_longer_lines_are_found(spark):
    # The authors are made up for the test.
    prose = "The tables of this report were drawn by hand and may be wrong. "
    texts = {"(c) 2020 Jane Doe. Licensed under CC BY 4.0.": {"CC-BY-4.0"},
             "Copyright (c) 2020 Jane Doe. Released under the MIT License.": {"MIT"},
             prose * 30 + "It is released under the MIT License, and its maps are licensed under CC BY-SA 4.0. " + prose * 30:
                 {"MIT", "CC-BY-SA-4.0"},
             prose + licenses.HEADERS["Apache-2.0"] + " Released under the ISC License. " + prose: {"Apache-2.0", "ISC"},
             prose + "Released under\nthe GPL 3.0. " + prose: {"GPL-3.0"},
             prose + "It was released under the sea. The license of the dog is available under the table.": set()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [set() for _ in texts]
    for r in licenses.scan(docs).collect():
        found[r["doc_id"]].add(r["license"])
    assert found == list(texts.values())


def test_similar_licenses_are_told_apart(spark):
    gpl_2 = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public "
             "License\nas published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version.")
    lgpl = gpl_2.replace("program", "library").replace("GNU General", "GNU Lesser General")
    texts = [("GPL-2.0", gpl_2), ("GPL-3.0", gpl_2.replace("version 2", "version 3")), ("LGPL-2.1", lgpl.replace("version 2", "version 2.1")),
             ("LGPL-3.0", lgpl.replace("version 2", "version 3")),
             ("AGPL-3.0", gpl_2.replace("GNU General", "GNU Affero General").replace("version 2", "version 3")),
             *licenses.HEADERS.items(), *licenses.TEXTS.items(),
             *((name, text.replace(": 1. ", ":\n\n1. ").replace(". 2. ", ".\n\n2. ")) for name, text in licenses.TEXTS.items() if "BSD" in name)]
    assert {name for name, _ in texts} == set(licenses.NAMES)
    docs = spark.createDataFrame([(i, "Copyright 2020\n\n" + text + "\n\nThe end") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in licenses.scan(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(texts)]


def test_word_pairs_equal_a_plain_dice(spark):
    import re
    plain = lambda t: {p for p in zip(*(lambda w: (w, w[1:]))(re.findall(r"[^\W_]+", t.lower())))}
    one, other = "Released under the MIT License, 2020", "Released under the MIT License."
    dice = 2 * len(plain(one) & plain(other)) / (len(plain(one)) + len(plain(other)))
    row = licenses.scan(spark.createDataFrame([(1, one)], "doc_id long, text string")).first()
    assert row["score"] == pytest.approx(dice)
