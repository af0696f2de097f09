from nutriframe.llm.html_text import main_texts, without_shared_lines
from nutriframe.llm.license_scan import TEXTS, file_licences


def test_licences_are_stated_or_inherited(spark):
    files = [
        ("a/LICENSE", "Some words\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/one.py", "no notice"),
        ("a/b/two.py", "x\n# Released under the MIT License."),
        ("a/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/d/e/three.py", None),
        ("z/four.py", "the licence office is closed on Sundays and we copyright nothing at all"),
        ("five.py", ""),
        (None, "Released under the MIT License."),
        ("a/b/two.py", "x\n# Released under the MIT License."),
    ]
    got = [tuple(r) for r in file_licences(spark.createDataFrame(files, "path string, text string")).drop("score").collect()]
    assert sorted(got, key=str) == sorted(
        [
            ("a/LICENSE", "Apache-2.0", None), ("a/b/c/one.py", "Apache-2.0", "a"), ("a/b/two.py", "MIT", None),
            ("a/b/two.py", "MIT", None), ("a/d/COPYING", "GPL-3.0", None), ("a/d/e/three.py", "GPL-3.0", "a/d"),
            ("z/four.py", None, None), ("five.py", None, None), (None, None, None),
        ],
        key=str,
    )
    assert file_licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_full_texts_headers_and_notices_in_long_lines(spark):
    full = {licence: f"Copyright (c) 2020 A. Nobody\n\n{text}\n" for licence, text in TEXTS}
    header = (
        "# This program is free software; you can redistribute it and/or modify it\n# under the terms of the GNU {}General Public"
        "\n# License as published by the Free Software Foundation; either\n# version {} of the License, or (at your option) any later"
    )
    files = [(f"{licence}/LICENSE", text, licence) for licence, text in full.items()]
    files += [(f"{licence}/src/a.c", "int a;", licence) for licence in full]
    files += [
        ("2.py", header.format("", "2"), "GPL-2.0"), ("3.py", header.format("", "3"), "GPL-3.0"),
        ("l.py", header.format("Lesser ", "2.1"), "LGPL-2.1"), ("a.py", header.format("Affero ", "3"), "AGPL-3.0"),
        ("min.js", f"{'a=b;' * 50}/*! Released under the MIT license */{'c d;' * 500}", "MIT"),
        ("x.c", "// SPDX-License-Identifier: Apache-2.0\nint x;", "Apache-2.0"),
        ("COPYING-3", "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n see version 3 of the GNU Affero General Public License", "GPL-3.0"),
        ("no.txt", "under the GNU General Public License, as ever", "GPL-3.0"),
        ("sub/LICENSE", "Permission is hereby granted, free of charge, to look at this licence.", "GPL-3.0"),
    ]
    got = file_licences(spark.createDataFrame([file[:2] for file in files], "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in got} == {path: licence for path, _, licence in files}


def texts(spark, pages):
    got = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(got) == len(pages)
    return {r["page_id"]: r["text"] for r in got}


def test_marked_articles(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav>Menu</nav><div class='ad'>Buy</div>"
        "<article><h1>Tea &amp; <b>mi</b>lk</h1><p>one\n two<br>three<p>four<form>mail<input></form>"
        "<section id='user-comments'><section>first!</section></section> five</article><footer>&copy;</footer>"
    )
    got = texts(spark, [(1, "http://h/a", page), (2, None, None), (3, "http://h/b", "<article></article>"), (4, "", "")])
    assert got == {1: "Tea & milk one two three four five", 2: "", 3: "", 4: ""}


def test_left_out_end_tags_and_ids_made_from_headings(spark):
    pages = [
        "<article><p class='share'>Share<p>tea<p>milk</article><p>end",
        "<article><ul><li class='ad'>Buy<li>tea</ul><dl><dt class='promo'>x<dd>milk</dl></article>",
        "<article><table><tr><td class='ad'>Buy<td>tea<tr><td>milk</table></article>",
        "<article><div><p class='share'>Share</div>tea milk</article>",
        "<title>T</title><head><meta charset='utf-8'><article>tea milk</article>",
        "<article><section id='related-work'>tea</section><h2 id='search'>milk</h2><div class='site-header'>x</div></article>",
    ]
    got = texts(spark, [(n, f"http://h/{n}", page) for n, page in enumerate(pages)])
    assert set(got.values()) == {"tea milk"}


def test_marks_that_are_no_article(spark):
    """In comments, scripts, sidebars and teasers; such pages keep all their text. Columns have names used inside."""
    story = "<p>Tea is made from leaves, and milk comes from cows.</p><p>Both are drunk warm.</p>"
    pages = [
        f"<!-- <main> -->{story}", f"<script>'<article>'</script>{story}", f"<aside><article>x</article></aside>{story}",
        f"<main></main>{story}", f"{story}<article>More</article>",
    ]
    frame = spark.createDataFrame(
        [(n, f"http://{n}/a", page, "x", 1, "y") for n, page in enumerate(pages)],
        "page_id long, url string, html string, text string, content int, lines string",
    )
    got = {r["page_id"]: r["text"] for r in main_texts(frame).collect()}
    whole = "Tea is made from leaves, and milk comes from cows. Both are drunk warm."
    assert got == {0: whole, 1: whole, 2: whole, 3: whole, 4: f"{whole} More"}
    assert main_texts(frame.limit(0)).count() == 0
    long = "word " * 200_000
    assert texts(spark, [(1, "http://h/a", f"<article>{long}</article>"), (2, "http://i/a", long)]) == {1: long.strip(), 2: long.strip()}


def test_shared_lines_of_the_nearest_page_go(spark):
    page = lambda own: f"<p>Our shop</p><div>{own}</div><p>Call us</p>"
    got = texts(spark, [(1, "http://h/x/1", page("tea")), (2, "http://h/x/2", page("milk")), (3, "http://other/1", page("rum"))])
    assert got == {1: "tea", 2: "milk", 3: "Our shop rum Call us"}


def test_copies_of_an_article_are_no_comparison(spark):
    article = "<p>Tea is made from leaves, milk comes from cows, and this goes on for quite a while.</p>"
    page = lambda own: f"<p>Our shop</p>{own}<p>Call us</p>"
    pages = [(n, f"http://h/x/tea?ref={n}", page(article)) for n in range(4)]
    alone = texts(spark, pages)
    assert set(alone.values()) == {"Our shop " + article[3:-4] + " Call us"}
    pages += [(4, "http://h/x/tea/print", f"{article}<p>p. 1</p>"), (5, "http://h/y/rum", page("<p>Rum is made from sugar cane.</p>"))]
    got = texts(spark, pages)
    assert {got[n] for n in range(4)} == {article[3:-4]}
    assert article[3:-4] in got[4] and got[5] == "Rum is made from sugar cane."


def test_marked_articles_are_compared_too(spark):
    """Lines that all articles of a site share go; a quote in every third one stays, and so do copies."""
    own = [f"Drink number {n} is made from leaves, and this story goes on for quite a while." for n in range(40)]
    quote = ["" if n % 3 else "Drink it warm." for n in range(40)]
    pages = [
        (n, f"http://h/{'xy'[n % 2]}/{n}", f"<article><p>Read our other stories!</p><p>{own[n]}</p><p>{quote[n]}</p><p>Call us</p></article>")
        for n in range(40)
    ]
    pages.append((40, "http://h/x/0?ref=feed", pages[0][2]))
    got = texts(spark, pages)
    assert got == {n: f"{own[n % 40]} {quote[n % 40]}".strip() for n in range(41)}


def test_alignment_keeps_order():
    assert without_shared_lines(list("abcbd"), list("xbbd")) == ["a", "c"]
    assert without_shared_lines(list("ab"), []) == ["a", "b"]
