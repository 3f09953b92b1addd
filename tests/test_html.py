"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import html
import random
import re
from html.entities import html5

from pyspark.sql import functions as F

from firmscope.functions.html import decode_entities, visible_text
from tests.support import assert_values, evaluate


def find_tag_end(page: str, pos: int) -> int:
    after_equals = False
    while pos < len(page) and page[pos] != ">":
        char = page[pos]
        if after_equals and char in "\"'":
            pos = page.find(char, pos + 1)
            if pos < 0:
                return len(page)
        after_equals = char == "=" or (after_equals and char in " \n")
        pos += 1
    return pos + 1


def reference_page_text(page: str) -> str:
    """Extract visible text one character at a time, as a reference implementation of ``visible_text``."""
    text_chars, pos = [], 0
    while pos < len(page):
        remaining = page[pos:]
        if remaining.startswith("<!--"):
            pos = (page + "-->").index("-->", pos + 4) + 3
        elif hidden_tag := re.match(
            r"<(script|style|noscript)([ \n/>]|\Z)", remaining.lower()
        ):
            closing_tag = re.compile(rf"</{hidden_tag[1]}([ \n/>]|\Z)").search(
                page.lower(), find_tag_end(page, pos)
            )
            pos = find_tag_end(page, closing_tag.start()) if closing_tag else len(page)
        elif re.match("<[A-Za-z/!?]", remaining):
            pos = find_tag_end(page, pos)
        else:
            text_chars.append(page[pos])
            pos += 1
            continue
        text_chars.append(" ")
    return " ".join(html.unescape("".join(text_chars)).split())


def test_visible_text_strips_markup(spark):
    expected = {
        None: None,
        "<!DOCTYPE html><title>Acme</title><b>a</b>b": "Acme a b",
        "a < b <3 <> c": "a < b <3 <> c",
        "<a title='>' href = \">\">link</a>": "link",
        "<a title=it's>one</a> isn't": "one isn't",
        "<SCRIPT src='</script>'>x('</p>')</ScRiPt >seen": "seen",
        "<noscript><p>no</p></noscript><styled>yes</styled><script-x>too": "yes too",
        "<!-- <script> -->seen<script><!-- </script>too -->": "seen too -->",
        "seen<style>never closed": "seen",
        "seen<a href='never closed>lost": "seen",
        "&lt;b&gt;bold&lt;/b&gt; &amp;lt; R&D &am<b>p;": "<b>bold</b> &lt; R&D &am p;",
        "&nbsp;a&#32;&#10;\u2003b\x1c": "a b",
    }
    assert_values(spark, visible_text, expected)


def test_hidden_elements_are_configurable(spark):
    page = "<nav>menu</nav><script>code</script>text"
    assert_values(
        spark, lambda c: visible_text(c, hidden=("nav",)), {page: "code text"}
    )
    assert_values(spark, lambda c: visible_text(c, hidden=()), {page: "menu code text"})


def test_decodes_all_named_entities(spark):
    texts = [f"a&{name}{suffix}" for name in html5 for suffix in ("", "x;")]
    texts += [f"&{name.rstrip(';')} b" for name in html5]
    assert_values(spark, decode_entities, {text: html.unescape(text) for text in texts})


def test_decodes_numeric_entities(spark):
    codes = [
        0,
        9,
        13,
        38,
        65,
        *range(128, 161),
        0xD800,
        0xFEFF,
        0x1F600,
        0x110000,
        10**30,
    ]
    templates = ("&#{:d};", "&#000{:d}z", "&#x{:x};", "&#X0{:X}")
    texts = [template.format(code) for code in codes for template in templates] + [
        "&#",
        "&#x;",
        "&#38;lt;",
        "&&;",
    ]
    assert_values(spark, decode_entities, {text: html.unescape(text) for text in texts})


def test_visible_text_matches_reference_on_random_markup(spark):
    rng = random.Random(3)
    fragments = [
        *"<<>>/!?='\" \n-&;#xé𝒳",
        "a",
        "<p",
        "<!--",
        "-->",
        "<script",
        "</script",
        "<STYLE>",
    ]
    fragments += ["</style>", "&amp", "&lt;", "&not", "in;", "&#65;"]
    pages = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6000)]
    assert_values(
        spark, visible_text, {page: reference_page_text(page) for page in pages}
    )


def test_parses_large_adversarial_pages_without_truncation(spark):
    n_repeats = 300_000
    pages = [
        "<p>word</p>" * n_repeats + "end",
        "<i>" * n_repeats + "end",
        "<a " + "x='y' " * n_repeats + ">end",
        "<script>" + "</scrip<" * n_repeats + "</script>end",
        "<!--" + "->-" * n_repeats + "-->end",
        "&zz" * n_repeats + "end",
        "end" + "<a b='" * n_repeats,
    ]
    assert evaluate(spark, lambda c: F.right(visible_text(c), F.lit(3)), pages) == [
        "end"
    ] * len(pages)
