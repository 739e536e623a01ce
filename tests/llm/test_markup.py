"""All markup here is synthetic test data, and much of it is intentionally malformed."""

import time
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from skyhex.llm.dom import parse_page
from skyhex.llm.markup import END, START, TEXT, parse_attributes, tokenize_html


class ReferenceTokenizer(HTMLParser):
    """Reference tokenizer for well-formed HTML, based on the standard library parser."""

    def __init__(self, html):
        super().__init__()
        self.found = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.found.append((START, tag))

    def handle_endtag(self, tag):
        self.found.append((END, tag))

    def handle_data(self, data):
        raw_text_starts = [
            [(START, tag)] for tag in ("script", "style", "textarea", "title")
        ]
        if self.found[-1:] not in raw_text_starts:
            self.found.append((TEXT, data))


def format_tokens(html):
    formats = {START: "<{}>", END: "</{}>", TEXT: "{}"}
    return [formats[kind].format(value) for kind, value, _ in tokenize_html(html)]


def test_matches_stdlib_parser_on_sample_pages(sample_dir):
    for html in (
        pq.read_table(f"{sample_dir}/pages.parquet")["html"].drop_null().to_pylist()
    ):
        assert [token[:2] for token in tokenize_html(html)] == ReferenceTokenizer(
            html
        ).found


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("1 < 2 &amp; 3 > 2 <", ["1 < 2 & 3 > 2 <"]),
        ("<P title='a > b' x=it's>c</P >", ["<p>", "c", "</p>"]),
        ("<svg/>a<a href=/b/>c", ["<svg>", "</svg>", "a", "<a>", "c"]),
        ("<script>'</scripts><p>'</SCRIPT\n>a", ["<script>", "</script>", "a"]),
        ("<!doctype html>a<!-->b<!-- > --!>c<?xml?>d</>e", list("abcde")),
        ("a<!-- never closed <p>b", ["a"]),
        ('a<p class="never closed>b', ["a", "<p>"]),
        ("a<style>never closed<p>b", ["a", "<style>"]),
    ],
)
def test_tokenizes_edge_cases(html, expected):
    assert format_tokens(html) == expected


def test_parses_attributes():
    attributes = parse_attributes(" CLASS = 'a b' hidden href=/x?y=1 id=\"\" class=c")
    assert attributes == {"class": "a b", "hidden": "", "href": "/x?y=1", "id": ""}


@pytest.mark.parametrize(
    "scrap", ["<a ", '<a b="', "<a b=", "<!--", "</", "<![", "<script>", "&#"]
)
def test_long_runs_of_unclosed_markup_do_not_stall_a_task(scrap):
    start_time = time.process_time()
    page = parse_page("<p>The article.</p>" + scrap * 100_000)
    assert time.process_time() - start_time < 5
    assert page.blocks[0].text == "The article."
