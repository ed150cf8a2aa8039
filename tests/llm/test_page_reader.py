"""Blocks of web pages: against the standard library's parser, and on broken markup."""

from __future__ import annotations

import random
import time
from html.parser import HTMLParser

import pytest

from aisle.llm.extraction import read_page

BLOCKS = ("div", "p", "section", "li", "h2", "td")
INLINE = ("b", "a", "em", "span")


class PlainReader(HTMLParser):
    """Text between block-level tags, without scripts and styles."""

    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.texts, self.parts, self.hidden = [], [], False
        self.feed(source)
        self.close()
        self.end_block()

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        self.texts += [text] if text else []
        self.parts = []

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in ("script", "style")
        if tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()

    def handle_endtag(self, tag):
        self.hidden = False
        if tag in BLOCKS:
            self.end_block()

    def handle_data(self, data):
        self.parts += [] if self.hidden else [data]


def made_up_page(rng: random.Random, depth: int = 0) -> str:
    """Nested elements with awkward attributes and texts, made up for this test."""
    pieces = []
    for _ in range(rng.randint(1, 5)):
        kind = rng.random()
        if kind < 0.4 or depth > 4:
            pieces.append(rng.choice(["plain words", " a &lt; b &amp; c ", "3 > 2", "I <3 it", "&eacute;t&#233;", "\n\t two \n lines ", "don't", 'say "so"']))
        elif kind < 0.5:
            pieces.append(rng.choice(["<br>", "<br/>", "<!-- a > b -->", "<script>if (a < b) { '<p>' }</script>", "<style>p > b {}</style>"]))
        else:
            tag = rng.choice(BLOCKS if kind < 0.8 else INLINE)
            attributes = rng.choice(["", ' title="a > b"', " title='x > \"y\"'", " title=don't", ' class = "story" hidden', ' alt="5" tall"', " a/b"])
            pieces.append(f"<{tag}{attributes}>{made_up_page(rng, depth + 1)}</{tag}>")
    return "".join(pieces)


def test_blocks_equal_those_of_a_plain_reader():
    rng = random.Random(4)
    for _ in range(400):
        source = made_up_page(rng)
        assert read_page(source).texts == PlainReader(source).texts, source


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        ("<p>It is <a title=don't>fine</a> here.</p><p>Don't go</p>", ["It is fine here.", "Don't go"]),
        ('<p>a <img alt="5" tall">b</p>', ["a b"]),
        ("<p>I <3 b", ["I <3 b"]),
        ("we <3", ["we <3"]),
        ("<svg class=icon/>after<p>next", ["after", "next"]),
        ("<svg><text>drawn</text></svg>after", ["after"]),
        ("before<script>never ends", ["before"]),
        ("before<noscript>stays", ["beforestays"]),
        ("before<p title=", ["before"]),
        ("", []),
    ],
)
def test_broken_markup(source, texts):
    assert read_page(source).texts == texts


def test_names_around_a_block_leave_out_other_attributes():
    assert read_page("<div class='story' data-id=7 title='id=x'><p id=first>text").paths == [("div story", "p first")]


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<div>a", "</p", "<svg>", "<!--", "<", '<a x="', "<p x=' ", "<script", "&"])
def test_a_megabyte_of_unclosed_markup_takes_seconds(piece):
    before = time.process_time()
    read_page(piece * (1_000_000 // len(piece)))
    assert time.process_time() - before < 10
