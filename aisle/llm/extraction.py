"""Main text of web pages, found by a recurrent labeller of text blocks.

A page is read as a sequence of blocks: stretches of text between block-level tags.
Each block is described by the elements around it (names, classes, ids, roles), by its
hashed words and by its length and links.  A bidirectional LSTM reads the blocks of a
page in both directions, so every block is judged in the context of the whole page.

No page comes with labels.  The network learns from pages that mark their article
themselves, and from the same texts dressed in other common layouts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aisle.llm.tables import bounded_sample
from aisle.llm.words import NO_LETTER, as_array, mix, split_words

#: Pages that the network is trained on, at most: those whose ids hash lowest.
TRAINING_PAGES = 1000
#: Dressed pages among them, at least.
DRESSED_PAGES = 1000
PATH_SIZE, WORD_SIZE, FACTS, HIDDEN = 2048, 32, 4, 16
PAGES_AT_ONCE = 256

# An attribute as browsers read it: a quote encloses a value only right after the equals sign.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))?+"""
_MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)(?:>|\Z)|<(?:[!?]|/(?=.))[^>]*+(?:>|\Z)", re.DOTALL
)
_NAMES = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))?+""")
#: Attributes that tell what an element is for.
_TELLING = frozenset(("class", "id", "role"))
#: Elements whose content is no text, with the pattern that ends each.
_HIDDEN = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.IGNORECASE) for name in ("script", "style", "iframe", "noscript", "template", "svg")}
#: Of these, the ones that hide the rest of a page when nothing ends them.
_ENDLESS = frozenset(("script", "style", "iframe"))
#: Elements around a block that describe it: the nearest ones, at most.
_NEAREST = 128
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())


@dataclass
class Page:
    """Blocks of a page: texts, paths of the elements around them, and characters inside links."""

    texts: list[str]
    paths: list[tuple[str, ...]]
    linked: list[int]


def read_page(source: str) -> Page:
    """Split a page into its blocks of text.

    Broken markup is read as browsers read it: a tag that never ends takes the rest of the page,
    and a ``<`` that starts no tag is text.  Time grows with the page's length, whatever stands in it.
    """
    page, stack, parts, linked = Page([], [], []), [], [], 0
    opened: Counter[str] = Counter()
    unended: set[str] = set()

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            page.texts.append(text)
            page.paths.append(tuple(x[1] for x in stack[-_NEAREST:]))
            page.linked.append(linked)
        parts, linked = [], 0

    at, links = 0, 0
    while match := _MARKUP.search(source, at):
        if match.start() > at:
            parts.append(source[at : match.start()])
            linked += links and match.start() - at
        at = match.end()
        name = match[2]
        if name is None:
            continue
        name = name.lower()
        if name in _HIDDEN:
            if match[1] or name in unended or (name == "svg" and match[3].endswith("/")):
                continue
            if end := _HIDDEN[name].search(source, at):
                at = end.end()
            elif name in _ENDLESS:
                at = len(source)
            else:
                unended.add(name)
        elif name == "br":
            parts.append(" ")
        elif name in _INLINE:
            if name == "a":
                links = 0 if match[1] else 1
        else:
            close()
            links = 0
            if match[1]:
                while opened[name]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
            elif name not in _EMPTY:
                if stack and stack[-1][0] in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and (name == stack[-1][0] or stack[-1][0] == "p"):
                    opened[stack.pop()[0]] -= 1
                labels = " ".join(x.strip("\"'") for key, x in _NAMES.findall(match[3]) if key.lower() in _TELLING) if match[3] else ""
                stack.append((name, f"{name} {labels}".lower()))
                opened[name] += 1
    parts.append(source[at:])
    close()
    return page


def _path_row(path: tuple[str, ...]) -> np.ndarray:
    """Which names of elements, classes, ids and roles surround a block, and which are nearest."""
    row = np.zeros(PATH_SIZE, dtype=np.float32)
    for depth, element in enumerate(reversed(path)):
        name, _, labels = element.partition(" ")
        row[crc32(f"in {name}".encode()) % PATH_SIZE] = 1
        if depth == 0:
            row[crc32(f"at {name}".encode()) % PATH_SIZE] = 1
        for label in re.split(r"[^a-z]+", labels):
            if label:
                row[crc32(f"as {label}".encode()) % PATH_SIZE] = 1
    return row


def describe(pages: list[Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all blocks of the pages: rows of distinct paths, the path of each block, and words with facts."""
    known: dict[tuple[str, ...], int] = {}
    place = np.array([known.setdefault(path, len(known)) for page in pages for path in page.paths], dtype=np.int64)
    paths = np.stack([_path_row(path) for path in known]) if known else np.zeros((0, PATH_SIZE), np.float32)
    texts = [text for page in pages for text in page.texts]
    column = pa.array(texts, pa.string())
    words = split_words(column, 0, len(texts), NO_LETTER)
    n = np.diff(words.first)
    hashed = (mix(words.hashes(words.start, words.end)) % np.uint64(WORD_SIZE)).astype(np.int64)
    cell = np.repeat(np.arange(len(texts)), n) * WORD_SIZE + hashed
    bag = np.bincount(cell, minlength=len(texts) * WORD_SIZE).reshape(len(texts), WORD_SIZE) / np.maximum(n, 1)[:, None]
    size = np.array([len(text) for text in texts], dtype=np.float64)
    links = np.array([x for page in pages for x in page.linked], dtype=np.float64)
    position = np.concatenate([np.arange(len(page.texts)) / max(len(page.texts), 1) for page in pages] or [np.zeros(0)])
    facts = np.stack([np.log1p(size) / 8, np.minimum(1, links / np.maximum(size, 1)), position, np.ones(len(size))], axis=1)
    return paths, place, np.concatenate([bag, facts], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """Weights of the network; ``path``, ``rest`` and ``state`` hold both directions side by side."""

    path: np.ndarray
    rest: np.ndarray
    state: np.ndarray  # (2, HIDDEN, 4 * HIDDEN)
    out: np.ndarray

    @staticmethod
    def fresh(seed: int = 3) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        shapes = (PATH_SIZE, 8 * HIDDEN), (WORD_SIZE + FACTS, 8 * HIDDEN), (2, HIDDEN, 4 * HIDDEN), (2 * HIDDEN + 1,)
        return BlockLabeller(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def run(self, pages: list[Page], keep: bool = False):
        """Probability that each block is main text, page by page; with ``keep``, also what training needs."""
        n = np.array([len(page.texts) for page in pages])
        paths, place, rest = describe(pages)
        inputs = (paths @ self.path)[place] + rest @ self.rest
        starts, steps = np.concatenate([[0], np.cumsum(n)[:-1]]), np.arange(int(n.max(initial=0)))[:, None]
        inside = steps < n
        ahead = np.where(inside, starts + steps, 0)
        back = np.where(inside, starts + n - 1 - steps, 0)
        traces, states = [], np.zeros((len(rest), 2 * HIDDEN + 1), dtype=np.float32)
        states[:, -1] = 1
        for side, order in enumerate((ahead, back)):
            hidden = np.zeros((len(pages), HIDDEN), dtype=np.float32)
            cell, trace = hidden, []
            for step in range(len(steps)):
                gates = inputs[order[step], side * 4 * HIDDEN : (side + 1) * 4 * HIDDEN] + hidden @ self.state[side]
                three, new = _sigmoid(gates[:, : 3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN :])
                let_in, forget, show = np.split(three, 3, axis=1)
                before, last = cell, hidden
                cell = forget * cell + let_in * new
                squashed = np.tanh(cell)
                hidden = show * squashed
                live = inside[step]
                states[order[step][live], side * HIDDEN : (side + 1) * HIDDEN] = hidden[live]
                if keep:
                    trace.append((let_in, forget, show, new, before, last, squashed))
            traces.append((order, trace))
        chance = _sigmoid(states @ self.out)
        return (chance, states, paths, place, rest, inside, traces) if keep else chance

    def slopes(self, pages: list[Page], wanted: np.ndarray) -> list[np.ndarray]:
        """Slopes of the cross-entropy, by back-propagation through the blocks of each page."""
        chance, states, paths, place, rest, inside, traces = self.run(pages, keep=True)
        error = ((chance - wanted) / max(len(wanted), 1)).astype(np.float32)
        to_states, to_inputs = error[:, None] * self.out, np.zeros((len(rest), 8 * HIDDEN), dtype=np.float32)
        to_state = np.zeros_like(self.state)
        for side, (order, trace) in enumerate(traces):
            to_hidden = np.zeros((len(pages), HIDDEN), dtype=np.float32)
            to_cell = to_hidden
            for step in range(len(trace) - 1, -1, -1):
                let_in, forget, show, new, before, last, squashed = trace[step]
                live = inside[step][:, None]
                to_hidden = live * (to_hidden + to_states[order[step], side * HIDDEN : (side + 1) * HIDDEN])
                to_cell = live * (to_cell + to_hidden * show * (1 - squashed**2))
                gates = np.concatenate([
                    to_cell * new * let_in * (1 - let_in), to_cell * before * forget * (1 - forget),
                    to_hidden * squashed * show * (1 - show), to_cell * let_in * (1 - new**2),
                ], axis=1)
                keep = inside[step]
                to_inputs[order[step][keep], side * 4 * HIDDEN : (side + 1) * 4 * HIDDEN] = gates[keep]
                to_state[side] += last.T @ gates
                to_hidden, to_cell = gates @ self.state[side].T, to_cell * forget
        by_path = np.zeros((len(paths), 8 * HIDDEN), dtype=np.float32)
        np.add.at(by_path, place, to_inputs)
        return [paths.T @ by_path, rest.T @ to_inputs, to_state, states.T @ error]

    def main_text(self, sources: list[str]) -> list[list[str]]:
        """Main blocks of each page, in page order."""
        pages = [read_page(source) for source in sources]
        out: list[list[str]] = [[] for _ in pages]
        order = sorted(range(len(pages)), key=lambda k: len(pages[k].texts))
        for first in range(0, len(order), PAGES_AT_ONCE):
            chosen = order[first : first + PAGES_AT_ONCE]
            marks = iter((self.run([pages[k] for k in chosen]) >= 0.5).tolist())
            for k in chosen:
                out[k] = [text for text in pages[k].texts if next(marks)]
        return out


#: Start tags that layouts use around main text, and around each kind of other text.
_ARTICLES = (
    "<article>", "<main>", '<div class="post-content">', '<div class="entry-content">', '<div class="article-body">', '<div id="content">',
    '<section class="story">', '<div role="main">', '<div id="main">', '<article class="post">', '<td class="content">', '<div class="text">',
    '<div class="post">', "<div>", "<div>", "<section>", "<span>", "<span>",
)
_OTHERS = {
    "menu": ("<nav>", '<div class="menu">', '<ul class="nav">', '<div id="navigation">', '<div role="navigation">', '<div class="breadcrumbs">'),
    "header": ("<header>", '<div id="header">', '<div class="site-header">', '<div class="masthead">', '<div role="banner">'),
    "advert": ('<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="banner">', '<div class="sponsored">', '<aside class="promo">'),
    "sidebar": ("<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="related">', '<div class="widget">', '<section class="recommended">'),
    "notice": ('<div class="cookie-notice">', '<div class="cookie-banner">', '<div role="alert">', '<div class="notice">', '<div class="newsletter">', '<div class="consent">'),
    "form": ("<form>", '<form class="search">', '<form id="login">', '<div class="subscribe">', "<fieldset>", '<form class="contact">'),
    "comments": ('<section id="comments">', '<div class="comments">', '<div class="comment">', '<ol class="comment-list">', '<div id="disqus">', '<section class="replies">'),
    "footer": ("<footer>", '<div id="footer">', '<div class="footer">', '<div role="contentinfo">', '<div class="copyright">', '<div class="share">'),
}
_MAIN, _OTHER = "\ue000", "\ue001"  # marks in front of a block's text, in training pages only


def _dressed(texts: list[str], rng: np.random.Generator) -> str:
    """A page in a random layout around some of the given texts, each block marked with its kind."""

    def some(count: int) -> list[str]:
        return [html.escape(texts[int(k)]) for k in rng.integers(0, len(texts), count)]

    def element(start: str, body: str) -> str:
        return f"{start}{body}</{re.match('<([a-z]+)', start)[1]}>"

    def other(kind: str) -> str:
        start = _OTHERS[kind][int(rng.integers(len(_OTHERS[kind])))]
        count = int(rng.integers(1, 6))
        if kind == "menu":
            return element(start, "".join(f'<li><a href="/">{_OTHER}{" ".join(t.split()[:3])}</a></li>' for t in some(count)))
        short = rng.random() < 0.5
        tag = ("p", "div", "li", "span")[int(rng.integers(4))]
        return element(start, "".join(f"<{tag}>{_OTHER}{' '.join(t.split()[:12]) if short else t}</{tag}>" for t in some(count)))

    body = [f"<h1>{_MAIN}{some(1)[0]}</h1>"] if rng.random() < 0.8 else []
    plain = rng.random() < 0.5  # nothing but paragraphs
    for text in some(int(rng.integers(1, 12))):
        tag = "p" if plain else ("p", "p", "p", "p", "h2", "blockquote", "li", "div", "pre")[int(rng.integers(9))]
        body.append(f"<{tag}>{_MAIN}{text}</{tag}>")
        if rng.random() < 0.06:
            body.append(other(("advert", "notice", "sidebar", "form", "comments")[int(rng.integers(5))]))
    if rng.random() < 0.2:
        body.append(other("comments"))
    before = [other(k) for k in ("header", "menu", "notice", "advert", "sidebar", "form") if rng.random() < 0.5]
    after = [other(k) for k in ("comments", "sidebar", "form", "advert", "notice", "footer", "menu") if rng.random() < 0.5]
    start = _ARTICLES[int(rng.integers(len(_ARTICLES)))]
    if rng.random() < 0.2:  # a name that says nothing
        start = f'<div class="{"".join(map(chr, rng.integers(97, 123, 6)))}">'
    article = element(start, "".join(body))
    if rng.random() < 0.4:
        article = element(('<div class="container">', '<div id="page">', "<main>", '<div class="wrapper">')[int(rng.integers(4))], article)
    return f"<html><head><title>{_OTHER}{some(1)[0]}</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>"


def training_pages(sources: list[str], seed: int = 5) -> list[tuple[Page, np.ndarray]]:
    """Pages with a mark for each block: those that have an ``article`` element, and dressed ones.

    Dressed pages take their texts from articles, and from paragraphs of pages without an
    ``article`` element; where there are neither, from any block.
    """
    rng, out, texts, rest = np.random.default_rng(seed), [], [], []
    for page in map(read_page, sources):
        inside = np.array([any(e.split(" ")[0] == "article" for e in path) for path in page.paths], dtype=bool)
        if inside.any():
            out.append((page, inside))
            texts += [text for text, main in zip(page.texts, inside.tolist(), strict=True) if main]
        else:
            texts += [text for text, path in zip(page.texts, page.paths, strict=True) if path and path[-1].split(" ")[0] == "p"]
            rest += page.texts
    texts = texts or rest or ["text"]
    for _ in range(max(len(out), DRESSED_PAGES)):
        page = read_page(_dressed(texts, rng))
        marks = np.array([text.startswith(_MAIN) for text in page.texts], dtype=bool)
        page.texts = [text.lstrip(_MAIN + _OTHER) for text in page.texts]
        out.append((page, marks))
    return out


def fit_labeller(sources: list[str], passes: int = 4, batch: int = 32, rate: float = 0.02) -> BlockLabeller:
    """Train the network with Adam, on dressed pages alone if no page has an ``article`` element."""
    model, samples, rng = BlockLabeller.fresh(), training_pages(sources), np.random.default_rng(11)
    weights = [model.path, model.rest, model.state, model.out]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for turn in range(passes):
        order = rng.permutation(len(samples))
        for first in range(0, len(order), batch):
            chosen = [samples[k] for k in order[first : first + batch]]
            slopes = model.slopes([page for page, _ in chosen], np.concatenate([marks for _, marks in chosen]).astype(np.float32))
            step += 1
            pace = rate * (0.4**turn) / (1 - 0.9**step)
            for weight, mean, square, slope in zip(weights, means, squares, slopes, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weight -= pace * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return model


def _extract(model: BlockLabeller):
    """Function for mapInArrow: (id, url, html) to (id, url, text, characters)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = as_array(batch.column(2))
            for first in range(0, len(batch), 2 * PAGES_AT_ONCE):
                part = sources[first : first + 2 * PAGES_AT_ONCE].to_pylist()
                texts = ["\n\n".join(blocks) for blocks in model.main_text(part)]
                columns = [batch.column(0)[first : first + len(part)], batch.column(1)[first : first + len(part)]]
                sizes = pa.array([len(text) for text in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    return extract


def extract_main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """Main text of every page: its blocks in page order with an empty line between them.

    Reads ``page_id``, ``url`` and ``html``.  Character references are decoded and white space
    inside a block becomes one space.  Null or empty pages, and pages without main
    text, have an empty text.
    """
    sources = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"), pages["html"].alias("html"))
    return sources.mapInArrow(_extract(model), "page_id long, url string, text string, n_chars long")


def page_texts(pages: DataFrame, limit: int = TRAINING_PAGES) -> DataFrame:
    """Train on at most ``limit`` pages of the table and extract the main text of all of them."""
    sample = bounded_sample(pages.where("html is not null"), "page_id", limit).select("html").toArrow()
    return extract_main_text(pages, fit_labeller(sample["html"].to_pylist()))
