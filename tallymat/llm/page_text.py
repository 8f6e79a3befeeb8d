"""The main text of web pages.

A page is read as a sequence of blocks, each with the elements it stands in.  A
bidirectional LSTM sees hashed vectors of each block's element path and words, how much of it
is links, how much of the page its container holds, and the blocks before and after it, and
says which belong to the article.

It is trained on pages composed from the text of up to ``SAMPLE_PAGES`` pages of the
input: their blocks are put into articles and into what surrounds them, so the label of
each block is known.  Part of these pages carry the element and class names that sites use, part
carry none, so that pages with names never met are judged by their shape.
"""

from __future__ import annotations

import html
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymat.llm.block_labeller import label, train
from tallymat.llm.store import small_batches

# Pages whose text the labeller's training pages are composed from, and how many are composed.
SAMPLE_PAGES = 200
# How much of each of these pages is taken: its first blocks, and the first characters of a block.
SAMPLE_BLOCKS, SAMPLE_CHARACTERS = 40, 1000
TRAINING_PAGES = 1000
PATH_SIZE, WORDS_SIZE, SHAPE_SIZE = 96, 8, 5

_START = re.compile(r"<(?=/?[a-zA-Z]|[!?])")
_TAG, _TAG_WITH_OPEN_QUOTE = (
    re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({inside})>", re.S)
    for inside in (r"""(?:[^>"']+|"[^"]*"|'[^']*')*+""", "[^>]*")
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is never shown as text.
_HIDDEN = {"script", "style", "template", "noscript", "title", "textarea", "iframe", "svg", "object"}
# Hidden elements that hold plain characters: nothing but their own closing tag ends them.
_RAW = {"script", "style", "noscript", "title", "textarea", "iframe"}
_SCRIPT_MARK = re.compile(r"<!--|-->|<(/?)script(?=[\s/>])", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a line of text; all others begin and end blocks.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Where an element that closes itself ends: a new one, or another block for a paragraph.
_SCOPES = {"article", "main", "section", "div", "body", "table", "ul", "ol", "aside", "nav", "header", "footer", "form", "blockquote"}

_ARTICLE = ["article", "main", "article.post", "div.article-body", "div.content", "div.entry-content", "div.story", "section.post-text", "main#content", "div#main"]
_AROUND = [
    "nav", "header", "footer", "aside", "form", "div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner", "div.sponsored", "div.promo",
    "div.menu", "ul.menu", "div.navbar", "div.breadcrumbs", "div.header", "div#header", "div.footer", "div#footer", "div.sidebar", "div#sidebar",
    "div.widget", "div.related", "div.cookie-notice", "div.notice", "div.popup", "div.consent", "div.newsletter", "div.subscribe", "div.login",
    "div.search", "div.share", "div.social", "div.comments", "section.comments", "div#comments", "ol.comment-list", "div.comment", "div.reply", "div.copyright",
]
# Names that tell something about a block; all others are passed over.
_TELLING = {t for name in (*_ARTICLE, *_AROUND) for t in re.findall(r"[a-z]+", name)} - {"div"} | {"h1", "h2", "h3", "ul", "ol", "li", "table", "blockquote"}
# Elements that structure the text of the container they stand in.
_TEXTUAL = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "figure", "figcaption", "table", "tbody", "thead", "tr", "td", "th"}


def _raw_end(page: str, name: str, at: int) -> int:
    """Where the closing tag of raw element ``name`` begins, whose content begins at ``at``; -1 if there is none."""
    if name != "script":
        found = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
        return found.start() if found else -1
    # A script that a comment inside a script writes has a closing tag of its own.
    comment = inner = False
    for mark in _SCRIPT_MARK.finditer(page, at):
        if mark[1] is None:
            comment, inner = mark[0] == "<!--" or comment and mark[0] != "-->", inner and mark[0] != "-->"
        elif not mark[1]:
            inner = comment
        elif inner:
            inner = False
        else:
            return mark.start()
    return -1


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Each block of text with the elements around it, outermost first, named like ``div.menu``."""
    return read_page(page)[0]


def read_page(page: str) -> tuple[list[tuple[tuple[str, ...], str]], np.ndarray]:
    """The blocks of ``page_blocks``, and the shape of the page around each (see ``_shapes``)."""
    blocks, path, parts, at, hidden = [], [], [], 0, None
    # Numbers of the open elements and of those around each block, and characters of links.
    open_elements, around, elements, linked, in_link, links = [], [], 0, 0, False, []

    def add(text: str):
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    def finish():
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append((tuple(path), text))
            around.append(tuple(open_elements))
            links.append(min(linked / len(text), 1))
        parts.clear()
        linked = 0

    def close(k: int):
        del path[k:], open_elements[k:]

    pattern, seen = _TAG, 0
    while start := _START.search(page, seen):
        tag = pattern.match(page, start.start())
        if tag is None and pattern is _TAG:
            # A quote stays open up to the page's end, so from here on quotes don't count.
            pattern = _TAG_WITH_OPEN_QUOTE
            tag = pattern.match(page, start.start())
        if tag is None:
            # No tag ends after this place; only a comment can still hide text.
            comment = page.find("<!--", start.start())
            page = page if comment < 0 else page[:comment]
            break
        if hidden is None:
            add(page[at : tag.start()])
        at = seen = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if hidden is not None:
            if closing and name == hidden:
                hidden = None
            elif not closing and name in ("script", "style") and not tag[3].endswith("/"):
                at = seen = max(at, _raw_end(page, name, at))
            continue
        if name == "a":
            in_link = not closing
        if name not in _INLINE:
            finish()
        if closing:
            for k in range(len(path) - 1, -1, -1):
                if path[k].partition(".")[0] == name:
                    close(k)
                    break
        elif name in _HIDDEN:
            hidden = name
            if name in _RAW:
                at = seen = end if (end := _raw_end(page, name, at)) >= 0 else len(page)
        elif name not in _VOID and name not in _INLINE:
            for k in range(len(path) - 1, -1, -1):
                outer = path[k].partition(".")[0]
                if outer == "p" or outer == name == "li":
                    close(k)
                if outer in _SCOPES:
                    break
            names = " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(tag[3]))
            path.append(".".join([name, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())]))
            elements += 1
            open_elements.append(elements)
    if hidden is None:
        add(page[at:])
    finish()
    return blocks, _shapes(blocks, around, links)


def _shapes(blocks: list[tuple[tuple[str, ...], str]], around: list[tuple[int, ...]], links: list[float]) -> np.ndarray:
    """For each block: how much of it is links, the share of the page's words that stand in its container and in the
    one around that, whether no container holds more, and whether the block before stands in the same one.
    """
    words = np.array([len(text.split()) for _, text in blocks], float)
    inner, outer, held, below = [], [], {}, {}
    for (path, _), numbers, n in zip(blocks, around, words):
        # The page itself is container 0.
        kinds = [element.partition(".")[0] for element in path]
        some = [0, *(k for k, kind in zip(numbers, kinds) if kind not in _TEXTUAL and kind not in ("html", "body"))]
        inner.append(some[-1])
        outer.append(some[-2] if len(some) > 2 else -1)
        held[some[-1]] = held.get(some[-1], 0) + n
        for k in some[1:]:
            below[k] = below.get(k, 0) + n
    found = np.zeros((len(blocks), SHAPE_SIZE))
    most, total = max(held.values(), default=0), max(words.sum(), 1)
    for k, row in enumerate(found):
        own = held[inner[k]]
        row[:] = links[k], own / total, below.get(outer[k], own) / total, own == most, k > 0 and inner[k] == inner[k - 1]
    return found


def _place(token: str, size: int) -> tuple[int, float]:
    code = zlib.crc32(token.encode())
    return code % size, 1.0 if code >> 31 else -1.0


@lru_cache(maxsize=10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    found = np.zeros(PATH_SIZE)
    for token in {t for element in path for t in element.split(".")} & _TELLING:
        at, sign = _place(token, PATH_SIZE)
        found[at] += sign
    return found


def block_vectors(blocks: list[tuple[tuple[str, ...], str]], shapes: np.ndarray | None = None) -> np.ndarray:
    """What the labeller reads of each block: hashed element path, hashed words, length, full stops and shape."""
    found = np.zeros((len(blocks), PATH_SIZE + WORDS_SIZE + 2 + SHAPE_SIZE))
    for row, (path, text) in zip(found, blocks):
        row[:PATH_SIZE] = _path_vector(path)
        words = text.lower().split()
        for word in words:
            at, sign = _place(word, WORDS_SIZE)
            row[PATH_SIZE + at] += sign
        row[PATH_SIZE : PATH_SIZE + WORDS_SIZE] *= 0.8 / max(len(words), 8)
        row[PATH_SIZE + WORDS_SIZE :][:2] = np.log1p(len(words)) / 5, text[-1] in ".!?"
    if shapes is not None:
        found[:, -SHAPE_SIZE:] = shapes
    return found


class _Composer:
    """Writes pages whose blocks are known to belong to the article or not."""

    def __init__(self, texts: list[str], seed: int = 1):
        self.random = np.random.default_rng(seed)
        self.texts = texts
        self.long = [t for t in texts if len(t.split()) >= 12] or texts

    def pick(self, some: list):
        return some[self.random.integers(len(some))]

    def up_to(self, most: int) -> int:
        return int(self.random.integers(1, most + 1))

    def element(self, names: list[str], inside: str) -> str:
        """``inside`` in an element of ``names``, or in a nameless one."""
        if self.random.random() < self.nameless:
            kind = self.pick(["div", "div", "section"])
            return f"<{kind}>{inside}</{kind}>"
        name = self.pick(names)
        kind, mark, value = re.fullmatch(r"(\w+)([.#]?)(.*)", name).groups()
        return f'<{kind} {"id" if mark == "#" else "class"}="{value}">{inside}</{kind}>'

    def block(self, kind: str, text: str, main: bool, link: bool = False) -> str:
        self.truth.append(main)
        text = html.escape(text)
        return f"<{kind}><a>{text}</a></{kind}>" if link else f"<{kind}>{text}</{kind}>"

    def some_words(self, most: int) -> str:
        return " ".join(self.pick(self.texts).split()[: self.up_to(most)])

    def around(self) -> str:
        """A menu, notice, list of teasers, comments, or any text under a telling name."""
        what = self.random.random()
        if what < 0.25:
            inside = "<ul>" + "".join(self.block("li", self.some_words(4), False, True) for _ in range(self.up_to(8))) + "</ul>"
        elif what < 0.5:
            inside = "".join(self.block(self.pick(["p", "span", "h2"]) if k == 0 else "p", self.some_words(15), False) for k in range(self.up_to(2)))
        elif what < 0.65:
            inside = "".join(self.block(self.pick(["p", "h3"]), self.some_words(12), False, True) for _ in range(self.up_to(5)))
        elif what < 0.85 or self.nameless:
            return self.comments()
        else:
            inside = "".join(self.block(self.pick(["p", "h2"]), self.pick(self.texts), False) for _ in range(self.up_to(6)))
        return self.element(_AROUND, inside)

    def comments(self) -> str:
        apart, author = self.random.random() < 0.7, self.random.random() < 0.5
        inside = self.block("h3", self.some_words(3), False) if self.random.random() < 0.4 else ""
        for _ in range(self.up_to(6)):
            one = self.block("div", self.some_words(2), False) if author else ""
            one += self.block("p", " ".join(self.pick(self.long).split()[: self.random.integers(3, 40)]), False)
            inside += f"<div>{one}</div>" if apart else one
        return self.element(_AROUND, inside)

    def article(self) -> str:
        inside = self.block(self.pick(["h1", "h1", "h2"]), self.some_words(12), True) if self.random.random() < 0.8 else ""
        for k in range(self.up_to(3)):
            if k and self.random.random() < 0.6:
                inside += self.element(_AROUND, self.block("p", self.some_words(10), False))
            for _ in range(self.random.integers(2, 8)):
                kind = self.pick(["p", "p", "p", "p", "p", "h2", "li", "blockquote"])
                text = self.some_words(8) if kind == "h2" else self.pick(self.long if self.nameless else self.texts)
                inside += self.block(kind, text, True)
        return self.element(_ARTICLE, inside)

    def page(self) -> tuple[str, list[bool]]:
        """A page and, for each of its blocks, whether it is main text."""
        self.truth: list[bool] = []
        # The share of elements without a telling name.
        self.nameless = self.pick([0.0, 0.0, 0.3, 1.0, 1.0])
        some = lambda least: "".join(self.around() for _ in range(self.random.integers(least, 4)))
        # Pages without an article have telling names: by shape alone, their largest part could be one.
        page = some(1) if not self.nameless and self.random.random() < 0.3 else some(0) + self.article() + some(0)
        return f"<body>{f'<div>{page}</div>' if self.random.random() < 0.3 else page}</body>", self.truth


def training_pages(texts: list[str], pages: int = TRAINING_PAGES) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """What the labeller reads of composed pages, and the label of each of their blocks (1: main text)."""
    composer = _Composer(texts)
    vectors, labels = [], []
    for _ in range(pages):
        page, truth = composer.page()
        vectors.append(block_vectors(*read_page(page)))
        labels.append(np.array(truth, float))
    return vectors, labels


def learn_labeller(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, np.ndarray]:
    """Weights trained on pages composed from the text of up to ``sample_pages`` rows of ``pages`` (page_id, html)."""
    small_batches(pages.sparkSession)

    @F.arrow_udf("array<string>")
    def texts(found: pa.Array) -> pa.Array:
        return pa.array([[text[:SAMPLE_CHARACTERS] for _, text in page_blocks(p.as_py() or "")][:SAMPLE_BLOCKS] for p in found], pa.list_(pa.string()))

    chosen = pages.select("page_id").filter("page_id is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)
    sample = pages.join(F.broadcast(chosen), "page_id", "left_semi").select("page_id", texts("html").alias("texts"))
    found = sorted((r["page_id"], r["texts"]) for r in sample.collect())
    return train(*training_pages([t for _, some in found for t in some] or ["text"]))


def extract_text(pages: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """Add (or replace) ``text``: the main text of column ``html``, its blocks joined by spaces in page order.

    Null and empty pages, and pages without main text, get an empty text.
    """
    small_batches(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("string")
    def main_text(found: pa.Array) -> pa.Array:
        texts = [""] * len(found)
        held: list[tuple[int, list, np.ndarray]] = []

        def finish():
            # Pages of similar length are labelled together.
            held.sort(key=lambda x: len(x[1]))
            while held:
                group = [held.pop()]
                while held and len(held[-1][1]) * 2 >= len(group[0][1]) and (len(group) + 1) * len(group[0][1]) <= 20_000:
                    group.append(held.pop())
                for (k, blocks, _), chance in zip(group, label([v for _, _, v in group], shared.value)):
                    texts[k] = " ".join(text for (_, text), c in zip(blocks, chance) if c >= 0.5)

        for k, page in enumerate(found):
            blocks, shapes = read_page(page.as_py() or "")
            if blocks:
                held.append((k, blocks, block_vectors(blocks, shapes)))
            if len(held) == 500:
                finish()
        finish()
        return pa.array(texts, pa.string())

    return pages.withColumn("text", main_text(F.col("html")))
