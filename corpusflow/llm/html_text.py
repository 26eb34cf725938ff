"""Main text of web pages: boosted trees judge every element, and the tree decides as a whole.

Each page is parsed into a tree of block elements and text runs.  Gradient-boosted trees give every
node the probability that it belongs to the article, from its tag, the words in its class, id and role
(and its ancestors'), its depth, its place among its siblings, and how much text and how many links its
subtree holds.  The choice that is likeliest for the page as a whole is then found from the leaves up: a
dropped element drops all below it, so no text is kept inside something that isn't.

Pages stay in their task from parsing to text: nodes leave as rows, pass the trees inside the JVM, and
are put together again in the same order, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 2000
LABEL = "data-main"

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style head title noscript template svg math iframe object canvas select option datalist textarea button audio video".split())
HEAD = set("base link meta noscript script style template title".split())
BLOCKS = {
    "main": "article main",
    "part": "div section center td th details",
    "text": "p pre blockquote figcaption dd dt summary address",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl li menu",
    "table": "table tbody thead tfoot tr caption",
    "nav": "nav",
    "edge": "header footer",
    "aside": "aside dialog",
    "form": "form fieldset legend",
    "page": "html body",
    "figure": "figure",
}
KIND = {tag: kind for kind, tags in BLOCKS.items() for tag in tags.split()}
CLOSES_PARAGRAPH = set(KIND) - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "html", "body"}
# Words of class, id and role values, by what such elements usually hold.
HINTS = {
    "main": "article main content post entry story body text prose markdown",
    "nav": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc links topbar tabs skip",
    "edge": "header footer masthead copyright legal banner bottom top site colophon",
    "side": "sidebar side aside widget related recommended trending popular more rail complementary",
    "ads": "ad ads advert adverts advertisement sponsor sponsored promo promotion outbrain taboola",
    "notice": "cookie cookies consent notice alert popup modal newsletter subscribe signup gdpr overlay paywall message",
    "comments": "comment comments reply replies respond responses discussion disqus thread reader",
    "form": "form search login register input contact",
    "share": "share sharing social follow tags tag byline author meta date",
}
HINT = {word: kind for kind, words in HINTS.items() for word in words.split()}
KINDS, HINT_KINDS = [*BLOCKS, "run"], list(HINTS)


class Page(HTMLParser):
    """Nodes of a page in document order: parent, kind, hints, label, and the pieces of its text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.kind, self.hints, self.label = [-1], ["page"], [frozenset()], [None]
        self.text: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        self.unseen: list[str] = []
        self.links = 0
        self.link_chars: dict[int, int] = {}
        self.feed(html)
        self.close()

    def _add(self, kind: str, hints: frozenset, label: str | None) -> int:
        parent = self.open[-1][1]
        self.parent.append(parent)
        self.kind.append(kind)
        self.hints.append(hints)
        self.label.append(self.label[parent] if label is None else label)
        return len(self.parent) - 1

    def _space(self) -> None:
        self.text.append((-1, " "))

    def _end_head(self) -> None:
        """A page may leave out ``</head>``; whatever can't stand in a head ends it."""
        if self.unseen == ["head"]:
            self.unseen.clear()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD:
            self._end_head()
        if self.unseen or tag in UNSEEN:
            if tag not in VOID:
                self.unseen.append(tag)
            return
        if tag in VOID:
            self._space()
            return
        if tag in CLOSES_PARAGRAPH:
            self._close("p", KIND)
        if tag in ("li", "tr", "td", "th", "dd", "dt"):
            self._close(tag, {"ul", "ol", "dl", "table", "menu"})
        node = self.open[-1][1]
        if tag in KIND:
            self._space()
            values = dict(attrs)
            words = re.findall("[a-z]+", " ".join(str(values.get(k) or "") for k in ("class", "id", "role", "aria-label")).lower())
            node = self._add(KIND[tag], frozenset(HINT[w] for w in words if w in HINT), values.get(LABEL))
        self.links += tag == "a"
        self.open.append((tag, node))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in ("svg", "math"):  # the only unseen elements that can close themselves
            self._end_head()
        else:
            self.handle_starttag(tag, attrs)

    def _close(self, tag: str, limits) -> None:
        """End the innermost open ``tag``, unless an element of ``limits`` stands between."""
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == tag:
                self.links -= sum(n == "a" for n, _ in self.open[at:])
                del self.open[at:]
                self._space()
                return
            if name in limits:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag) :]
            elif tag in ("body", "html"):
                self.unseen.clear()
        elif tag in KIND:
            self._close(tag, ())
        else:
            self._close_inline(tag)

    def _close_inline(self, tag: str) -> None:
        if any(name == tag for name, _ in self.open[1:]):
            at = max(k for k, (name, _) in enumerate(self.open) if name == tag)
            if not any(name in KIND for name, _ in self.open[at:]):
                self.links -= sum(n == "a" for n, _ in self.open[at:])
                del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if self.unseen:
            return
        node = self.open[-1][1]
        if data.isspace():
            self._space()
            return
        if self.kind[node] in ("page", "part", "main", "aside", "edge", "form", "table", "figure"):
            last = len(self.parent) - 1
            node = last if self.kind[last] == "run" and self.parent[last] == node else self._add("run", frozenset(), None)
        self.text.append((node, data))
        if self.links > 0:
            self.link_chars[node] = self.link_chars.get(node, 0) + len(data)


@lru_cache(maxsize=1 << 14)
def _flags(kind: str, hints: frozenset, above: frozenset) -> list[float]:
    """A node's yes-or-no features; pages repeat few combinations."""
    row = [float(kind == k) for k in KINDS] + [float(k in hints) for k in HINT_KINDS] + [float(k in above) for k in HINT_KINDS]
    return row + [float("<" + k in above) for k in ("nav", "edge", "aside", "form", "main", "list")]


def node_features(page: Page) -> list[list[float]]:
    """Numbers that describe every node of a page to the trees."""
    n = len(page.parent)
    chars, links, nodes, stops, children, depth, place = ([0] * n for _ in range(7))
    for node, text in page.text:
        if node >= 0:
            chars[node] += len(text)
            stops[node] += len(re.findall(r"[.,;:?!](?:\s|$)", text))
    for node, size in page.link_chars.items():
        links[node] += size
    above: list[frozenset] = [frozenset()] * n
    for i in range(1, n):
        p = page.parent[i]
        depth[i], place[i] = depth[p] + 1, children[p]
        children[p] += 1
        above[i] = above[p] | page.hints[p] | {"<" + page.kind[p]}
    for i in range(n - 1, 0, -1):
        p = page.parent[i]
        for sums in (chars, links, nodes, stops):
            sums[p] += sums[i]
        nodes[p] += 1
    total = max(1, chars[0])
    out = []
    for i in range(n):
        siblings = children[page.parent[i]] if i else 1
        row = _flags(page.kind[i], page.hints[i], above[i]) + [math.log1p(chars[i]), math.log1p(chars[i] / (nodes[i] + 1)), links[i] / max(1, chars[i]), chars[i] / total]
        row += [100 * stops[i] / max(1, chars[i]), float(depth[i]), (place[i] + 1) / siblings, math.log1p(siblings), math.log1p(nodes[i])]
        out.append(row)
    return out


def chosen(parent: list[int], keep: list[float]) -> list[bool]:
    """The likeliest consistent choice: a node is kept only if its parent is."""
    n = len(parent)
    kept = [math.log(min(max(p, 1e-6), 1 - 1e-6)) for p in keep]
    gone = [math.log(1 - min(max(p, 1e-6), 1 - 1e-6)) for p in keep]
    for i in range(n - 1, 0, -1):
        kept[parent[i]] += max(kept[i], gone[i])
        gone[parent[i]] += gone[i]
    out = [True] * n
    for i in range(1, n):
        out[i] = out[parent[i]] and kept[i] >= gone[i]
    return out


def _labelled_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html in batch.column(0).to_pylist():
            page = Page(html or "")
            keep = [label == "1" for label in page.label]
            for i in range(len(keep) - 1, 0, -1):
                keep[page.parent[i]] |= keep[i]
            yield pa.RecordBatch.from_arrays([pa.array(node_features(page), pa.list_(pa.float64())), pa.array(keep, pa.bool_()).cast(pa.float64())], ["numbers", "label"])


def train_node_trees(labelled: DataFrame):
    """Boosted trees from ``labelled(html)``: pages whose main text stands in elements with the
    attribute ``data-main="1"``, and other parts inside those in elements with ``data-main="0"``.

    At most TRAINING_PAGES pages are used.
    """
    nodes = labelled.select("html").limit(TRAINING_PAGES).mapInArrow(_labelled_nodes, "numbers array<double>, label double")
    nodes = nodes.select(array_to_vector("numbers").alias("features"), "label").cache()
    try:
        return GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=3).fit(nodes)
    finally:
        nodes.unpersist()


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of nodes; a page's first row also carries the page and its pieces of text."""
    for batch in batches:
        for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)):
            page = Page(html or "")
            blank = [None] * (len(page.parent) - 1)
            pieces = [{"node": node, "text": text} for node, text in page.text]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([page_id, *blank], batch.schema.field(0).type), pa.array([url, *blank], pa.string()), pa.array(page.parent, pa.int32()),
                    pa.array([pieces, *blank], pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))), pa.array(node_features(page), pa.list_(pa.float64())),
                ],
                ["page_id", "url", "parent", "pieces", "numbers"],
            )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page from its judged nodes, which follow each other."""

    def finished(page: list) -> pa.RecordBatch:
        (page_id, url, pieces), parent, keep = page
        kept = chosen(parent, keep)
        text = " ".join("".join(p["text"] for p in pieces if p["node"] < 0 or kept[p["node"]]).split())
        return pa.RecordBatch.from_arrays([pa.array([page_id], kind), pa.array([url], pa.string()), pa.array([text], pa.string()), pa.array([len(text)], pa.int64())], ["page_id", "url", "text", "n_chars"])

    page, kind = None, None
    for batch in batches:
        kind = batch.schema.field(0).type
        parent, keep = batch.column(2).to_pylist(), batch.column(4).to_pylist()
        for i, above in enumerate(parent):
            if above < 0:
                if page:
                    yield finished(page)
                page = [[batch.column(k)[i].as_py() for k in (0, 1, 3)], [], []]
            page[1].append(above)
            page[2].append(keep[i])
    if page:
        yield finished(page)


def extracted_text(pages: DataFrame, trees) -> DataFrame:
    """Main text of every page as ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space becomes one space, and blocks follow each other in page
    order.  A null or empty page, or one without an article, has an empty text; repeated rows get equal
    results.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    nodes = pages.select("page_id", "url", "html").mapInArrow(_nodes, f"page_id {kind}, url string, parent int, pieces array<struct<node:int,text:string>>, numbers array<double>")
    judged = trees.transform(nodes.withColumn("features", array_to_vector("numbers")))
    keep = F.get(vector_to_array("probability"), F.lit(1)).alias("keep")
    return judged.select("page_id", "url", "parent", "pieces", keep).mapInArrow(_texts, f"page_id {kind}, url string, text string, n_chars long")
