"""Main text of web pages by tree scoring.

Paragraphs give points for length and commas to all containers above them, discounted by the
share of link text. The best container is kept together with everything beside it and beside the
containers around it that reads like text, so sections stay however deep they are wrapped; page
furniture (menus, adverts, comments, ...) is taken out beforehand by tag and class. A class
alone never takes out an element that holds the article or most of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that sit inside a block of text; every other element begins a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
#: What a page's head may hold; anything else begins the body, whether the head is closed or not.
HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())
#: Elements that never hold main text.
DROPPED = frozenset(
    "script style head title nav footer aside button select textarea noscript template iframe object svg "
    "canvas audio video menu dialog input".split())
#: Words of class, id and role names that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion cookie "
    "cookies consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup comment "
    "comments disqus respond replies sidebar side menu nav navbar navigation breadcrumb breadcrumbs footer "
    "header masthead topbar toolbar share sharing social related recommended widget pagination pager search "
    "login complementary contentinfo".split())
#: Whole names of what readers add to a page; it can be longer than the page's own text. A name such as
#: "no-comments" tells about a wrapper instead.
DISCUSSION = re.compile(
    r"(?!(?:has|no|with|without|show|hide)[-_])(?:[a-z0-9]+[-_])*comments?(?:[-_]?(?:area|block|box|list|section|thread|wrap|wrapper))?"
    r"|disqus_thread|respond|replies")
#: Names that an article's own heading may carry.
OWN_HEADING = frozenset({"header"})
ARTICLE = frozenset({"article", "main"})
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th tr tbody table ul ol dl figcaption".split())
#: What a start tag closes when it is still open: an element and the containers that shield it.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
SHIELDS_P = frozenset("article aside body button div section td th table li dd blockquote main".split())
#: Parts of the page beside the best container with a smaller share of link text than this are kept.
MAX_LINK_SHARE = 0.5
#: An element with a larger share of the text outside links holds most of it; a long advert on a
#: short page has less.
MOST = 2 / 3
#: Characters outside links that a form without an article has at least when it wraps a page.
FORM_TEXT = 60
CELLS = frozenset({"td", "th"})
#: Begins a tag, a comment or a declaration.
MARKUP = re.compile("<[a-zA-Z/!?]")


class _Node:
    __slots__ = ("tag", "parent", "dropped", "in_article", "scope", "named", "discussion", "prose", "articles", "clear",
                 "score", "chars", "links", "kept")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool, in_article: bool):
        self.tag, self.parent, self.dropped, self.in_article = tag, parent, dropped, in_article
        #: The closest article or wrapper, itself included, or else the root.
        self.scope = self
        self.named = self.discussion = self.kept = False
        #: Characters outside links, article elements, and those of them outside named elements.
        self.prose = self.articles = self.clear = 0
        self.score, self.chars, self.links = 0.0, 0, 0


class _Tree(HTMLParser):
    """Builds the element tree and its text blocks, both in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("", None, False, False)
        self.nodes = [self.root]
        #: Each block is a list of its pieces: the element, its text and whether that is in a link.
        self.found: list[list[tuple[_Node, str, bool]]] = []
        self.pieces: list[tuple[_Node, str, bool]] = []
        #: How many elements of each tag are open.
        self.depth: Counter[str] = Counter()

    def end_block(self) -> None:
        if self.pieces:
            self.found.append(self.pieces)
            self.pieces = []

    def blocks(self) -> list[tuple[_Node, str, int]]:
        """The blocks outside dropped elements: element, text and characters in links."""
        blocks = []
        for pieces in self.found:
            pieces = [p for p in pieces if not p[0].dropped]
            text = " ".join("".join([p[1] for p in pieces]).split())
            if text:
                owner = pieces[0][0]
                while owner.tag in INLINE:
                    owner = owner.parent
                blocks.append((owner, text, sum(len(p[1].strip()) for p in pieces if p[2])))
        return blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.depth["head"] and tag not in HEAD_CONTENT:
            self.handle_endtag("head")
        if tag in INLINE:
            if tag == "br":
                self.pieces.append((self.at, " ", False))
            elif tag not in VOID and (tag == "a" or attrs):
                self.open(tag, attrs)
            return
        self.end_block()
        if tag in VOID:
            return
        closed, shields = CLOSES.get(tag, ({"p"}, SHIELDS_P))
        self.close_open(closed, shields)
        self.open(tag, attrs)

    def open(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        up = self.at
        dropped = up.dropped or tag in DROPPED or (tag == "header" and not up.in_article)
        self.at = node = _Node(tag, up, dropped, up.in_article or tag in ARTICLE)
        node.named = tag == "form" and not dropped  # some sites wrap the whole page in one
        if not dropped and attrs and tag not in ARTICLE and tag not in ("html", "body"):
            names = {n for k, v in attrs if v and k in ("class", "id", "role") for n in v.lower().split()}
            words = {w for n in names for w in re.split(r"[^a-z0-9]+", n)}
            node.named |= bool(words & (FURNITURE - OWN_HEADING if up.in_article else FURNITURE))
            node.discussion = any(map(DISCUSSION.fullmatch, names))
            node.dropped = any(k == "hidden" for k, _ in attrs)
        self.nodes.append(self.at)
        self.depth[tag] += 1

    def close_open(self, tags: set[str], shields: set[str] | frozenset[str]) -> None:
        node = self.at if any(self.depth[t] for t in tags) else self.root
        while node is not self.root and node.tag not in tags:
            if node.tag in shields:
                return
            node = node.parent
        if node is not self.root:
            self.leave(node)

    def leave(self, node: _Node) -> None:
        while self.at is not node.parent:
            self.depth[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        node = self.at if self.depth[tag] else self.root
        while node is not self.root and node.tag != tag:
            if tag in INLINE and node.tag not in INLINE:
                return
            node = node.parent
        if node is not self.root:
            self.leave(node)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self.handle_endtag("head")
        if not self.at.dropped:
            self.pieces.append((self.at, data, self.depth["a"] > 0))


def _wraps_text(node: _Node, scope: _Node) -> bool:
    """Whether an element named like furniture holds an article or most of the text of ``scope``."""
    alone = scope.clear == (scope.tag in ARTICLE)  # no other article stands outside named elements
    most = node.prose > MOST * scope.prose
    if node.discussion or node.tag == "form" and not node.articles and node.prose < FORM_TEXT:
        return False
    return most and alone or node.articles > 0 and (most or alone or not node.parent.in_article)


def _drop_furniture(tree: _Tree) -> None:
    """Drops the elements that are named like furniture, with all they hold.

    A name can also tell what a wrapper has inside ("has-sidebar"). So an element stays for the
    tree score to judge when it holds an article or most of the text outside links. Discussions
    go even if they are longer than the text. Where nothing would be left, names don't count.
    """
    for pieces in tree.found:
        for node, data, linked in pieces:
            if not linked:
                node.prose += len(data.strip())
    for node in reversed(tree.nodes[1:]):
        if node.tag in ARTICLE and node.prose and not node.dropped:
            node.articles, node.clear = node.articles + 1, node.clear + 1
        if not node.discussion:
            node.parent.prose += node.prose
            node.parent.articles += node.articles
            node.parent.clear += 0 if node.named else node.clear
    dropped = []
    for node in tree.nodes[1:]:
        up = node.parent
        if not node.dropped and (up.dropped or node.named and not _wraps_text(node, up.scope)):
            node.dropped = True
            dropped.append(node)
        elif not node.named and node.tag not in ARTICLE:
            node.scope = up.scope
    if dropped and not any(data.strip() and not node.dropped for pieces in tree.found for node, data, _ in pieces):
        for node in dropped:
            node.dropped = node.tag == "form" or node.parent.dropped


def _best_container(tree: _Tree, blocks: list[tuple[_Node, str, int]]) -> _Node:
    for owner, text, links in blocks:
        owner.chars += len(text)
        owner.links += links
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        node = owner
        while node.tag in PARAGRAPHS and node.parent is not None:
            node = node.parent
        node.score += points
    for node in reversed(tree.nodes[1:]):
        node.parent.score += node.score / 2
        node.parent.chars += node.chars
        node.parent.links += node.links
    best = max(tree.nodes, key=lambda n: n.score * (1 - n.links / n.chars) if n.chars else -1.0)
    # Text inside an article element belongs to the whole of that element.
    node = best
    while node is not None:
        if node.tag in ARTICLE:
            best = node
        node = node.parent
    return best


def extract_main_text(html: str | None) -> str:
    """Main text of a page: blocks in page order joined by a newline, white space inside a
    block as single spaces, character references decoded. Empty for NULL or text-free pages."""
    tree = _Tree()
    tree.feed(_without_cut_tag(html or ""))
    tree.close()
    tree.end_block()
    _drop_furniture(tree)
    blocks = tree.blocks()
    if not blocks:
        return ""
    best = _best_container(tree, blocks)
    best.kept = True
    around, node = set(), best.parent
    while node is not None and best.tag not in ARTICLE:
        around.add(node)
        node = node.parent
    layouts = {_table_of(n) for n in tree.nodes if n.tag in CELLS and n.prose > MOST * tree.root.prose}
    for node in tree.nodes[1:]:
        reads_like_text = node.links < MAX_LINK_SHARE * node.chars
        if node.parent.kept:
            # In a table that lays out the page, a cell of links is a menu.
            node.kept = reads_like_text or node.tag not in CELLS or _table_of(node) not in layouts
        elif node.parent in around and node not in around or best.tag in ARTICLE and node.tag in ARTICLE and node.parent is best.parent:
            node.kept |= reads_like_text  # articles side by side belong together
    return "\n".join(text for owner, text, links in blocks
                     if owner.kept or (owner in around and links < MAX_LINK_SHARE * len(text)))


def _without_cut_tag(html: str) -> str:
    """The page up to a tag that never ends."""
    end = html.rfind(">") + 1
    cut = MARKUP.search(html, end)
    return html[:cut.start()] if cut else html


def _table_of(node: _Node) -> _Node:
    while node.tag != "table" and node.parent is not None:
        node = node.parent
    return node


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` and its number of code points ``n_chars``.

    NULL and empty pages give an empty text; repeated rows are extracted separately and other
    input columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=[id_col, url_col, "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col, html_col).mapInArrow(
        extract, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long")
