"""Main text of web pages: a minimum cut separates the article's blocks from the rest.

A page is cut into blocks of text at its block-level elements. A small classifier
says how likely a block belongs to the article, which gives the cost of either
label. Blocks that follow one another, and blocks with the same parent element,
pay for having different labels. The labels of least total cost are a minimum cut
between a source (article) and a sink (everything else), found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from functools import lru_cache
from html import unescape

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that stay inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output picture progress q ruby rb rp rt s samp small span strong "
             "strike sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
SILENT = set("script style template textarea title noscript svg math iframe object audio video canvas select datalist".split())
# An element of the first kind ends where another of its group begins.
SELF_ENDING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table tbody thead tfoot menu".split())
# Elements and words of class, id and role attributes that mark what is not the article.
OTHER_TAGS = set("nav aside footer form menu dialog button fieldset head".split())
OTHER_WORDS = set(
    "ad ads advert adverts advertisement advertising alert announcement banner billboard breadcrumb breadcrumbs byline-links complementary comment comments consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus feedback foot footer form gdpr hidden legal login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "outbrain overlay pager pagination popup privacy promo promoted promotion promotions recommended recommendations related replies reply respond responses search share sharing shoutbox side "
    "sidebar signup skyscraper social sponsor sponsored sponsors subscribe subscription taboola teaser toolbar topbar warning widget widgets".split())
ARTICLE_TAGS = {"article", "main"}
ARTICLE_WORDS = set("article articlebody body content entry main page post story text".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
NEIGHBOURS, SIBLINGS, SCALE = 0.4, 0.4, 1000
_QUOTED = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)([^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+)>""")
_PLAIN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@lru_cache(maxsize=20_000)
def _kind(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element marks the article, something else, or a header."""
    words = {w for found in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", "".join(found)).lower())}
    other = tag in OTHER_TAGS or bool(words & OTHER_WORDS) or bool(_HIDDEN.search(attributes))
    return not other and (tag in ARTICLE_TAGS or bool(words & ARTICLE_WORDS)), other, tag == "header" or "header" in words


class _Element:
    """An open block-level element, with what it and those around it say about their text."""

    __slots__ = ("article", "header", "number", "other", "tag")

    def __init__(self, tag: str, attributes: str, parent: _Element | None, number: int):
        article, other, header = _kind(tag, attributes) if tag not in ("body", "html") else (False, False, False)
        self.tag, self.number = tag, number
        self.article = article or bool(parent and parent.article)
        self.other = other or bool(parent and parent.other)
        self.header = header and not self.article or bool(parent and parent.header)


def _tags(page: str):
    """``(text before, closing, tag, attributes)`` for each tag; the last one has no tag.

    Comments and declarations are skipped, and the content of silent elements.
    """
    pattern, at, start, size, last = _QUOTED, 0, 0, len(page), page.rfind(">")
    while 0 <= (at := page.find("<", at)) < last:
        if page.startswith(("<!", "<?"), at):
            end = page.find("-->", at + 2) + 3 if page.startswith("<!--", at) else page.find(">", at) + 1
            yield page[start:at], "", "", ""
            at = start = end if end > 2 else size
            continue
        tag = pattern.match(page, at)
        if not tag and pattern is _QUOTED and (tag := _PLAIN.match(page, at)):
            pattern = _PLAIN  # a quote that never ends: from here on quotes mean nothing
        if not tag:
            at += 1
            continue
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        yield page[start:at], closing, name, attributes
        at = start = tag.end()
        if name in SILENT and not closing and not attributes.endswith("/"):
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = start = end.start() if end else size
    yield page[start:], "", "", ""


def page_blocks(page: str) -> list[tuple[str, str, int, list[float]]]:
    """Text, tag, parent's number and features of each block of a page, in page order."""
    blocks, words, links, raw = [], [], 0, 0
    stack = [_Element("html", "", None, 0)]
    count, link = 0, False

    def close_block():
        nonlocal words, links, raw
        text = " ".join("".join(words).split())
        if text:
            element = stack[-1]
            parent = stack[-2] if len(stack) > 1 and element.tag in ("p", "li", "td", "th", "dt", "dd", *HEADINGS) else element
            blocks.append((text, element.tag, parent.number, _features(text, element, links / max(raw, 1))))
        words, links, raw = [], 0, 0

    for text, closing, tag, attributes in _tags(page):
        if text:
            words.append(unescape(text) if "&" in text else text)
            raw += len(text)
            links += len(text) if link else 0
        if tag == "a":
            link = not closing
        if tag == "br":
            words.append(" ")
        if not tag or tag in INLINE:
            continue
        close_block()
        link = False
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
        else:
            if stack[-1].tag in ("p", *HEADINGS):
                stack.pop()
            for k in range(len(stack) - 1, 0, -1) if tag in SELF_ENDING else ():
                if stack[k].tag in SCOPES:
                    break
                if stack[k].tag in SELF_ENDING[tag]:
                    del stack[k:]
                    break
            if tag not in VOID:
                count += 1
                stack.append(_Element(tag, attributes, stack[-1], count))
    close_block()
    return blocks


def _features(text: str, element: _Element, linked: float) -> list[float]:
    words = text.count(" ") + 1
    return [1.0, element.article, element.other, element.header, linked, min(np.log1p(words), 5.0), text[-1] in ".!?:;\"'”»…", element.tag in HEADINGS, element.tag == "p", element.tag == "li"]


# Made-up pages to learn from: blocks of the article begin with "+", all others with "-".
_LONG = "the river rises in the hills and runs past three small towns before it meets the sea, where boats wait for the tide to turn."
_PAGES = [
    f"<body><header><h1>-Daily News</h1><p>-News from everywhere.</p></header><nav><ul><li><a href=x>-Home</a><li><a href=y>-Sport and weather</a></ul></nav><article><h1>+A river</h1><p>+{_LONG}"
    f"<p>+Short.<p>+{_LONG}<ul><li>+One<li><a href=z>+Two boats</a></ul><aside>-Read this too: {_LONG}</aside></article><footer><p>-All rights reserved.</p></footer>",
    f"<body><div id=menu><a href=x>-Start</a> <a href=y>more</a></div><div class=content><h2>+River news</h2><p>+{_LONG}<div class=ad>-Buy a boat. Now cheaper than ever.</div><p>+It rains.<p>+{_LONG}</div>"
    f"<div class=comments><h3>-Comments</h3><p>-{_LONG}<p>-Nice.</div><div class=footer>-Imprint</div>",
    f"<body><h1>+The river</h1><p>+{_LONG}<p>+{_LONG}<p>+It ends here.<p><a href=x>-Next page</a><ul><li><a href=x>-Imprint</a><li><a href=x>-Contact us</a></ul>",
    f"<body><div class=cookie-notice><p>-We use cookies. {_LONG}<button>-Accept</button></div><main><h1>+Rivers</h1><div><p>+{_LONG}<blockquote>+{_LONG}</blockquote><p>+Why?</div><form><p>-Your name<p>-{_LONG}</form>"
    f"<section class=related><h2>-More</h2><p>-{_LONG}</section></main><div class=sidebar><p>-{_LONG}</div>",
    f"<body><table><tr><td><a href=x>-Home</a><td>+{_LONG} {_LONG}<tr><td><a href=x>-Links</a><td>+{_LONG}</table>",
    "<body><p>+Hello.", f"<body>+{_LONG}", "<body><div>+A word",
    f"<body><div class=header><a href=x>-Logo</a><p>-Welcome to our site.</div><article><header><h1>+Boats</h1><p>+By a writer.</header><p>+{_LONG}<p>+No<footer>-Posted in boats.</footer></article>",
]


@lru_cache(maxsize=1)
def block_weights() -> np.ndarray:
    """Weights of the logistic classifier, learned from the made-up pages."""
    blocks = [(text[0] == "+", features) for page in _PAGES for text, _, _, features in page_blocks(page)]
    good = np.array([g for g, _ in blocks], float)
    x = np.array([f for _, f in blocks], float)
    weights = np.zeros(x.shape[1])
    for _ in range(4000):
        weights += 0.1 * (x.T @ (good - 1 / (1 + np.exp(-x @ weights))) / len(x) - 1e-3 * weights)
    return weights


def minimum_cut(gain: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the source's side of a cheapest cut.

    ``gain`` is what a node loses by leaving that side, or wins if negative;
    ``edges`` are (node, node, cost of parting them). Of equally cheap cuts the one
    that leaves most nodes on the source's side is taken.
    """
    near: list[list[list]] = [[] for _ in gain]  # (other end, capacity there, index of the way back)
    for a, b, cost in edges:
        near[a].append([b, cost, len(near[b])])
        near[b].append([a, cost, len(near[a]) - 1])
    gain, side = list(gain), [None] * len(gain)
    pull = [sum(e[1] for e in ways) for ways in near]
    settled = deque(k for k in range(len(gain)) if abs(gain[k]) > pull[k])
    while settled:  # a node that no neighbours can win over keeps its side, and pulls them to it
        k = settled.popleft()
        if side[k] is None:
            side[k] = gain[k] > 0
            for other, cost, _ in near[k]:
                if side[other] is None:
                    gain[other] += cost if side[k] else -cost
                    pull[other] -= cost
                    if abs(gain[other]) > pull[other]:
                        settled.append(other)
    open_nodes = [k for k in range(len(gain)) if side[k] is None]
    while True:  # each round sends flow along all shortest ways
        far = {k: 1 for k in open_nodes if gain[k] < 0}  # steps to the sink
        queue = deque(far)
        while queue:
            k = queue.popleft()
            for other, _, back in near[k]:
                if side[other] is None and other not in far and near[other][back][1] > 0:
                    far[other] = far[k] + 1
                    queue.append(other)
        starts = [k for k in open_nodes if gain[k] > 0 and k in far]
        if not starts:
            break
        tried = dict.fromkeys(far, 0)
        for start in starts:
            path, at = [], start
            while gain[start] > 0:
                if gain[at] < 0 and far[at] == 1:
                    flow = min([gain[start], -gain[at], *[e[1] for e in path]])
                    gain[start] -= flow
                    gain[at] += flow
                    for e in path:
                        e[1] -= flow
                        near[e[0]][e[2]][1] += flow
                    path, at = [], start
                    continue
                while tried[at] < len(near[at]):
                    e = near[at][tried[at]]
                    if e[1] > 0 and side[e[0]] is None and far.get(e[0]) == far[at] - 1:
                        break
                    tried[at] += 1
                if tried[at] < len(near[at]):
                    path.append(e)
                    at = e[0]
                elif path:
                    last = path.pop()
                    at = near[last[0]][last[2]][0]
                    tried[at] += 1
                else:
                    break
    return [k not in far if side[k] is None else side[k] for k in range(len(gain))]


def main_text(page: str | None, weights: np.ndarray) -> str:
    """Article text of one page, a line for each block."""
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    gain = [int(x) for x in np.round(SCALE * (np.array([b[3] for b in blocks], float) @ weights))]
    edges, last = [(k, k + 1, int(SCALE * NEIGHBOURS)) for k in range(len(blocks) - 1)], {}
    for k, (_, _, parent, _) in enumerate(blocks):
        if parent in last:
            edges.append((last[parent], k, int(SCALE * SIBLINGS)))
        last[parent] = k
    return "\n".join(b[0] for b, stays in zip(blocks, minimum_cut(gain, edges), strict=True) if stays)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``text``: the article of each whole page, without the rest.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and code
    go. Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line ends. Pages that are null or have no
    article get an empty text; a column of that name is replaced.
    """
    weights = block_weights()

    @F.pandas_udf("string")
    def extract(column):
        return column.map(lambda page: main_text(page, weights))

    return pages.withColumn("text", extract(F.coalesce(html, F.lit(""))))
