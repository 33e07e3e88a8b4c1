"""The main text of web pages: blocks labelled content or boilerplate by a minimum cut."""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ordercast.llm.common import add_columns

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
_HINTS = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is never shown as text.
_UNSEEN = frozenset("head title script style noscript template svg iframe object canvas".split())
_RAW = frozenset("script style title textarea noscript iframe template svg".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
                    "samp small span strike strong sub sup time tt u var wbr br td th".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that an opening tag of the same kind closes, and where the search for them stops.
_REOPENED = {"p": (), "li": ("ul", "ol"), "dd": ("dl",), "dt": ("dl",), "tr": ("table",),
             "td": ("table",), "th": ("table",), "option": ("select",)}
#: How much an enclosing element speaks for content.
_ELEMENTS = {"article": 2.0, "main": 1.5, "nav": -6.0, "footer": -6.0, "aside": -6.0, "form": -6.0,
             "menu": -6.0, "header": -2.5, "button": -6.0, "select": -6.0, "textarea": -6.0,
             "dialog": -6.0, "ul": -0.3, "p": 0.5, "h1": 1.0, "h2": 0.7, "h3": 0.5, "blockquote": 0.5}
#: Words in class, id and role that mark boilerplate.
_BOILERPLATE = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|adsense|banner|promo(?:tion)?|sponsor(?:ed|s)?|cookies?|"
    r"consent|gdpr|notice|alert|comments?|disqus|replies|respond|sidebar|side|menu|nav(?:igation|bar)?|"
    r"breadcrumbs?|footer|masthead|header|share|sharing|social|related|recommended|subscribe|newsletter|"
    r"popup|modal|overlay|widget|pagination|pager|toolbar|copyright|login|signup|search)(?![a-z])", re.I)
#: Those that name what readers wrote.
_READERS = re.compile(r"(?<![a-z])(?:comments?|disqus|replies|respond)(?![a-z])", re.I)
_AGAINST = 6.0
_SPACE = re.compile(r"\s+")


@dataclass
class Element:
    """An element of the page; its parent comes before it in the list of elements."""

    tag: str
    parent: int
    depth: int          # block-level elements around its text, its own included
    hint: str = ""      # the class, id and role, if they speak of boilerplate
    unseen: bool = False
    letters: int = 0    # of the text in it
    titled: bool = False  # whether it holds the page's heading, article or main part
    weight: float = 0.0


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    element: int
    linked: float       # share of the text in links
    shared: int         # block-level elements it has in common with the block before
    links: dict[int, float] = field(default_factory=dict)


def blocks(page: str) -> tuple[list[Block], list[Element]]:
    """The visible blocks of a page in page order; unclosed and stray tags are forgiven."""
    found: list[Block] = []
    elements = [Element("", 0, 0)]
    stack, opened = [0], Counter()
    parts: list[str] = []
    linked, shared = 0, 0

    def text(raw: str) -> None:
        nonlocal linked
        if raw and not elements[stack[-1]].unseen:
            parts.append(html.unescape(raw) if "&" in raw else raw)
            if any(elements[e].tag == "a" for e in stack[-3:]):
                linked += len(parts[-1])

    def flush() -> None:
        nonlocal linked, shared
        words = _SPACE.sub(" ", "".join(parts)).strip()
        if words:
            found.append(Block(words, stack[-1], min(1.0, linked / len(words)), shared))
            shared = elements[stack[-1]].depth
        parts.clear()
        linked = 0

    def close(place: int) -> None:
        nonlocal shared
        for element in stack[place:]:
            opened[elements[element].tag] -= 1
        del stack[place:]
        shared = min(shared, elements[stack[-1]].depth)

    at = 0
    while match := _TOKEN.search(page, at):
        text(page[at:match.start()])
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if tag not in _INLINE:
            flush()
        elif tag in ("br", "td", "th"):
            text(" ")
        if match["end"]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag))
            continue
        if tag in _REOPENED and opened[tag]:
            for i in range(len(stack) - 1, 0, -1):
                around = elements[stack[i]].tag
                if around == tag:
                    close(i)
                    break
                if around in _REOPENED[tag] or (tag == "p" and around not in _INLINE):
                    break
        if tag in _VOID:
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        hints = " ".join(_HINTS.findall(match["rest"])) if tag not in ("html", "body", "a") else ""
        parent = elements[stack[-1]]
        elements.append(Element(tag, stack[-1], parent.depth + (tag not in _INLINE),
                                hints if _BOILERPLATE.search(hints) else "",
                                parent.unseen or tag in _UNSEEN))
        stack.append(len(elements) - 1)
        opened[tag] += 1
    text(page[at:])
    flush()
    return found, elements


def weigh(found: list[Block], elements: list[Element]) -> None:
    """How much each element speaks for content, with all that is around it.

    Words for boilerplate do not count on an element that holds most of the page's text:
    ``has-sidebar`` there names the layout.  Only what readers wrote may be the longer part.
    """
    for block in found:
        elements[block.element].letters += len(block.text)
    for element in reversed(elements[1:]):
        around = elements[element.parent]
        around.letters += element.letters
        around.titled |= element.titled or element.tag in ("h1", "article", "main")
    for element in elements[1:]:
        frame = 2 * element.letters > elements[0].letters and (element.titled or not _READERS.search(element.hint))
        element.weight = (elements[element.parent].weight + _ELEMENTS.get(element.tag, 0.0)
                          - (_AGAINST if element.hint and not frame else 0.0))


def content_cost(block: Block, weight: float) -> float:
    """Log odds that a block is content, from where it stands, its length and its links."""
    length = math.log1p(len(block.text)) - 3.5
    return max(-8.0, min(8.0, 1.2 + weight + 0.5 * length - 4.0 * block.linked))


def label(found: list[Block], elements: list[Element], smoothness: float = 2.0) -> list[bool]:
    """Whether each block is content: the labelling of least cost.

    A label against a block's odds costs their size.  Parting neighbours in page order, or
    a block from the one before it under the same element, costs more the more
    enclosing elements they share.
    """
    weigh(found, elements)
    costs = [content_cost(block, elements[block.element].weight) for block in found]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        own = elements[block.element]
        near = {last[own.parent]: own.depth - 1} if own.parent in last else {}
        if i:
            near[i - 1] = block.shared
        for j, shared in near.items():
            weight = smoothness * shared / max(own.depth, elements[found[j].element].depth, 1)
            block.links[j] = found[j].links[i] = weight
        last[own.parent] = i

    # A block whose odds outweigh all its neighbours keeps its label in every minimum cut.
    sure = {i: cost > 0 for i, cost in enumerate(costs)
            if abs(cost) > sum(found[i].links.values())}
    open_blocks = [i for i in range(len(found)) if i not in sure]
    if open_blocks:
        place = {i: n for n, i in enumerate(open_blocks)}
        terminal = [costs[i] + sum(w if sure[j] else -w for j, w in found[i].links.items() if j in sure)
                    for i in open_blocks]
        edges = [(place[i], place[j], w) for i in open_blocks for j, w in found[i].links.items()
                 if j in place and i < j]
        sure |= dict(zip(open_blocks, minimum_cut(terminal, edges)))
    return [sure[i] for i in range(len(found))]


def minimum_cut(terminal: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of edges is cut.

    A positive terminal capacity joins a node to the source, a negative one to the sink;
    edges bind both ways.  The flow is raised along shortest paths (level by level) until
    none is left.
    """
    source, sink = len(terminal), len(terminal) + 1
    near: list[dict[int, float]] = [{} for _ in range(len(terminal) + 2)]
    for a, b, w in edges:
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w
    for i, w in enumerate(terminal):
        a, b = (source, i) if w > 0 else (i, sink)
        near[a][b] = abs(w)
        near[b].setdefault(a, 0.0)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, w in near[a].items():
                if w > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i in level for i in range(len(terminal))]
        ahead = {a: [b for b in near[a] if level.get(b) == level[a] + 1] for a in level}
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:]))
                flow = min(near[x][y] for x, y in steps)
                for x, y in steps:
                    near[x][y] -= flow
                    near[y][x] += flow
                path = [source]
                continue
            while ahead[a] and near[a][ahead[a][-1]] <= 1e-9:
                ahead[a].pop()
            if ahead[a]:
                path.append(ahead[a][-1])
            else:
                path.pop()
                if path:
                    ahead[path[-1]].pop()


def main_text(page: str | None) -> str:
    found, elements = blocks(page or "")
    return "\n\n".join(b.text for b, keep in zip(found, label(found, elements)) if keep)


def extract_main_text(pages: DataFrame, source: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each whole page.

    Character references are decoded, white space within a block becomes one blank, and
    blocks are joined in page order by an empty line.  A null or empty page, or one
    that is all boilerplate, has an empty text.
    """
    return add_columns(pages, "text string",
                       lambda: lambda texts: [[main_text(x) for x in texts]], source, keep)
