"""Main text of web pages by tag-path ratios.

The path of block elements from the root to a piece of text says which part of
the layout it belongs to. For each path, text length and punctuation per block
are aggregated and smoothed with those of its neighbours under the same parent;
paths with a high product of both, compared with the best path of the page, show
where the article is. The element around them is kept as a whole, with its short
blocks such as headings, list items and table cells; if it lies within an article or
main element, that one is kept. Parts of the page that their element or class names
declare to be no article take no part, unless they wrap the article, as a form around
the whole page or an unclosed menu does.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Part of the best path's score from which a path counts as content.
LEAST_SCORE = 0.1
#: The article's element is the smallest that holds this share of the text on content paths.
CONTAINED = 0.9

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea noscript template title svg iframe object select".split())
NO_CONTENT = set("head menu dialog button".split()) | RAW
#: Elements that are no article, but for headers and footers of the article itself.
ASIDE = set("nav header footer aside form".split())
OWN_HEADER = set("article main section".split())
CLOSED_BY_BLOCK = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: An element of the key ends an open one of the value within the same parent.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements of running text, which hold a part of an article at most.
WITHIN = set("blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())
#: Words in class, id or role that mark a part of a page as no article.
NO_ARTICLE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|"
    r"nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])"
)
#: Names that tell how a page is laid out, not what an element is.
_LAYOUT = re.compile(r"\b(?:has|no|with|without)-[\w-]+|[\w-]+-(?:open|closed)\b")
#: Names of readers' comments, which may be longer than the article.
_THREAD = re.compile(r"(?<![\w-])(?:comments?|disqus|replies)(?![\w-])")
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"?|'[^']*'?|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|\Z)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_SPACE = re.compile(r"\s+")


class Element(NamedTuple):
    number: int
    name: str
    out: bool  # no content by its tag, or within such an element
    aside: bool  # no article by its tag, class, id or role
    thread: bool  # the comments of readers


def _blocks(page: str) -> Iterator[tuple[tuple[Element, ...], str]]:
    """(elements from the root, text) of each block of text in page order, without the parts that have no content."""
    stack: list[Element] = []
    words: list[str] = []
    at, end, number = 0, len(page), 0

    def ended() -> Iterator[tuple[tuple[Element, ...], str]]:
        text = _SPACE.sub(" ", html.unescape("".join(words))).strip()
        words.clear()
        if text and not (stack and stack[-1].out):
            yield tuple(stack), text

    while at < end:
        tag = _TAG.search(page, at)
        words.append(page[at : tag.start() if tag else end])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                words.append(" ")
            continue
        yield from ended()
        if tag[1] or tag[4]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].name == name:
                    del stack[i:]
                    break
            continue
        if stack and (stack[-1].name == "p" and name in CLOSED_BY_BLOCK or stack[-1].name in ENDS.get(name, ())):
            stack.pop()
            if name == "tr" and stack and stack[-1].name == "tr":
                stack.pop()
        if name in VOID:
            continue
        attributes = tag[3] or tag[6] or ""
        if name in RAW:
            close = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else end
            continue
        named = _LAYOUT.sub(" ", " ".join(_NAMES.findall(attributes)).lower()) if attributes and name not in ("html", "body") else ""
        out = name in NO_CONTENT or bool(attributes and _HIDDEN.search(attributes)) or bool(stack and stack[-1].out)
        own = name in ("header", "footer") and any(e.name in OWN_HEADER for e in stack)
        aside = name in ASIDE and not own or bool(named and NO_ARTICLE.search(named))
        number += 1
        stack.append(Element(number, name, out, aside, bool(named and _THREAD.search(named))))
    yield from ended()


def _marks(text: str) -> int:
    return sum(map(text.count, ".,;:!?。，、！？"))


def _weight(text: str) -> int:
    """How much a block counts when the article is looked for: sentences count more than menus."""
    return len(text) * (1 + _marks(text))


def _held(blocks: list[tuple[tuple[Element, ...], str]]) -> Counter[Element]:
    """Weight of the text in each element."""
    held: Counter[Element] = Counter()
    for elements, text in blocks:
        weight = _weight(text)
        for e in elements:
            held[e] += weight
    return held


def _without_asides(blocks: list[tuple[tuple[Element, ...], str]]) -> list[tuple[tuple[Element, ...], str]]:
    """The blocks outside elements that are named as no article, but for those that hold the article or most of the text."""
    if not any(e.aside for elements, _ in blocks for e in elements):
        return blocks
    held = _held(blocks)
    marked = [e for e in held if e.name == "article"] or [e for e in held if e.name == "main"]
    article = max(marked, key=lambda e: (not e.aside, held[e]), default=None)
    core = [b for b in blocks if article in b[0]] if article else blocks
    total = sum(_weight(text) for _, text in core)
    headed = {e for elements, _ in blocks if elements and elements[-1].name in ("h1", "h2", "h3") for e in elements}
    wraps = {
        e
        for e, n in _held(core).items()
        if 2 * n > total and (not e.thread or article and n == total) and (e.name not in ASIDE or article or e in headed)
    }
    return [b for b in blocks if not any(e.aside and e not in wraps for e in b[0])]


def main_text(page: str | None) -> str:
    """The blocks of the article in page order, joined by an empty line; an empty text if there are none."""
    blocks = _without_asides(list(_blocks(page or "")))
    if not blocks:
        return ""
    paths: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    parents: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    path_of = ["/".join(e.name for e in elements) for elements, _ in blocks]
    for path, (_, text) in zip(path_of, blocks, strict=True):
        marks = _marks(text)
        for total in (paths[path], parents[path.rpartition("/")[0]]):
            for i, n in enumerate((1, len(text), marks)):
                total[i] += n
    score = {}
    for path, own in paths.items():
        around = parents[path.rpartition("/")[0]]
        length, marks = (own[i] / own[0] / 2 + around[i] / around[0] / 2 for i in (1, 2))
        score[path] = length * (1 + marks)
    least = LEAST_SCORE * max(score.values())
    content = [b for path, b in zip(path_of, blocks, strict=True) if score[path] >= least]
    enough = CONTAINED * sum(_weight(text) for _, text in content)
    container = max((e for e, n in _held(content).items() if n >= enough and e.name not in WITHIN), default=None)
    around = next((elements[: elements.index(container) + 1] for elements, _ in content if container in elements), ())
    for name in ("article", "main"):
        container = next((e for e in reversed(around) if e.name == name), container)
        if container and container.name == name:
            break
    return "\n\n".join(text for elements, text in blocks if container is None or container in elements)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    Other columns are ignored. A null page counts as empty and has an empty text.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p) for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extracted, "page_id long, url string, text string, n_chars long"
    )
