"""Extract the main text of a web page using line-based text density.

Stripping the markup leaves one line per text block, with blank lines at layout boundaries. Text
length summed over a sliding window of lines rises sharply where the article begins and drops to
zero where it ends.
"""

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from holdfast.llm.arrays import find_true_runs
from holdfast.llm.text import map_texts

# HTML tags grouped by layout behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})
_CONTAINER_TAGS = _ARTICLE_TAGS | frozenset("body center div section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th tr ul".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in "iframe noscript script style textarea title".split()
}

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Weight applied to the length of text outside the article element, if the page has one.
_NON_ARTICLE_WEIGHT = 0.1


def extract_main_text(
    page: Column | str, window: int = 3, surge: float = 0.4
) -> Column:
    """Extract the article of a full page, joining its blocks in order with whitespace collapsed.

    Text lengths are summed over ``window`` lines. A run of nonzero sums is kept if its peak is at
    least ``surge`` times the page's maximum. Link text adds no length, and boilerplate elements
    such as menus, adverts and comments are stripped with the markup. Character references are
    decoded, and malformed markup is tolerated. Returns "" for a null or empty page.
    """
    return map_texts(
        partial(_extract_batch, window=window, surge=surge), page, "string"
    )


def find_dense_regions(
    lengths: Sequence[float], window: int, surge: float
) -> list[slice]:
    """Return line slices for runs whose rolling sum peaks at ``surge`` of the maximum or more."""
    sums = np.convolve([*lengths, 0], np.ones(window))
    starts, ends = find_true_runs(sums > 0, np.empty(0, int))
    is_dense = np.maximum.reduceat(sums, starts) >= surge * sums.max()
    return [
        slice(start, end - window + 1)
        for start, end in zip(starts[is_dense], ends[is_dense])
    ]


def _extract_batch(pages: pa.Array, window: int, surge: float) -> pa.Array:
    return pa.array(
        [_extract_page(page, window, surge) for page in pages.to_pylist()], pa.string()
    )


def _extract_page(page: str, window: int, surge: float) -> str:
    stripped = _StrippedPage(page, "article")
    if not stripped.is_marked and "<main" in page.lower():
        stripped = _StrippedPage(page, "main")
    non_article_weight = _NON_ARTICLE_WEIGHT if stripped.is_marked else 1
    texts, lengths = [], []
    for index, line in enumerate(stripped.lines):
        # Keep a title with the text that follows it, even if that text is in a separate container.
        follows_title = (
            index and stripped.lines[index - 1].is_title and not stripped.is_marked
        )
        num_blanks = window if index in stripped.breaks and not follows_title else 0
        texts += [""] * num_blanks + [line.text]
        lengths += [0] * num_blanks + [
            len(line.text) if line.in_article else non_article_weight * line.prose
        ]
    article_lines = (
        text
        for region in find_dense_regions(lengths, window, surge)
        for text in texts[region]
    )
    return " ".join(filter(None, article_lines))


@dataclass
class _Line:
    text: str
    prose: int
    in_article: bool
    is_title: bool


@dataclass
class _Element:
    name: str
    first_line: int
    block: "_Element | None" = None
    furniture: bool = False
    in_form: bool = False
    in_article: bool = False


class _StrippedPage:
    """A page parsed into text ``lines``. ``breaks`` indexes the lines that follow a layout change.

    ``mark`` is the tag assumed to enclose the article, if the page has one.
    """

    def __init__(self, page: str, mark: str):
        self._mark = mark
        self.lines: list[_Line] = []
        self.breaks: set[int] = set()
        self._stack = [_Element("", 0)]
        self._open = Counter()
        self._pieces, self._linked = [], 0

        position = 0
        while markup := _MARKUP.search(page, position):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            closing, name, attributes = markup.groups("")
            name = name.lower()
            if name in _BLOCK_TAGS:
                self._end_line()
            if closing:
                self._close(name)
            elif name in _RAW_TEXT_END:
                position = _RAW_TEXT_END[name].search(page, position).start()
            elif (
                name
                and name not in _VOID_TAGS
                and not (name == "svg" and attributes.endswith("/"))
            ):
                self._start(name, attributes)
        self._add_text(page[position:])
        self._end_line()
        self.is_marked = any(line.in_article for line in self.lines)

    def _add_text(self, text: str) -> None:
        if text and not (self._stack[-1].furniture or self._stack[-1].in_form):
            self._pieces.append(
                html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
            )
            if self._open["a"]:
                self._linked += len(self._pieces[-1].strip())

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            # In a line that is mostly links, such as a menu, ignore the text between them too.
            prose_length = (
                len(text) - self._linked if 2 * self._linked <= len(text) else 0
            )
            self.lines.append(
                _Line(
                    text, prose_length, self._stack[-1].in_article, self._open["h1"] > 0
                )
            )
        self._pieces, self._linked = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._close("p")
            block = self._stack[-1].block
            if block and block.name == name and name in _CLOSED_BY_SIBLING:
                self._close(name)
        parent = self._stack[-1]
        element = _Element(
            name,
            len(self.lines),
            parent.block,
            furniture=name not in ("html", "body", "main")
            and (
                parent.furniture or _is_boilerplate(name, attributes, parent.in_article)
            ),
            # Some sites wrap the whole page in one form.
            in_form=name == "form" or (parent.in_form and name not in _ARTICLE_TAGS),
            in_article=parent.in_article or name == self._mark,
        )
        if name in _BLOCK_TAGS:
            element.block = element
        if element.in_article and not (parent.in_article or element.furniture):
            self.breaks.add(element.first_line)
        self._stack.append(element)
        self._open[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this tag name, and any unclosed descendants."""
        while self._open[name]:
            element = self._stack.pop()
            self._open[element.name] -= 1
            # Treat a single-line container as a paragraph, unless it is the article element.
            num_lines = len(self.lines) - element.first_line + element.in_article
            if (
                element.name in _CONTAINER_TAGS
                and num_lines > 1
                and not self._stack[-1].in_article
            ):
                self.breaks |= {element.first_line, len(self.lines)}
            if element.name == name:
                return


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in _BOILERPLATE_TAGS or (name == "header" and not in_article):
        return True
    if not attributes:
        return False
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    class_and_id = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{values.get('class', '')} {values.get('id', '')}"
    )
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", class_and_id)}
    return (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "")
        or values.get("role") in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
        or ("header" in words and not in_article)
    )
