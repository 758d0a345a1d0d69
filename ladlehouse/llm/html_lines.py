"""Parse HTML into lines of text, one per block, with flags derived from the markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

# Per-line bit flags stored in `Page.marks`. FURNITURE flags boilerplate.
PARAGRAPH, HEADING, LINKS, FURNITURE = 1, 2, 4, 8

# Tags grouped by their effect on text: contain a paragraph, only start a new line, or hide their content.
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "section summary table tr ul".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that identify an element's role in the page.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog foot footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "related replies share sharing side sidebar signup social subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*>? | /(?![a-z])[^<>]*>
           | (?P<raw>iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>])
             (?: (?:[^>]*[\s"'])?/> | .*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z) )
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


class Page(NamedTuple):
    """A parsed page: its UTF-8 lines, per-line flags, and the headline's line index (-1 if there is none).

    `frames` holds the candidate line ranges for the article, innermost first. If the markup identifies the article
    explicitly, that range is the only candidate and `declared` is true.
    """

    lines: list[bytes]
    marks: bytes
    headline: int
    frames: list[list[int]]
    declared: bool


@dataclass(slots=True)
class _Element:
    tag: str
    part: str | None
    start: int
    stop: int = 0


def parse_page(markup: str | None) -> Page:
    """Parse a full page in linear time, even if the HTML is malformed or deeply nested."""
    parser = _PageParser()
    position = 0
    markup = markup or ""
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            parser.text(markup[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.text(markup[position:])
    parser.finish()
    return _build_page(parser.lines, parser.marks, parser.closed)


class _PageParser:
    """Collects text lines and records their enclosing block elements in closing order."""

    def __init__(self) -> None:
        self.lines: list[bytes] = []
        self.marks = bytearray()
        self.closed: list[_Element] = []
        self._open = [_Element("", None, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_length = False, 0
        self._hiding_tag = ""
        self._hiding_depth = 0
        self._hiding_level = 0

    def text(self, source: str) -> None:
        if not self._hiding_depth:
            self._pieces.append(
                html.unescape(_OVERLONG_REFERENCE.sub("�", source))
                if "&" in source
                else source
            )
            if self._in_link:
                self._link_length += len(self._pieces[-1].encode().strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while self._open[-1].tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                self._open[-1].tag, ()
            ):
                self._pop()
            self._open.append(
                _Element(tag, _classify_element(tag, attributes), len(self.lines))
            )
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self._end_line()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or tag in _HIDDEN_TAGS
            and attributes.endswith("/")
        ):
            return
        elif self._hiding_depth:
            self._hiding_depth += tag == self._hiding_tag
        elif tag in _HIDDEN_TAGS or _classify_element(tag, attributes) == "hidden":
            self._hiding_tag, self._hiding_depth, self._hiding_level = (
                tag,
                1,
                len(self._open),
            )
        elif tag == "a":
            self._in_link = True

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._in_link = False
            while self._open_tags[tag] and self._pop() != tag:
                pass
        elif tag == "br":
            self._end_line()
        elif self._hiding_depth:
            self._hiding_depth -= tag == self._hiding_tag
        elif tag == "a":
            self._in_link = False

    def finish(self) -> None:
        self._end_line()
        while self._open:
            self._pop()

    def _pop(self) -> str:
        element = self._open.pop()
        element.stop = len(self.lines)
        if element.stop > element.start:
            self.closed.append(element)
        self._open_tags[element.tag] -= 1
        if len(self._open) < self._hiding_level:
            self._hiding_depth = 0
        return element.tag

    def _end_line(self) -> None:
        if not self._pieces:
            return
        if line := b" ".join("".join(self._pieces).encode().split()):
            is_paragraph = self._open[-1].tag in _PARAGRAPH_TAGS
            is_link_dense = 3 * self._link_length > 2 * len(line)
            self.lines.append(line)
            self.marks.append(
                PARAGRAPH * is_paragraph
                | HEADING * bool(self._open_tags["h1"])
                | LINKS * is_link_dense
            )
        self._pieces, self._link_length = [], 0


@lru_cache(maxsize=256)
def _classify_element(tag: str, attributes: str) -> str | None:
    """Classify an element as "hidden", "furniture" (boilerplate), "header", "article", "main", "content" or None."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    # Ignore heading or section ids and topic classes: they usually derive from the text, not the element's role.
    role_attrs = (
        ("class", "role", "itemprop")
        if tag in _PARAGRAPH_TAGS
        else ("class", "role", "itemprop", "id")
    )
    names = re.sub(
        r"\b(?:category|tag|has|with|no)-\S+",
        "",
        " ".join(values.get(name, "") for name in role_attrs),
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    if (
        "hidden" in values
        or _INVISIBLE_STYLE.search(values.get("style", ""))
        or words & _ADVERT_WORDS
    ):
        return "hidden"
    if tag == "main" or "main" in values.get("role", ""):
        return "main"
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return "furniture"
    if tag == "header" or "header" in words:
        return "header"
    if tag == "article":
        return "article"
    return "content" if words & _CONTENT_WORDS else None


def _build_page(
    lines: list[bytes], line_flags: bytearray, elements: list[_Element]
) -> Page:
    """Flag boilerplate lines, then find the headline and the candidate line ranges for the article."""
    offsets = list(accumulate(map(len, lines), initial=0))
    cum_headings = list(
        accumulate((bool(flags & HEADING) for flags in line_flags), initial=0)
    )

    def text_length(element: _Element) -> int:
        return offsets[element.stop] - offsets[element.start]

    def has_heading(element: _Element) -> bool:
        return cum_headings[element.stop] > cum_headings[element.start]

    def compute_line_depths(selected: list[_Element]) -> list[int]:
        deltas = [0] * (len(lines) + 1)
        for element in selected:
            deltas[element.start] += 1
            deltas[element.stop] -= 1
        return list(accumulate(deltas))

    main_candidates = [
        e
        for e in elements
        if e.part == "main" or e.part in ("article", "content") and has_heading(e)
    ]
    main_depths = compute_line_depths(main_candidates)
    main = max(main_candidates, key=text_length, default=None)

    def is_boilerplate(element: _Element) -> bool:
        if element.part not in ("hidden", "furniture", "header"):
            return False
        # Some sites wrap the whole page in a form, or name a content wrapper after a sidebar it also contains.
        if main:
            wraps_main = element.start <= main.start and main.stop <= element.stop
        else:
            wraps_main = (
                element.part != "header"
                and has_heading(element)
                and 2 * text_length(element) > offsets[-1]
            )
        return not wraps_main and not (
            element.part == "header" and main_depths[element.start]
        )

    for line, depth in enumerate(
        compute_line_depths(list(filter(is_boilerplate, elements)))[:-1]
    ):
        line_flags[line] |= FURNITURE * bool(depth)
    cum_content = list(
        accumulate((not flags & FURNITURE for flags in line_flags), initial=0)
    )
    headlines = [
        line
        for line, flags in enumerate(line_flags)
        if flags & (HEADING | FURNITURE) == HEADING
    ]
    headline = max(headlines, key=lambda line: bool(main_depths[line]), default=-1)

    if articles := [
        e
        for e in elements
        if e.part == "article" and cum_content[e.stop] > cum_content[e.start]
    ]:
        article = max(
            articles, key=lambda element: (has_heading(element), text_length(element))
        )
        # If this check fails, the <article> elements are only teasers and the main content is outside them.
        if (
            has_heading(article)
            or headline < 0
            or 4 * text_length(article) > offsets[-1]
        ):
            headline = next(
                (line for line in headlines if article.start <= line < article.stop),
                headline,
            )
            return Page(
                lines,
                bytes(line_flags),
                headline,
                [[article.start, article.stop]],
                True,
            )
    anchor = headline if headline >= 0 else main.start if main else None
    spans = [
        [e.start, e.stop]
        for e in elements
        if anchor is not None and e.start <= anchor < e.stop
    ]
    return Page(
        lines,
        bytes(line_flags),
        headline,
        [span for span in spans if span[1] - span[0] > 1],
        False,
    )
