"""Parse HTML into nested boxes and text blocks. Malformed markup is parsed leniently and in linear time."""

import html
import re
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML elements grouped by nesting and display behaviour.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_IMPLIED = frozenset(["html", "head", "body", "tbody", "thead", "tfoot"])
_IMPLICITLY_CLOSED_BY = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLICITLY_CLOSED_BY["tr"] = ["td", "th", "tr"]

# Tags and ARIA roles that explicitly mark boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Words in class names and ids that only suggest boilerplate, and generic words that often follow them.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising gdpr newsletter popup promo sponsored".split()
)
_USER_INTERACTION_WORDS = frozenset(
    "comment commentlist comments consent cookie cookies replies reply respond".split()
)
_LAYOUT_WORDS = frozenset(
    "alert banner breadcrumb breadcrumbs copyright dialog discussion foot footer header masthead menu modal nav navbar "
    "navigation notice pager pagination recommended related responses search share sharing side sidebar signup social "
    "sponsor subscribe toolbar topbar widget".split()
)
_GENERIC_WORDS = frozenset(
    "area articles author bar block body bottom box button buttons col column container content form icons inner item "
    "items left link links list main media message meta module outer panel posts primary right row secondary section "
    "stories text this thread title tools top wrap wrapper".split()
)
# Score multipliers for containers inside adverts or user comments, and inside forms or layout elements, respectively.
FOREIGN_TRUST, LAYOUT_TRUST = 0.02, 0.25

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?"
    rf"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_BOUNDARY = re.compile(r"[\W_]+|(?<=[a-z])(?=[A-Z][a-z])")
_PAGE_MODIFIER_CLASS = re.compile(
    r"(?:^|[-_])(?:has|with|no|tag|category)[-_]|[-_](?:open|closed|enabled)$"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")


class Element(NamedTuple):
    """A parsed start tag. ``step`` is its selector: the tag plus sorted classes, or else id, with serial numbers masked.

    ``trust`` is below 1 if its tag or attributes suggest that it holds no article content.
    """

    tag: str
    step: str
    words: frozenset[str]
    is_furniture: bool
    trust: float


@dataclass(slots=True, eq=False)
class Box:
    element: Element
    parent: "Box | None"


class Block(NamedTuple):
    """The text between two block boundaries, and the number of its characters that are inside links."""

    box: Box
    text: str
    linked: int


class PageParser:
    """A reusable HTML parser that caches parsed start tags across pages."""

    def __init__(self):
        self._elements: dict[tuple[str, str], Element] = {}

    def read(self, markup: str) -> tuple[list[Box], list[Block]]:
        """Return the page's boxes (body first, parents before children) and its text blocks in document order."""
        self._top = Box(Element("body", "body", frozenset(), False, 1.0), None)
        self._boxes, self._blocks, self._open = [self._top], [], Counter()
        self._texts, self._linked, self._in_link = [], 0, False
        parts = _MARKUP.split(markup.lstrip("\ufeff"))
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(parts[-1])
        self._end_block()
        return self._boxes, self._blocks

    def _add_text(self, text: str) -> None:
        if self._top.element.tag in _BLOCK or self._top.parent is None:
            self._texts.append(html.unescape(text))
            self._linked += len(self._texts[-1]) * self._in_link

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK:
            self._end_block()
            if self._open["p"]:
                self._end("p")
            while self._top.element.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end(self._top.element.tag)
        elif tag == "br":
            self._line_break()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        if (
            tag in _VOID
            or tag in _IMPLIED
            or tag not in _BLOCK
            and attributes.endswith("/")
        ):
            return
        if (element := self._elements.get((tag, attributes))) is None:
            element = self._elements[tag, attributes] = _parse_element(tag, attributes)
        if tag in _BLOCK or element.is_furniture or self._open[tag]:
            self._top = Box(element, self._top)
            self._boxes.append(self._top)
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK:
            self._end_block()
        if tag in ("a", "li", "nav", "td"):
            self._in_link = False
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            if self._top.element.tag in _BLOCK:
                self._end_block()
            self._open[self._top.element.tag] -= 1
            self._top = self._top.parent

    def _line_break(self) -> None:
        """Treat a single line break as whitespace, and end the block on a second consecutive one."""
        while self._texts and self._texts[-1] is not None and self._texts[-1].isspace():
            self._texts.pop()
        if self._texts and self._texts[-1] is None:
            self._end_block()
        else:
            self._texts.append(None)

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join(
            "".join([" " if part is None else part for part in self._texts]).split()
        ):
            box = self._top
            while box.element.tag not in _BLOCK and box.parent:
                box = box.parent
            self._blocks.append(Block(box, text, min(self._linked, len(text))))
        self._texts, self._linked = [], 0


def _parse_element(tag: str, attributes: str) -> Element:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = sorted(
        {
            name
            for name in values.get("class", "").split()
            if not _PAGE_MODIFIER_CLASS.search(name)
        }
    )
    element_id = values.get("id", "")
    role = values.get("role", "")
    # The ids of headings, anchors and most sections are slugs generated from their text.
    is_slug = (
        tag not in _BLOCK - HEADINGS
        or tag == "section"
        and _is_topic(_split_words(element_id))
    )
    phrases = list(
        map(
            _split_words,
            [*classes, role, values.get("itemprop", ""), "" if is_slug else element_id],
        )
    )
    exempt_words = (
        {"header", "footer"}
        if tag in HEADINGS or tag in _IMPLICITLY_CLOSED_BY
        else set()
    )
    words = frozenset(word for phrase in phrases for word in phrase) - exempt_words
    is_layout = tag == "form" or any(
        _is_layout_name(phrase, exempt_words) for phrase in phrases
    )
    is_advert = bool(words & _ADVERT_WORDS)
    trust = (
        FOREIGN_TRUST
        if is_advert or words & _USER_INTERACTION_WORDS
        else LAYOUT_TRUST if is_layout else 1.0
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    )
    is_boilerplate = bool(
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or is_hidden
        or is_advert
        and tag not in _BLOCK
    )
    selector = (
        ".".join([tag, *classes])
        if classes or not element_id
        else f"{tag}#{element_id}"
    )
    selector = _SERIAL_NUMBER.sub("*", "_".join(selector.split()))
    return Element(
        tag, selector, words, is_boilerplate, 1.0 if tag in ("main", "h1") else trust
    )


def _split_words(name: str) -> list[str]:
    return list(
        filter(
            None,
            (part.lower().rstrip(string.digits) for part in _WORD_BOUNDARY.split(name)),
        )
    )


def _is_topic(phrase: list[str]) -> bool:
    """Return whether a section id looks like a content heading, such as "binary-search" or "discussion"."""
    is_non_content = not (_ADVERT_WORDS | _USER_INTERACTION_WORDS).isdisjoint(phrase)
    return phrase == ["discussion"] or not (
        is_non_content or (_LAYOUT_WORDS | _GENERIC_WORDS).issuperset(phrase)
    )


def _is_layout_name(phrase: list[str], exempt_words: set[str]) -> bool:
    """Return whether a name refers to page layout, as in "related-posts", rather than a topic, as in "related-work"."""
    next_words = (
        next_word
        for word, next_word in zip(phrase, [*phrase[1:], None])
        if word in _LAYOUT_WORDS - exempt_words
    )
    return any(
        next_word is None or next_word in _GENERIC_WORDS or next_word in _LAYOUT_WORDS
        for next_word in next_words
    )
