"""Parse an HTML page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*["'\s]/>).*?(?:</(?P=raw)\s*>|\Z)"""
    rf"|<(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden", re.IGNORECASE)
# Classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:category|has|layout|no|tag|with|without)[-_]\S*"
)
# Python rejects very long integer strings. Truncating is safe: eight significant digits already make a character reference invalid.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+|^#")

# HTML tags grouped by layout type, and the open elements that each start tag implicitly closes.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html li main menu nav ol p pre section summary table td th tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}
# Class, id or role tokens that identify an ad. Ads are dropped even when inline within a block.
ADVERT_NAMES = frozenset("ad ads advert advertisement adverts sponsored".split())


class PathStep(NamedTuple):
    """The last step of a tag path: the parent path index, the tag, and its tokenized classes, id and role.

    `has_title` distinguishes an `h1` and its ancestors from otherwise identical siblings.
    """

    parent: int
    tag: str
    names: frozenset[tuple[str, ...]]
    has_title: bool


class TextBlock(NamedTuple):
    """Text between block-level tags, with its path index, its element's parent, and its link character count."""

    path: int
    container: int
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[PathStep], list[TextBlock]]:
    """Return a page's distinct tag paths (root first, parents before children) and its blocks in document order.

    Inline tags are excluded from paths. Unclosed tags are closed where a browser would close them, and
    unmatched end tags are ignored.
    """
    parser = _PageParser(html)
    path_ids = {}
    element_path_ids = []
    for element in parser.elements:
        step = element._replace(
            parent=element_path_ids[element.parent] if element_path_ids else 0
        )
        element_path_ids.append(path_ids.setdefault(step, len(path_ids)))
    return list(path_ids), [
        TextBlock(element_path_ids[idx], parser.elements[idx].parent, *rest)
        for idx, *rest in parser.texts
    ]


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }


def _get_element_names(
    tag: str, attributes: dict[str, str]
) -> frozenset[tuple[str, ...]]:
    """Tokenize an element's classes, role and id. Ids start with a "#" token; heading ids only repeat the text and are skipped."""
    if not attributes:
        return frozenset()
    names = _DESCRIPTIVE_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('role', '')}"
    ).split()
    if "id" in attributes and tag not in HEADINGS:
        names.append(f"#{attributes['id']}")
    return frozenset(tuple(map(str.lower, _NAME_WORD.findall(name))) for name in names)


def _is_invisible(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "hidden" in attributes.get("class", "").split()
        or attributes.get("aria-hidden", "").lower() == "true"
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )


class _OpenElement(NamedTuple):
    tag: str
    element: int
    is_link: bool
    is_hidden: bool


class _PageParser:
    """Single-pass parser that collects a page's block-level `elements` and the `texts` directly inside them."""

    def __init__(self, html: str):
        self.elements = [PathStep(0, "", frozenset(), True)]
        self.texts = []
        self._stack = [_OpenElement("", 0, False, False)]
        self._open = Counter()
        self._pieces, self._link_chars = [], 0
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            attributes = markup["attributes"]
            if tag in _BLOCK_TAGS:
                self._end_block()
            if markup["end"]:
                self._close(tag)
            elif (
                tag
                and tag not in _VOID_TAGS
                and attributes[-2:] not in ("/", " /", '"/', "'/")
            ):
                self._start(tag, _parse_attributes(attributes))
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_hidden:
            self._pieces.append(unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text)))
            self._link_chars += self._stack[-1].is_link * len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.texts.append(
                (self._stack[-1].element, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(
                tag, HEADINGS if tag == "p" else ()
            ):
                self._close(self._stack[-1].tag)
        _, element, is_link, is_hidden = self._stack[-1]
        names = _get_element_names(tag, attributes)
        if tag in _BLOCK_TAGS:
            self.elements.append(
                PathStep(
                    element,
                    "main" if attributes.get("role") == "main" else tag,
                    names,
                    False,
                )
            )
            element = ancestor = len(self.elements) - 1
            while tag == "h1" and not self.elements[ancestor].has_title:
                self.elements[ancestor] = self.elements[ancestor]._replace(
                    has_title=True
                )
                ancestor = self.elements[ancestor].parent
        else:
            is_heading_anchor = self.elements[
                element
            ].tag in HEADINGS and attributes.get("href", "").startswith("#")
            is_link = (
                is_link or tag == "a" and "href" in attributes and not is_heading_anchor
            )
            is_hidden = (
                is_hidden
                or tag in _NON_TEXT_TAGS
                or any(ADVERT_NAMES.intersection(name) for name in names)
            )
        self._stack.append(
            _OpenElement(tag, element, is_link, is_hidden or _is_invisible(attributes))
        )
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._open[self._stack.pop().tag] -= 1
