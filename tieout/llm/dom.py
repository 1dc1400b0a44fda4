"""Parse an HTML page into a tree of block elements with text nodes as leaves.

The parser accepts malformed input. As in a browser, a paragraph or list item is implicitly closed by the next one,
unmatched end tags are ignored, and open elements are closed at the end of the input. Non-rendered content, such as
scripts, is skipped.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Keywords in tag names, classes, IDs and roles that indicate an element's purpose, grouped by cue.
CUE_WORDS = {
    "main": "main",
    "article": "article articlebody post entry story",
    "content": "content body text prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar toc tabs skip",
    "header": "header masthead topbar banner logo",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail widget complementary",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup overlay paywall disclaimer",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "form": "form button label fieldset search login signup subscribe newsletter",
    "comments": "comment comments reply replies discussion responses",
    "extras": "related recommended popular trending share sharing social tags byline meta",
}
CUE_BITS = {cue: 1 << index for index, cue in enumerate(CUE_WORDS)}
TEXT_TAG = "#text"

_CUE_BIT_BY_WORD = {
    word: CUE_BITS[cue] for cue, words in CUE_WORDS.items() for word in words.split()
}
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_TAGS_CLOSED_BY_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)>?
        | [!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as "has-sidebar" and "tag-cookies" describe an element's context or contents, not its purpose.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Node:
    """An element or text node, indexed in document order. ``end`` is the exclusive end index of its subtree."""

    tag: str
    parent: int
    depth: int
    cues: int = 0
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    end: int = 0


def parse_html(html: str) -> list[Node]:
    """Parse ``html`` and return the root, followed by every block element and text node with visible text."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    for text, closing, tag, attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            builder.add_text(text)
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(parts[-1])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", parent=-1, depth=0)]
        self.path = [0]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        # Stack depths at which the current link and the outermost invisible element opened; zero if there is none.
        self.link_from = self.unseen_from = 0

    def add_text(self, text: str) -> None:
        if not self.unseen_from:
            self.pieces.append(
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self.link_chars += len(text) if self.link_from else 0

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag in _SKIPPED_TAGS and attributes.endswith("/"))
        ):
            self.pieces.append(" " if tag in ("br", "hr") else "")
            return
        cues, hidden = _parse_attributes(attributes) if attributes else (0, False)
        # Inline elements merge into their block unless they are hidden, are ads, or nest in a node with the same tag.
        if (
            tag not in _INLINE_TAGS
            or hidden
            or cues & CUE_BITS["advert"]
            or self.open_tags[tag]
        ):
            skip_content = hidden or tag in _SKIPPED_TAGS
            if tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS:
                self._close_implied(tag)
            if not skip_content:
                self._end_text()
            self.nodes.append(
                Node(
                    tag,
                    self.path[-1],
                    len(self.path),
                    cues | _CUE_BIT_BY_WORD.get(tag, 0),
                )
            )
            self.path.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1
            if skip_content and not self.unseen_from:
                self.unseen_from = len(self.path)
        if tag == "a":
            self.link_from = len(self.path) if "href" in attributes.lower() else 0

    def close(self, tag: str) -> None:
        if tag == "a":
            self.link_from = 0
        if self.open_tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self.pieces.append(" ")

    def finish(self) -> list[Node]:
        while self.path:
            self._pop()
        return self.nodes

    def _close_implied(self, tag: str) -> None:
        while (
            last := self.nodes[self.path[-1]].tag
        ) in _TAGS_CLOSED_BY_BLOCKS or last in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()

    def _end_text(self) -> None:
        if self.pieces and not self.unseen_from:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.link_chars, len(text))
                self.nodes.append(
                    Node(
                        TEXT_TAG,
                        self.path[-1],
                        len(self.path),
                        0,
                        text,
                        len(text),
                        link_chars,
                    )
                )
                self._count(self.nodes[-1])
            self.pieces, self.link_chars = [], 0

    def _pop(self) -> Node:
        self._end_text()
        if self.link_from >= len(self.path):
            self.link_from = 0
        if self.unseen_from >= len(self.path):
            self.unseen_from = 0
        node = self.nodes[self.path.pop()]
        self.open_tags[node.tag] -= 1
        if node.chars or not self.path:
            self._count(node)
        else:
            self.nodes.pop()
        return node

    def _count(self, node: Node) -> None:
        node.end = len(self.nodes)
        if node.parent >= 0:
            self.nodes[node.parent].chars += node.chars
            self.nodes[node.parent].link_chars += node.link_chars


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's cue bitmask and whether it is hidden."""
    cues, hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", value)):
                cues |= _CUE_BIT_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            hidden = True
    return cues, hidden
