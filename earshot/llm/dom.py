"""Lenient HTML parser that builds a tree of block elements, with inline markup flattened into text leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"

# Elements nested deeper than this are flattened into their ancestor, keeping their text.
MAX_DEPTH = 120

# Standard HTML elements, grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    *"p pre blockquote ul ol li dl dt dd figure figcaption caption hr hgroup summary".split(),
}
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
CONTAINER_TAGS = TABLE_TAGS | {
    *"article main section div center address details".split()
}
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form fieldset menu dialog".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
CONTROL_TAGS = frozenset("button select svg canvas template object audio video".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset("html head body".split())
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ["td", "th"], {"td", "th", *IMPLICITLY_CLOSED_BY["tr"]}
) | dict.fromkeys(["p", *HEADING_TAGS], BLOCK_TAGS)

# Keywords in class, id and role attributes that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_RE = re.compile(
    rf"<(?:(script|style|title|textarea|noscript|iframe)(?=[\s>]){ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTES_PATTERN})>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(slots=True, eq=False)
class Node:
    """A block element or text block. Two nodes can be aligned only if they have the same ``label``."""

    tag: str
    label: str
    is_furniture: bool = False
    is_article: bool = False
    text: str = ""
    link_chars: int = 0
    children: list["Node"] = field(default_factory=list)

    def walk(self, allowed_tags: frozenset[str] = BLOCK_TAGS) -> Iterator["Node"]:
        """Yield this node and its descendants in document order.

        Skips subtrees rooted at a boilerplate node or at a descendant whose tag is not in ``allowed_tags``.
        """
        stack = [self]
        while stack:
            if not (node := stack.pop()).is_furniture and (
                node is self or node.tag in allowed_tags
            ):
                yield node
                stack.extend(reversed(node.children))


def parse_html(html: str) -> Node:
    """Parse any string into a tree. Unmatched end tags are ignored and missing ones are implied."""
    builder, position = _TreeBuilder(), 0
    for markup in MARKUP_RE.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if tag and (tag := tag.lower()) not in IGNORED_TAGS:
            builder.end(tag) if is_end_tag else builder.start(tag, attributes)
    builder.add_text(html[position:])
    builder.end_text()
    return builder.open[0].block


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    block_depth: int
    in_link: bool
    is_muted: bool


class _TreeBuilder:
    def __init__(self):
        self.open = [_OpenElement("", Node("body", "body"), 0, False, False)]
        self.too_deep = Counter()
        self.parts, self.link_chars = [], 0

    def add_text(self, raw_text: str) -> None:
        if not self.open[-1].is_muted:
            self.parts.append(text := unescape(raw_text))
            self.link_chars += len(text.strip()) if self.open[-1].in_link else 0

    def end_text(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.open[-1].block.children.append(
                Node(
                    TEXT_TAG,
                    TEXT_TAG,
                    text=text,
                    link_chars=min(self.link_chars, len(text)),
                )
            )
        self.parts, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_text()
            while tag in IMPLICITLY_CLOSED_BY.get(self.open[-1].block.tag, ()):
                del self.open[self.open[-1].block_depth :]
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            self.parts.append(" " if tag == "br" else "")
        elif len(self.open) > MAX_DEPTH:
            self.too_deep[tag] += 1
        else:
            self._push(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_text()
        if self.too_deep.get(tag):
            self.too_deep[tag] -= 1
            return
        stop_depth = (
            0 if tag in BLOCK_TAGS or tag in CONTROL_TAGS else self.open[-1].block_depth
        )
        for depth in range(len(self.open) - 1, stop_depth, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def _push(self, tag: str, attributes: str) -> None:
        _, block, block_depth, in_link, skip_text = self.open[-1]
        name, keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", frozenset(), False)
        )
        is_boilerplate = (
            is_hidden
            or tag in BOILERPLATE_TAGS
            or tag in CONTROL_TAGS
            or not BOILERPLATE_WORDS.isdisjoint(keywords)
        )
        if tag not in BLOCK_TAGS:
            in_link = in_link or (tag == "a" and "href" in attributes.lower())
            self.open.append(
                _OpenElement(
                    tag, block, block_depth, in_link, skip_text or is_boilerplate
                )
            )
            return
        if tag == "header" and any(ancestor.tag == "article" for ancestor in self.open):
            is_boilerplate = is_hidden
        if tag == "main" or (
            tag == "h1" and any(ancestor.block.is_article for ancestor in self.open)
        ):
            # Ancestors of the main content, such as a page-wide form, are layout wrappers rather than boilerplate.
            for ancestor in self.open:
                ancestor.block.is_furniture &= (
                    ancestor.block.tag in BOILERPLATE_TAGS - {"form"}
                )
        is_article = tag in ("article", "main") or not ARTICLE_WORDS.isdisjoint(
            keywords
        )
        block.children.append(
            node := Node(tag, f"{tag} {name}", is_boilerplate, is_article)
        )
        self.open.append(_OpenElement(tag, node, len(self.open), in_link, skip_text))


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's first class, id or role with digits removed, its keywords, and whether it is hidden."""
    values = {
        name: "".join(value_groups)
        for name, *value_groups in ATTRIBUTE_RE.findall(attributes.lower())
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    names = " ".join(
        values[name] for name in ("class", "id", "role") if name in values
    ).split()
    if not names:
        return "", frozenset(), is_hidden
    # Skip names that describe a layout ("has-sidebar") or topic ("tag-social") rather than the element itself.
    filtered_names = " ".join(
        name for name in names if not re.match(r"(has|with|no|tag|category)[-_]", name)
    )
    return (
        re.sub(r"\d+", "", names[0]),
        frozenset(re.findall(r"[a-z0-9]+", filtered_names)),
        is_hidden,
    )
