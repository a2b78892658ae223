"""Parse an HTML page into a tree of layout nodes and text blocks, for use on executors.

A layout node is a container element, or any block element with a class or id. Plain paragraphs, headings and list
items are not layout nodes. Their text is grouped into one content node under the enclosing layout node.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Layout node categories inferred from the markup. FURNITURE marks boilerplate.
PLAIN, FURNITURE, MAIN, ARTICLE = range(4)

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
TABLE_TAGS = set("tbody td tfoot th thead tr".split())
CONTAINER_TAGS = (
    set(
        "article aside center dialog div footer form header main menu nav ol section table ul".split()
    )
    | TABLE_TAGS
)
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hr li p pre summary".split()
)
BLOCK_TAGS |= CONTAINER_TAGS | HEADING_TAGS
# A start tag implicitly closes an open element in the first set, unless one in the second set is open inside it.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate around an article.
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist"
    " comments complementary consent contentinfo cookie cookies copyright discussion disqus footer masthead menu modal"
    " nav navbar navigation newsletter notice pagination popup promo related replies reply respond share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar".split()
)
# Classes such as has-sidebar or tag-social describe an element's context or topic, not the element itself.
MODIFIER_CLASS_PATTERN = re.compile(r"(has|with|no|tag|category|layout)[-_]")
HIDDEN_STYLE_PATTERN = re.compile(r"display:\s*none|visibility:\s*hidden")


@dataclass
class Node:
    """A layout or content node. `key` hashes the path from the root, so equivalent nodes across a site share it."""

    key: int
    parent: int
    marking: int = PLAIN
    # Number of occurrences on the page for a layout node, or number of text blocks for a content node.
    count: int = 0
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False
    layout: list[str] = field(default_factory=list)
    seen: Counter = field(default_factory=Counter)


def digest(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_outline(html: str, site: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Return a page's nodes, parents first, and its text blocks as (node index, text) pairs in document order."""
    parser = _OutlineParser(site)
    parser.feed(_sanitize_html(html))
    parser.close()
    parser.end_block()
    return parser.nodes, parser.blocks


def _sanitize_html(html: str) -> str:
    """Neutralize marked sections and oversized numeric character references, which make the parser raise, and strip
    an unterminated trailing tag, which takes quadratic time to parse. Browsers do not render these either.
    """
    if unterminated_tag := re.compile("<[a-zA-Z/!?]").search(html, html.rfind(">") + 1):
        html = html[: unterminated_tag.start()]
    return re.sub("&#[0-9]{100,};?", "\ufffd", html.replace("<![", "<! ["))


class _OutlineParser(HTMLParser):
    def __init__(self, site: str):
        super().__init__()
        self.nodes = [Node(digest(site), parent=-1)]
        self.index: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[int, str]] = []
        self.stack = [("", 0)]
        # Maps each tag to the stack depths at which it is open.
        self.open: dict[str, list[int]] = defaultdict(list)
        self.n_unread = self.link_chars = 0
        self.pieces: list[str] = []

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._end_implied(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self.stack.append(
                (
                    tag,
                    self._box_for(
                        tag, {name: value or "" for name, value in attributes}
                    ),
                )
            )
            self.open[tag].append(len(self.stack))
            self.n_unread += tag in SKIPPED_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self.open[tag] and closed_tag != tag:
            if self.stack[-1][1] != self.stack[-2][1]:
                self.end_block()
            closed_tag, _ = self.stack.pop()
            self.open[closed_tag].pop()
            self.n_unread -= closed_tag in SKIPPED_TAGS

    def handle_data(self, data: str) -> None:
        if not self.n_unread:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.open["a"] else 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            index = self._child(self.stack[-1][1], "text")
            self.blocks.append((index, text))
            self.nodes[index].chars += len(text)
            self.nodes[index].link_chars += (
                0 if self.open["h1"] else min(self.link_chars, len(text))
            )
            self.nodes[index].has_headline |= bool(self.open["h1"])
        self.pieces, self.link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        """Close open elements whose optional end tag is implied by `tag`."""
        if self.open["p"] and not self.n_unread:
            self.handle_endtag("p")
        closable_tags, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(map(self.open.get, closable_tags)):
            innermost_tag = max(
                closable_tags | scope_tags, key=lambda name: self.open[name][-1:]
            )
            if innermost_tag in closable_tags:
                self.handle_endtag(innermost_tag)

    def _box_for(self, tag: str, attributes: dict[str, str]) -> int:
        """Return the index of the layout node for an element's content: its own, or the enclosing one."""
        parent = self.stack[-1][1]
        identifiers = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        category = self._marking(tag, identifiers, attributes)
        if tag not in BLOCK_TAGS and category == PLAIN:
            return parent
        parent_node = self.nodes[parent]
        label = f"{tag} {category} {identifiers and re.sub('[0-9]+', '', identifiers)}"
        parent_node.layout.append(label)
        if category == PLAIN and not identifiers:
            if tag not in CONTAINER_TAGS or (
                tag in TABLE_TAGS and self.open["article"]
            ):
                return parent
            parent_node.seen[tag] += 1
            label += str(parent_node.seen[tag])
        self.end_block()
        return self._child(parent, label, category)

    def _marking(self, tag: str, identifiers: str, attributes: dict[str, str]) -> int:
        if "hidden" in attributes or (
            "style" in attributes and HIDDEN_STYLE_PATTERN.search(attributes["style"])
        ):
            return FURNITURE
        words = set()
        if identifiers and not self.open["pre"] and tag not in HEADING_TAGS:
            non_modifiers = " ".join(
                name
                for name in identifiers.split()
                if not MODIFIER_CLASS_PATTERN.match(name)
            )
            words = {
                word.lower()
                for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", non_modifiers)
            }
        if not words.isdisjoint(BOILERPLATE_KEYWORDS):
            return FURNITURE
        if tag == "header" or words == {"header"}:
            return PLAIN if self.open["article"] or self.open["main"] else FURNITURE
        if tag in BOILERPLATE_TAGS:
            return FURNITURE
        return (
            ARTICLE
            if tag == "article"
            else MAIN if "main" in (tag, attributes.get("role")) else PLAIN
        )

    def _child(self, parent: int, label: str, category: int = PLAIN) -> int:
        index = self.index.setdefault((parent, label), len(self.nodes))
        if index == len(self.nodes):
            self.nodes.append(
                Node(digest(label, self.nodes[parent].key), parent, category)
            )
        self.nodes[index].count += 1
        return index
