"""An HTML parser that extracts a page's visible DOM nodes and tolerates malformed markup."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

from reelmine.llm.kernels.lexicon import Lexicon

# Training pages use this attribute to label an element and its descendants as `main` or `other`.
LABEL_ATTRIBUTE = "data-label"
UNLABELED, OTHER, MAIN = -1, 0, 1

# HTML tags grouped by semantic role. The groups are used as model features.
TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "margin": "nav menu aside dialog",
    "header": "header",
    "footer": "footer address",
    "form": "form fieldset",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quotation": "blockquote pre figure figcaption",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
}
_NAME_GROUPS = ("story_name", "content_name", "suspect_name")
NODE_FLAGS = {name: 1 << bit for bit, name in enumerate([*TAG_GROUPS, *_NAME_GROUPS])}
# Bitmasks of the flags that suggest main content or boilerplate.
CONTENT_MASK = (
    NODE_FLAGS["article"]
    | NODE_FLAGS["main"]
    | NODE_FLAGS["story_name"]
    | NODE_FLAGS["content_name"]
)
BOILERPLATE_TAG_MASK = NODE_FLAGS["margin"] | NODE_FLAGS["footer"] | NODE_FLAGS["form"]
BOILERPLATE_MASK = BOILERPLATE_TAG_MASK | NODE_FLAGS["suspect_name"]
# Minimum absolute log-odds for an element's name to set a flag.
_LOG_ODDS_THRESHOLD = 2.0

_TAG_FLAGS = {
    tag: NODE_FLAGS[name] for name, tags in TAG_GROUPS.items() for tag in tags.split()
}
_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OPENING_HEADING = re.compile(r"\s*<h[1-6][^>]*>(?:<[^/][^>]*>)*([^<]*)", re.IGNORECASE)
_SENTENCE_ENDS, _LOOK_AHEAD = ".!?。", 1_000
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Void elements, elements whose content is not body text, and block-level elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "title script style noscript template svg iframe object canvas audio video noframes noembed "
    "select datalist textarea button label".split()
)
_BLOCK_TAGS = {
    *_TAG_FLAGS,
    *"body div section center details summary hgroup legend".split(),
}
_HEADING_TAGS = {"h1", *TAG_GROUPS["heading"].split()}
_LINK_TARGETS = {*_HEADING_TAGS, "section", "p", "a", "span"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    **dict.fromkeys([*_HEADING_TAGS, "p"], _HEADING_TAGS),
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    "li": {"li"},
}


class Node(NamedTuple):
    """An element or text node. Nodes are indexed in document order, parents before children."""

    parent: int
    depth: int
    is_text: bool
    marks: int
    inherited_marks: int
    promising: int  # nearest ancestor-or-self element matching CONTENT_MASK
    suspect: int
    label: int
    name_odds: int = 0  # name-based log-odds of containing main content, scaled by 10
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    title_chars: int = (
        0  # equals `chars` if the page title starts with the text's prefix, else 0
    )


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_tag: str
    is_hidden: bool
    is_block: bool


class Page(HTMLParser):
    """A parsed page: its `nodes`, plus raw `texts` and tokenized `names` keyed by node index.

    An inline element only becomes a node if its name suggests boilerplate and it lies between
    sentences, so filtering nodes never removes words from a sentence or from code. Texts are padded
    with a space at block boundaries, so any subset of them can be concatenated directly.
    """

    def __init__(self, html: str, lexicon: Lexicon = Lexicon({})):
        super().__init__()
        self.nodes = [Node(0, 0, False, 0, 0, 0, 0, UNLABELED)]
        self.texts: dict[int, str] = {}
        self.names: dict[int, list[str]] = {}
        self._lexicon, self._tag_start = lexicon, 0
        self._open = [_OpenElement("", 0, "", False, True)]
        self._levels_of: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        self._link_chars, self._title = 0, ""
        self.feed(html)
        self.close()
        self._end_text(at_block=True)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._pending.append(" " if tag in ("br", "hr") else "")
            return
        is_block = tag in _BLOCK_TAGS or "-" in tag and not self._is_in_running_text()
        while is_block and self._open[-1].block_tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self._open[-1].block_tag)
        parent = self._open[-1]
        label, is_hidden = _read_attributes(tag, attrs)
        is_hidden |= parent.is_hidden or tag in _INVISIBLE_TAGS
        node_id = parent.node
        if not is_hidden:
            tokens = self._name_tokens(tag, attrs)
            main_odds, story_odds = self._lexicon.log_odds(tokens) if tokens else (0, 0)
            flags = _TAG_FLAGS.get(tag, 0) | _get_name_flags(main_odds, story_odds)
            if (
                is_block
                or label != UNLABELED
                or flags & BOILERPLATE_MASK
                and self._stands_alone(tag)
            ):
                self._end_text(is_block)
                node_id = self._add_element(flags, label, round(10 * main_odds))
                self.names[node_id] = tokens
        self._levels_of[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag, node_id, tag if is_block else parent.block_tag, is_hidden, is_block
            )
        )

    def handle_endtag(self, tag: str) -> None:
        levels = self._levels_of[tag]
        if not levels:
            self._pending.append(" " if tag in ("p", "br") else "")
            return
        level = levels[-1]
        element = self._open[levels[-1]]
        is_formatting = (
            element.node == self._open[level - 1].node and not element.is_hidden
        )
        # A misnested formatting end tag, as in <b><p>x</b>y, leaves the block open.
        if is_formatting and tag != "a" and element.node != self._open[-1].node:
            return
        while len(self._open) > level:
            if self._open[-1].node != self._open[-2].node:
                self._end_text(self._open[-1].is_block)
            self._levels_of[self._open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pending.append(data)
            self._link_chars += len(data.strip()) if self._levels_of["a"] else 0
        elif self._open[-1].tag == "title":
            self._title = self._title or data.strip()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; older `HTMLParser` versions may raise."""
        return self.parse_bogus_comment(i, report)

    def parse_starttag(self, i: int) -> int:
        """Record the tag's start offset so that its handler can look ahead."""
        self._tag_start = i
        return super().parse_starttag(i)

    def _ahead(self) -> str:
        start = self._tag_start + len(self.get_starttag_text())
        return self.rawdata[start : start + _LOOK_AHEAD]

    def _last_character(self) -> str:
        return "".join(self._pending[-4:]).rstrip()[-1:]

    def _is_in_running_text(self) -> bool:
        return self._open[-1].block_tag in ("p", "pre", *_HEADING_TAGS) or bool(
            self._last_character()
        )

    def _stands_alone(self, tag: str) -> bool:
        """Return whether the current inline element is outside any sentence or code."""
        if self._levels_of["pre"] or self._levels_of["code"]:
            return False
        next_char = self._ahead().partition(f"</{tag}>")[2].lstrip()[:1]
        ends_at_boundary = next_char == "<" or next_char.isupper()
        return ends_at_boundary and self._last_character() in _SENTENCE_ENDS

    def _name_tokens(self, tag: str, attrs: list[tuple[str, str | None]]) -> list[str]:
        """Return an element's name tokens, prefixing those from an anchor id with `#`.

        Anchor ids usually describe a section's topic, which could be "search" or "advertising".
        """
        tokens = _tokenize_name(tag) if "-" in tag else []
        for name, value in attrs:
            if value and name in _NAMING_ATTRIBUTES and tag not in ("html", "body"):
                words = _tokenize_name(value)
                is_anchor = name == "id" and (
                    tag in _LINK_TARGETS or self._is_headed_by(words)
                )
                tokens += [f"#{word}" for word in words] if is_anchor else words
        return tokens

    def _is_headed_by(self, words: list[str]) -> bool:
        heading = _OPENING_HEADING.match(self._ahead())
        return bool(heading) and set(words) <= set(_tokenize_name(heading[1]))

    def _add_element(self, flags: int, label: int, name_odds: int) -> int:
        node_id = len(self.nodes)
        parent_id = self._open[-1].node
        parent = self.nodes[parent_id]
        self.nodes.append(
            Node(
                parent_id,
                parent.depth + 1,
                False,
                flags,
                parent.inherited_marks | flags,
                node_id if flags & CONTENT_MASK else parent.promising,
                node_id if flags & BOILERPLATE_MASK else parent.suspect,
                parent.label if label == UNLABELED else label,
                name_odds,
            )
        )
        return node_id

    def _end_text(self, at_block: bool) -> None:
        separator = " " if at_block else ""
        raw = "".join(self._pending) + separator
        if not raw or raw.isspace():
            self._pending = [raw[:1]]
            return
        parent_id = self._open[-1].node
        n_chars = len(" ".join(raw.split()))
        parent = self.nodes[parent_id]
        self.texts[len(self.nodes)] = raw
        counts = (
            n_chars,
            min(self._link_chars, n_chars),
            raw.count(".") + raw.count(","),
        )
        title_chars = n_chars * self._title.startswith(raw[:40].strip())
        self.nodes.append(
            Node(parent_id, parent.depth + 1, True, *parent[3:9], *counts, title_chars)
        )
        self._pending, self._link_chars = [separator], 0


def _read_attributes(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return an element's label and whether it is hidden."""
    label, is_hidden = UNLABELED, False
    for name, value in attrs:
        if name == LABEL_ATTRIBUTE:
            label = {"main": MAIN, "other": OTHER}.get(value, UNLABELED)
        elif name == "hidden" or name == "style" and _HIDING_STYLE.search(value or ""):
            is_hidden = tag not in ("html", "body")
    return label, is_hidden


def _tokenize_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _get_name_flags(main_odds: float, story_odds: float) -> int:
    if main_odds >= _LOG_ODDS_THRESHOLD:
        return NODE_FLAGS["story_name" if story_odds > 0 else "content_name"]
    return NODE_FLAGS["suspect_name"] if main_odds <= -_LOG_ODDS_THRESHOLD else 0
