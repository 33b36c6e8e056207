"""Synthetic labeled training pages, generated by filling random layouts with words from a crawl.

Pages with semantic markup provide their own labels, but a model trained only on those would learn
nothing except the markup. These layouts put the same components into named `div`s, unnamed `div`s
and tables, with short articles and long comments, so the model must also learn density and position.
"""

import random
from collections.abc import Iterator, Sequence
from html import escape

import pyarrow as pa

from reelmine.llm.kernels.dom import LABEL_ATTRIBUTE

# Common class and id names for ads and notices, and for user comments.
_BOILERPLATE_NAMES = (
    "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo "
    "banner cookie cookies consent gdpr notice alert popup modal overlay dialog paywall "
    "disclaimer newsletter subscribe signup login search form cta share sharing social "
    "werbung anzeige reklame publicite pub publicidad anuncio pubblicita"
)
_COMMENT_NAMES = (
    "comment comments comments commentlist reply replies respond responses discussion disqus "
    "feedback kommentare commentaires comentarios commenti"
)
# Topics for article sections. Most of these words are also used as boilerplate names.
_TOPIC_NAMES = (
    "introduction results summary discussion feedback responses related search social legal links "
    "notice popular sharing advertising consent form cookies menu navigation header tags"
)
# Maps each component type to its semantic tag (if any) and its common class and id names.
_PARTS = {
    "story": ("article", "article story post entry prose hentry content main-content"),
    "story_body": (None, "article-body entry-content post-content text"),
    "story_head": ("header", "entry-header article-head"),
    "column": ("main", "main content primary page"),
    "wrapper": (None, "wrapper container row page layout content has-sidebar"),
    "header": ("header", "header masthead site-header top topbar toolbar"),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumb breadcrumbs pagination links",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside rail widget secondary complementary related recommended popular "
        "trending tags related-posts",
    ),
    "footer": (
        "footer",
        "footer site-footer foot colophon copyright legal contentinfo",
    ),
    "insert": (None, _BOILERPLATE_NAMES),
    "comments": (None, _COMMENT_NAMES),
    "comment": ("article", "comment reply post item"),
    "teaser": ("article", "teaser card item post"),
}


def labeled_pages(
    batches: Iterator[pa.RecordBatch], words: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Generate an `html` page for each `id`, with element labels that mark the main content."""
    words = words or ["word", "after", "word."]
    for batch in batches:
        pages = [
            _Layout(words, random.Random(seed)).page()
            for seed in batch["id"].to_pylist()
        ]
        yield pa.record_batch({"html": pa.array(pages, pa.string())})


class _Layout:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._chance = words, rng
        # Probabilities that a component uses its semantic tag, or otherwise a descriptive name.
        self._semantic, self._named = rng.choice(
            [(1, 1), (0.6, 0.8), (0, 1), (0, 0.6), (0, 0)]
        )
        self._headline = self._text(1, 14)

    def page(self) -> str:
        title = self._maybe(0.6, f"{self._headline} | ") + self._text(1, 3)
        if self._named == 1 and self._is(0.1):
            menu = self._maybe(0.4, self._menu())
            footer = self._maybe(0.4, self._footer())
            label = "main"
            body = menu + self._story("", is_bare=True) + footer
        else:
            label, body = "other", self._framed_story()
        return f'<html><title>{title}</title><body {LABEL_ATTRIBUTE}="{label}">{body}</body></html>'

    def _framed_story(self) -> str:
        inner_comments = self._maybe(0.5, self._comments(always_named=True))
        outer_comments = ""
        if not self._is(0.3 * self._named):
            inner_comments = ""
            outer_comments = self._maybe(0.5, self._comments())
        column = self._maybe(0.3, self._insert()) + self._story(inner_comments)
        column += (
            self._maybe(0.3, self._sidebar())
            + outer_comments
            + self._maybe(0.2, self._form())
        )
        columns = [self._part("column", column) if self._is(0.6) else column]
        for _ in range(self._chance.choice([0, 0, 1, 1, 2])):
            columns.insert(self._chance.choice([0, len(columns)]), self._sidebar())
        middle = "".join(columns)
        if self._is(0.12):
            middle = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>"
        top = [self._maybe(0.6, self._header()), self._maybe(0.7, self._menu())]
        body = self._shuffled([*top, self._maybe(0.4, self._insert())]) + self._wrapped(
            middle
        )
        body += self._shuffled(
            [self._maybe(0.9, self._footer()), self._maybe(0.3, self._insert())]
        )
        return f"<form>{body}</form>" if self._is(0.04) else self._wrapped(body)

    def _story(self, trailing_html: str, is_bare: bool = False) -> str:
        if self._is(0.02 * self._named):
            return ""
        templates = ["<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>"]
        (template,) = self._chance.choices(templates, [14, 3, 1, 2])
        longest = self._chance.choice(
            [4, 40, 120, 120, 250] if self._named else [80, 120, 250]
        )
        blocks = [template.format(self._text(longest // 4, longest))]
        extra_paragraphs = self._chance.choice([0, 1, 2, 3, 5, 8, 14])
        for num_links in self._chance.choices(
            [0, 1, 3], [16, 1, 1], k=extra_paragraphs
        ):
            blocks.append(
                self._maybe(0.25, self._feature()) + self._maybe(0.12, self._intruder())
            )
            links = "".join(
                f" {self._link(2, 14)} {self._text(2, 9)}" for _ in range(num_links)
            )
            blocks.append(
                template.format(self._prose(1, longest // (1 + num_links)) + links)
            )
        if self._is(0.35):
            split_idx = self._chance.randint(1, len(blocks))
            opening = "".join(blocks[:split_idx])
            rest = "".join(blocks[split_idx:])
            blocks = [
                self._section(opening) if self._is(0.5) else opening,
                self._section(rest),
            ]
        body = "".join(blocks)
        while self._is(0.35):
            body = self._part("story_body", body, "main")
        tag = self._chance.choices(["h1", "h2"], [9, 1])[0]
        headline = self._maybe(
            0.92, f'<{tag} {LABEL_ATTRIBUTE}="main">{self._headline}</{tag}>'
        )
        headline = self._part("story_head", headline) if self._is(0.2) else headline
        outer_title, inner_title = (
            (headline, "") if self._is(0.1 * self._named) else ("", headline)
        )
        content = inner_title + body
        if self._is(0.12):
            continuation = (
                self._feature() if self._is(0.5) else f"<h2>{self._text(1, 6)}</h2>"
            )
            continuation += template.format(self._text(longest // 2, longest))
            advert = self._part("insert", self._text(2, 20), always_named=True)
            content = f"<div>{content}</div>{advert}<div>{continuation}</div>"
        content += self._maybe(0.3, self._intruder()) + trailing_html
        if is_bare:
            return outer_title + content
        return outer_title + self._part(
            "story", content, "main", always_named=bool(outer_title)
        )

    def _section(self, content: str) -> str:
        """Wrap content in an article section whose topic id may resemble a boilerplate name."""
        if not content or self._is(0.3):
            return f"<section>{content}</section>"
        topic = self._chance.sample(_TOPIC_NAMES.split(), self._chance.randint(1, 2))
        heading = self._maybe(0.8, f"<h2>{' '.join(topic)}</h2>")
        tag = "div" if heading and self._named and self._is(0.3) else "section"
        return f'<{tag} id="{"-".join(topic)}">{heading}{content}</{tag}>'

    def _feature(self) -> str:
        """Generate a non-paragraph article element, such as a heading, list or table."""
        items = [self._prose(1, 14) for _ in range(self._chance.randint(2, 4))]
        rows = "".join(f"<tr><td>{self._text(1, 3)}<td>{item}" for item in items)
        return self._chance.choice(
            [
                f"<h2>{self._text(1, 8)}</h2>",
                f"<h3>{self._text(1, 8)}</h3>",
                f"<ul>{''.join(f'<li>{item}</li>' for item in items)}</ul>",
                f"<blockquote><p>{self._text(3, 60)}</p></blockquote>",
                f"<pre>{self._text(3, 60)}</pre>",
                f"<figure><img><figcaption>{self._text(2, 20)}</figcaption></figure>",
                f"<table>{rows}</table>",
                f"<ol>{''.join(f'<li>{item}</li>' for item in items)}</ol>",
                f"<dl>{''.join(f'<dt>{self._text(1, 3)}<dd>{item}' for item in items)}</dl>",
                f"<div><pre>{self._text(3, 60)}</pre></div>",
            ]
        )

    def _intruder(self) -> str:
        """Generate in-article boilerplate. If unnamed, it is detectable only by its links."""
        kind = self._chance.choice(["insert", "insert", "sidebar", "footer"])
        named_block = self._part(kind, self._paragraphs(2, 40), always_named=True)
        return self._chance.choice(
            [named_block, named_block, self._menu(), self._form()]
        )

    def _header(self) -> str:
        tag = self._chance.choice(["div", "p", "h1", "h2"])
        site_name = (
            f"<{tag}>{self._link(1, 3) if self._is(0.7) else self._text(1, 3)}</{tag}>"
        )
        extras = self._maybe(0.4, self._paragraphs(1, 20)) + self._maybe(
            0.5, self._menu()
        )
        return self._part("header", site_name + extras)

    def _menu(self) -> str:
        return self._part("menu", self._links(self._chance.choice([1, 2, 9])))

    def _sidebar(self) -> str:
        teasers = "".join(
            self._part(
                "teaser", f"<h3>{self._link(3, 9)}</h3>{self._paragraphs(1, 35)}"
            )
            for _ in range(self._chance.randint(1, 3))
        )
        choices = [
            self._links(9),
            teasers,
            self._paragraphs(2, 90 if self._named else 40),
        ]
        contents = self._chance.sample(choices, self._chance.randint(1, 2))
        heading = self._maybe(0.6, f"<h3>{self._text(1, 3)}</h3>")
        return self._part("sidebar", heading + "".join(contents))

    def _footer(self) -> str:
        return self._part(
            "footer", self._maybe(0.4, self._links(2)) + self._paragraphs(2, 35)
        )

    def _insert(self) -> str:
        return self._part(
            "insert", self._paragraphs(1, 45) + self._maybe(0.4, self._link(1, 3))
        )

    def _form(self) -> str:
        return (
            f'<form {LABEL_ATTRIBUTE}="other">{self._paragraphs(1, 30)}<input></form>'
        )

    def _comments(self, always_named: bool = False) -> str:
        longest = self._chance.choice([20, 60, 160] if self._named else [20, 50])
        byline = self._chance.choice(
            ["", "<div>{}</div>", "<b>{}</b> ", "<p><a>{}</a></p>"]
        )
        comments = [
            byline.format(self._text(1, 4)) + self._paragraphs(2, longest)
            for _ in range(self._chance.choice([1, 2, 3, 7]))
        ]
        comments_html = "".join(self._part("comment", comment) for comment in comments)
        if self._is(0.25):
            comments_html = (
                f"<ol>{''.join(f'<li>{comment}</li>' for comment in comments)}</ol>"
            )
        heading = self._maybe(0.6, f"<h3>{self._text(1, 2)}</h3>")
        return self._part(
            "comments", heading + comments_html, always_named=always_named
        )

    def _part(
        self, kind: str, content: str, label: str = "other", always_named: bool = False
    ) -> str:
        tag, names = _PARTS[kind]
        name = (
            self._chance.choice(names.split())
            if always_named or self._is(self._named)
            else ""
        )
        if tag and self._is(self._semantic):
            name = self._maybe(0.3, name)
        else:
            tag = "p" if "<" not in content and self._is(0.4) else "div"
            tag = "section" if name and self._is(0.25) else tag
        if kind == "story" and name and self._is(0.15):
            subject = self._chance.choice(
                f"{_BOILERPLATE_NAMES} {_COMMENT_NAMES}".split()
            )
            name += self._chance.choice([" tag-{}", " category-{}", " {}-open"]).format(
                subject
            )
        attribute = (
            "id" if name not in _TOPIC_NAMES.split() and self._is(0.45) else "class"
        )
        return (
            f'<{tag} {attribute}="{name}" {LABEL_ATTRIBUTE}="{label}">{content}</{tag}>'
        )

    def _wrapped(self, content: str) -> str:
        while self._is(0.35):
            content = self._part("wrapper", content)
        return content

    def _links(self, longest: int) -> str:
        links = [self._link(1, longest) for _ in range(self._chance.randint(2, 6))]
        if self._is(0.4):
            return self._chance.choice([" ", " | "]).join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _paragraphs(self, max_paragraphs: int, longest: int) -> str:
        if self._is(0.35):
            return self._prose(2, longest)
        return "".join(
            f"<p>{self._prose(2, longest)}</p>"
            for _ in range(self._chance.randint(1, max_paragraphs))
        )

    def _prose(self, shortest: int, longest: int) -> str:
        link_suffix = self._maybe(0.15, f" {self._link(1, 4)} {self._text(1, 9)}")
        return self._text(shortest, longest) + link_suffix

    def _link(self, shortest: int, longest: int) -> str:
        return f'<a href="/">{self._text(shortest, longest)}</a>'

    def _text(self, shortest: int, longest: int) -> str:
        """Sample consecutive words from the crawl, with a bias toward shorter texts."""
        count = shortest + int((longest - shortest + 1) * self._chance.random() ** 1.5)
        start = self._chance.randrange(len(self._words))
        return escape(
            " ".join(self._words[(start + n) % len(self._words)] for n in range(count))
        )

    def _shuffled(self, parts: list[str]) -> str:
        return "".join(self._chance.sample(parts, len(parts)))

    def _maybe(self, probability: float, part: str) -> str:
        return part if self._is(probability) else ""

    def _is(self, probability: float) -> bool:
        return self._chance.random() < probability
