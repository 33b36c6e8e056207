"""Tests for main text extraction on pages unseen during training. All pages are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmine.llm.extraction import (
    extract_main_text,
    fit_extractor,
    build_training_pages,
)
from reelmine.llm.kernels.dom import Page
from reelmine.llm.kernels.node_features import Extractor, Pages
from tests.support.comparison import to_dict, to_sorted_rows
from tests.support.frames import create_df

SCHEMA = "page_id bigint, html string, text string, result string, document string"
FIRST_PARAGRAPH = (
    "The council met on Monday, and after a debate it agreed to repair the old bridge. "
    * 3
)
SECOND_PARAGRAPH = (
    "Work is to begin in spring, provided that the river stays low and the money arrives. "
    * 2
)
COMMENT_TEXT = (
    "I have lived here for years, and I tell you that nothing will ever come of this. "
    * 4
)
NAV_LINKS = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/c>Contact us</a></ul>"
ADVERT = "<div class=ad>Buy now, pay later.</div>\n"
ARTICLE_HTML = f"<h1>Bridge to be repaired</h1><p>{FIRST_PARAGRAPH}</p><h2>Next steps</h2><p>{SECOND_PARAGRAPH}</p><p>Yes.</p>"
ARTICLE_TEXT = (
    f"Bridge to be repaired {FIRST_PARAGRAPH}Next steps {SECOND_PARAGRAPH}Yes."
)
LAYOUTS = [
    f"<header><h1>Daily</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{COMMENT_TEXT}</article></section></main>"
    f"<aside><p>{COMMENT_TEXT}</aside><footer>All rights reserved.</footer>",
    f"<div id=cookieBar>We use cookies, as everybody does.</div><div class=top-menu>{NAV_LINKS}</div>"
    f"<div class='page has-sidebar'><div class=post>{ARTICLE_HTML}<div class=ad-slot>Buy now, pay later."
    f"</div></div><div class=sidebar><p>{COMMENT_TEXT}</div></div><div id=foot>Imprint</div>",
    f"<div class=x1>{NAV_LINKS}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div><div class=x4>{NAV_LINKS}"
    "</div></div><div class=x5>Made with care.</div>",
    f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<td>{NAV_LINKS}</table><p>All rights reserved.",
    f"<form><nav>{NAV_LINKS}</nav><div id=content>{ARTICLE_HTML}</div><footer>Imprint</footer></form>",
    f"<article>{ARTICLE_HTML}<form><p>Sign up for our letter.</p><input><button>Go</button></form>"
    f"<div class=comments><h3>3 replies</h3>{f'<div><p>{COMMENT_TEXT}</p></div>' * 9}</div></article>",
    f"<main>{ARTICLE_HTML}<aside>{COMMENT_TEXT}</aside></main><div class=notice><p>{COMMENT_TEXT}</p></div>",
    f"<div>{NAV_LINKS}</div><div><div>{ARTICLE_HTML}</div><div><h3>Replies</h3>"
    f"{f'<div><a href=/u>Sam</a><p>{COMMENT_TEXT}</p></div>' * 3}</div></div><div>Imprint</div>",
    f"<nav>{NAV_LINKS}</nav><div class=post>{ARTICLE_HTML.replace('</h1>', '</h1><div class=entry-content>')}"
    "</div></div><footer>Imprint</footer>",
    f"<UL CLASS=NAV><LI>Home</UL><CENTER><FONT>{ARTICLE_HTML}</FONT></CENTER><P CLASS=legal>{COMMENT_TEXT}",
    f"<p class=notice>{COMMENT_TEXT}</p><article>{ARTICLE_HTML}<p class=ad>{COMMENT_TEXT}</p></article>",
    f"<nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML.replace(SECOND_PARAGRAPH, f'<a>{SECOND_PARAGRAPH[:120]}</a>{SECOND_PARAGRAPH[120:]}')}",
    f"<article>{ARTICLE_HTML.replace('Yes.', 'Yes. <span class=sponsored>Buy now!</span>')}</article>",
    f"<div>{NAV_LINKS}</div><div><div>{ARTICLE_HTML.replace('<h2>', f'</div>{ADVERT}<div><h2>')}</div></div>"
    "<div>Imprint</div>",
    f"<div role=navigation>{NAV_LINKS}</div><div role=main><section>{ARTICLE_HTML}</section><section "
    f"class=user-comments><p>{COMMENT_TEXT}</section></div><div role=contentinfo>{COMMENT_TEXT}</div>",
    f"<div class='story comments-open tag-ads'>{ARTICLE_HTML}</div><div class=rail>{NAV_LINKS}</div>",
    ARTICLE_HTML,
]
# Maps markup nested in an article to its expected main text.
IN_ARTICLE_CASES = {
    f"<section id=discussion><h2>Discussion</h2><p>{FIRST_PARAGRAPH}</p></section>": f"Discussion {FIRST_PARAGRAPH}",
    f"<section id=social-effects><h2>Effects</h2><p>{FIRST_PARAGRAPH}</p></section>": f"Effects {FIRST_PARAGRAPH}",
    f"<section id=binary-search><p>{FIRST_PARAGRAPH}</p></section>": FIRST_PARAGRAPH,
    f"<div id=related-work><h2>Related work</h2><p>{FIRST_PARAGRAPH}</p></div>": f"Related work {FIRST_PARAGRAPH}",
    f"<h2 id=discussion>Our view</h2><p>{FIRST_PARAGRAPH}</p>": f"Our view {FIRST_PARAGRAPH}",
    "<p>Read <a class=related>the report</a> for details.</p>": "Read the report for details.",
    "<p><span class=sponsor>A bank</span> pays for half of it.</p>": "A bank pays for half of it.",
    "<pre><code>x = 1. <span class=hljs-comment># one</span></code></pre>": "x = 1. # one",
    "<p>It opens (<relative-time>today</relative-time>) at ten.</p>": "It opens (today) at ten.",
    f"<ol class=commentlist><li>{COMMENT_TEXT}<li>{COMMENT_TEXT}</ol>": "",
    f"<section id=comments><h2>Comments</h2><p>{COMMENT_TEXT}</p></section>": "",
    "<div class=werbung>Jetzt kaufen, später zahlen.</div>": "",
}
# Full pages modeled on common CMS templates that the training layouts do not cover.
CMS_LAYOUTS = [
    f"<div id=mw-head>{NAV_LINKS}</div><div class=mw-body><div class=mw-parser-output>{ARTICLE_HTML}</div>"
    f"<div id=catlinks>{NAV_LINKS}</div></div><div id=mw-panel>{NAV_LINKS}</div>"
    "<ul id=footer-info><li>Free",
    f"<div class=wy-grid-for-nav><nav>{NAV_LINKS * 4}</nav><section class=wy-nav-content-wrap><div "
    f"class=rst-content><div role=main>{ARTICLE_HTML}</div><footer>Built by hand.</footer></div>"
    "</section>",
    f"<div class='flex px-4'>{NAV_LINKS}</div><div class='mx-auto max-w-3xl'><div class='mt-8 text-lg'>"
    f"{ARTICLE_HTML}</div><div class='mt-4 border-t'>{NAV_LINKS}</div></div><div class=text-xs>Imprint</div>",
    f"<app-root><app-nav-bar>{NAV_LINKS}</app-nav-bar><app-story-view>{ARTICLE_HTML}</app-story-view>"
    f"<app-comment-list><p>{COMMENT_TEXT}</app-comment-list></app-root>",
    f"<div id=kopf>{NAV_LINKS}</div><div id=inhalt>{ARTICLE_HTML}</div><div id=kommentare><p>{COMMENT_TEXT}</div>"
    "<div id=fuss>Impressum</div>",
    f"<div class=container><div class=row><div class=col-md-8>{ARTICLE_HTML}</div><div class=col-md-4>"
    f"<div class=card><h5>About us</h5>{NAV_LINKS}</div></div></div></div>",
    f"<div id=page><header id=masthead><p>A blog</p>{NAV_LINKS}</header><div id=primary><article "
    f"class='post-7 type-post status-publish'>{ARTICLE_HTML}<div class=sharedaddy>{NAV_LINKS}</div></article>"
    f"<div class=comments-area><ol class=comment-list><li>{COMMENT_TEXT}</ol></div></div></div>",
    f"<div class=c-nav>{NAV_LINKS}</div><div class=l-stack>{ARTICLE_HTML}<div class=c-promo__text>Join us for "
    f"one coin a week.</div></div><div class=c-more><h2>More news</h2>{NAV_LINKS}</div>",
]
MARKUP = "<p> </p> <div> </div> <b> </b> <a> </a> <li> <td> <h1> <br> <![ ]> <!-- --> < & x".split()


@pytest.fixture(scope="module")
def extractor(spark) -> Extractor:
    return fit_extractor(build_training_pages(create_df(spark, [], SCHEMA)))


def test_extracts_article_from_every_layout(spark, extractor):
    long_html = f"<nav>{NAV_LINKS}</nav><article><h1>Long</h1>{f'<p>{SECOND_PARAGRAPH}' * 5_000}</article>"
    cases = [(html, ARTICLE_TEXT) for html in LAYOUTS] + [
        (long_html, f"Long {SECOND_PARAGRAPH * 5_000}".strip())
    ]
    cases += [
        (html, "")
        for html in (None, "", "<script>x()</script>", f"<nav>{NAV_LINKS}</nav>")
    ]
    pages_df = create_df(
        spark,
        [(page_id, html, "x", "x", "x") for page_id, (html, _) in enumerate(cases)],
        SCHEMA,
    )
    extracted_df = extract_main_text(pages_df, extractor)
    expected = {page_id: text for page_id, (_, text) in enumerate(cases)}
    assert to_dict(extracted_df["page_id", "text"]) == expected


def extract_texts(spark, extractor, html_pages: list[str]) -> list[str]:
    extracted_df = extract_main_text(
        create_df(spark, enumerate(html_pages), SCHEMA), extractor
    )
    return list(to_dict(extracted_df["page_id", "text"]).values())


def test_keeps_article_text_with_boilerplate_like_markup(spark, extractor):
    html_pages = [
        f"<nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML}{fragment}</article>"
        for fragment in IN_ARTICLE_CASES
    ]
    expected = [f"{ARTICLE_TEXT} {text}".strip() for text in IN_ARTICLE_CASES.values()]
    assert extract_texts(spark, extractor, html_pages) == expected


def test_precision_and_recall_on_unseen_cms_layouts(spark, extractor):
    expected_counts = Counter(ARTICLE_TEXT.split())
    extracted_counts = [
        Counter(text.split()) for text in extract_texts(spark, extractor, CMS_LAYOUTS)
    ]
    true_positives = sum(
        (counts & expected_counts).total() for counts in extracted_counts
    )
    assert true_positives >= 0.95 * max(
        sum(counts.total() for counts in extracted_counts),
        expected_counts.total() * len(extracted_counts),
    )


def test_learns_boilerplate_class_from_text_repeated_across_pages(spark):
    ad_html = "<div class=mainos>Buy now, pay later.</div>"
    rows = [
        (
            page_id,
            f"<article><h1>{page_id}</h1><p class=lede>Day {page_id}.</p>{ad_html}<p>{FIRST_PARAGRAPH * 2}</article>",
        )
        for page_id in range(20)
    ]
    lexicon = fit_extractor(create_df(spark, rows, SCHEMA), trees=1).lexicon
    assert lexicon.log_odds(["mainos"])[0] < -2 and lexicon.log_odds(["lede"]) == (0, 0)


def test_preserves_all_rows_and_columns(spark, extractor):
    html = "<article><h1>Caf&eacute; &#x1F642;</h1></article>"
    pages_df = create_df(spark, [(None, html, "x", "y", "z")] * 2, SCHEMA)
    extracted_df = extract_main_text(pages_df, extractor)
    assert to_sorted_rows(extracted_df) == [(None, html, "Café 🙂", "y", "z", 6)] * 2
    assert (
        to_sorted_rows(extract_main_text(create_df(spark, [], SCHEMA), extractor)) == []
    )


def test_held_out_layouts_are_extracted_accurately(spark, extractor):
    held_out_df = build_training_pages(
        create_df(spark, [], SCHEMA), layouts=1_000, seed=99
    )
    pages = Pages([row.html for row in held_out_df.collect()], extractor.lexicon)
    is_main = pages.labels()[0] > 0
    is_kept = pages.decode(extractor.trees.log_odds(pages.features()))
    true_positive_chars = pages.node.chars[is_main & is_kept].sum()
    assert true_positive_chars > 0.98 * max(
        pages.node.chars[is_main].sum(), pages.node.chars[is_kept].sum()
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>un<b>broken</b> a&amp;b<br>next<p>block", "unbroken a&b next block"),
        (
            '<title>t</title><script>var t="</p>";</script><!-- c -->x<style>p{}</style>',
            "x",
        ),
        (
            "<div>a<div hidden>b<p>c</div><span style='display: none'>d</span> e</div>f",
            "a e f",
        ),
        ("<b><p>one</b>word</p>1 < 2", "oneword 1 < 2"),
        ("<div>" * 5_000 + "deep", "deep"),
    ],
    ids=["inline", "invisible", "hidden", "broken", "deep"],
)
def test_parses_visible_text(html, text):
    assert "".join(Page(html).texts.values()).split() == text.split()


@given(
    st.lists(st.lists(st.sampled_from(MARKUP)).map("".join), min_size=1),
    st.integers(0, 99),
)
def test_no_node_is_kept_without_its_ancestors(html_pages, seed):
    pages = Pages(html_pages)
    assert np.isfinite(pages.features()).all()
    is_kept = pages.decode(np.random.default_rng(seed).normal(size=len(pages.page)))
    assert is_kept[pages.node.parent[is_kept]].all()


@given(
    st.lists(st.sampled_from(["<div>", "</div>", "<p>x"]), max_size=5),
    st.integers(0, 99),
)
def test_decode_returns_most_likely_valid_labeling(markup, seed):
    pages = Pages(["".join(markup)])
    log_odds = np.random.default_rng(seed).normal(size=len(pages.page))
    labelings = np.array(
        [(True, *rest) for rest in product([False, True], repeat=len(log_odds) - 1)]
    )
    valid_labelings = labelings[
        (labelings <= labelings[:, pages.node.parent]).all(axis=1)
    ]
    assert pages.decode(log_odds) @ log_odds == pytest.approx(
        (valid_labelings @ log_odds).max()
    )


def test_fit_raises_when_no_pages_are_labeled(spark):
    with pytest.raises(ValueError, match="main text"):
        fit_extractor(create_df(spark, [("<p>text",)], "html string"))
