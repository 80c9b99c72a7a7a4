"""Tests for main-text extraction: hand-written pages, held-out layouts and a brute-force check of tree decoding."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.html.boosting import fit_boosted_trees
from tallyhouse.llm.html.dom import Page
from tallyhouse.llm.html.examples import get_node_labels
from tallyhouse.llm.html.extraction import (
    decode_tree,
    extract_main_texts,
    train_extractor,
    with_main_text,
)
from tallyhouse.llm.html.features import Forest
from tallyhouse.llm.html.hints import AMBIGUOUS_WORDS
from tallyhouse.llm.html.layouts import SyntheticLayout
from tests.compare import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tests.llm.pages import HELD_OUT_PAGES
from tests.snapshots import make_df

FIRST = "The river rose by two metres overnight, and by morning the lower town had to be cleared, street by street."
SECOND = "Engineers expect the water to fall again by Friday, although more rain is forecast for the hills."
COMMENT_TEXT = "I have lived here for forty years, and in all that time nobody has cleaned those drains, not even once."
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "Weather")
)
ARTICLE = f"Flood in the valley\n{FIRST}\n{SECOND}"

PAGES = {
    "semantic": f"""<header><h1><a href=/>The Gazette</a></h1><nav><ul>{NAV_LINKS}</ul></nav></header><main><article>
        <header><h1>Flood in the valley</h1></header><p>{FIRST}<div class="ad-slot">Buy boots today.</div><p>{SECOND}
        <footer>Filed under weather</footer></article><section id="comments"><h2>Comments</h2><article><p>{COMMENT_TEXT}
        </article></section></main><aside><p>{COMMENT_TEXT}</aside><footer>&copy; The Gazette</footer>""",
    "classes": f"""<div id=cookieNotice><p>{COMMENT_TEXT}<button>OK</button></div><div class="top-bar"><ul>{NAV_LINKS}</ul></div>
        <div class="wrap has-sidebar"><div class="post"><h1>Flood in the valley</h1><div class="entry-content">
        <p>{FIRST}<p>{SECOND}</div><div class="share"><a href=/s>Share</a></div></div>
        <div class="sidebar"><p>{COMMENT_TEXT}</div>
        <div class="comment-list"><div><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div></div></div><div class="footer">Imprint</div>""",
    "joined": f"""<div class=topnav><ul>{NAV_LINKS}</ul></div><div class=cookiebar>{COMMENT_TEXT}</div><div class=maincontent>
        <h1>Flood in the valley</h1><p>{FIRST}<div class=adbox><p>{COMMENT_TEXT}</div><div class=commentary><p>{SECOND}</div>
        <div class=usercomments><p>{COMMENT_TEXT}</div></div><div class=rightsidebar><p>{COMMENT_TEXT}</div>""",
    "bare": f"""<div><ul>{NAV_LINKS}</ul></div><div><h1>Flood in the valley</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div><a href=/a>Imprint</a> | <a href=/b>Contact</a></div>""",
    "form": f"""<nav><ul>{NAV_LINKS}</ul></nav><article><h1>Flood in the valley</h1><p>{FIRST}</p><form><p>Get our
        letter every week.</p><input><button>Send</button></form><p hidden>{COMMENT_TEXT}</p><p>{SECOND}</p></article>""",
}

# Article fragments with names that also occur in boilerplate, each paired with its expected text.
BOILERPLATE_LOOKALIKES = [
    *[
        (f'<section id="{name}"><p>{COMMENT_TEXT}</section>', COMMENT_TEXT)
        for name in ("side-effects", "binary-search")
    ],
    (
        f'<section id="legal-history"><h2>In court</h2><p>{COMMENT_TEXT}</section>',
        f"In court\n{COMMENT_TEXT}",
    ),
    (
        f'<section id="discussion"><h2>Discussion</h2><p>{COMMENT_TEXT}</section>',
        f"Discussion\n{COMMENT_TEXT}",
    ),
    (
        f'<div id="comments-in-code"><h2>Comments in code</h2><p>{COMMENT_TEXT}</div>',
        f"Comments in code\n{COMMENT_TEXT}",
    ),
    (
        f'<section id="ad-hoc-dams"><h2>Sandbags</h2><p>{COMMENT_TEXT}</section>',
        f"Sandbags\n{COMMENT_TEXT}",
    ),
    (
        '<h2><a href="#next">What next</a></h2><p><a href=/r>The full report</a>',
        "What next\nThe full report",
    ),
    (f'<div class="market-share"><p>{COMMENT_TEXT}</div>', COMMENT_TEXT),
    ('<h2 id="related-work">Related work</h2>', "Related work"),
    ('<h3 id="comments">Comments</h3>', "Comments"),
    (
        '<pre><code>x = 1 <span class="hljs-comment"># the level</span></code></pre>',
        "x = 1 # the level",
    ),
    (
        '<pre><span class="token comment">// metres</span>\nlet x</pre>',
        "// metres let x",
    ),
    (
        '<p>See <a class="related-link" href=/r>our report</a> for the figures.',
        "See our report for the figures.",
    ),
    (f'<section aria-label="Side effects"><p>{COMMENT_TEXT}</section>', COMMENT_TEXT),
    (
        f'<section aria-label="Discussion"><h2>Discussion</h2><p>{COMMENT_TEXT}</section>',
        f"Discussion\n{COMMENT_TEXT}",
    ),
    (
        f'<div data-component="text-block" data-testid="paragraph-3"><p>{COMMENT_TEXT}</div>',
        COMMENT_TEXT,
    ),
    ("<p>The river rose by <input> metres.", "The river rose by metres."),
    (
        "<ul><li><input type=checkbox> Fill sandbags<li><input type=checkbox> Leave</ul>",
        "Fill sandbags\nLeave",
    ),
    (
        f"<div><p>{' '.join([COMMENT_TEXT] * 5)}</p><input><button>Try it</button></div>",
        " ".join([COMMENT_TEXT] * 5),
    ),
]
# In-article boilerplate that cannot be identified by its tag or a plain English class name.
DISGUISED_BOILERPLATE = [
    '<div aria-label="Advertisement"><p>Buy boots today.</div>',
    '<div class="x1f9" data-ad-slot="12"><p>Buy boots today.</div>',
    f'<section aria-label="Comments"><h2>Two thoughts</h2><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</section>',
    f'<div class="css-1k2" data-testid="newsletter-signup"><p>{COMMENT_TEXT}</div>',
    f'<div itemscope itemtype="https://schema.org/Comment"><b>Ann</b><p>{COMMENT_TEXT}</div>',
    f'<div role="alertdialog"><p>{COMMENT_TEXT}</div>',
    f'<div class="kommentare"><h2>Kommentare</h2><p>{COMMENT_TEXT}</div>',
    f'<div id="publicidad"><p>{COMMENT_TEXT}</div>',
    '<a class="sr-only" href="#end">Skip the map</a>',
    "<div><p>Get our letter every week.</p><input type=email><button>Send</button></div>",
    f'<div class="plugin-sharing-enabled"><h3>Pass it on:</h3><ul>{NAV_LINKS}</ul></div>',
]
# Pages that wrap the article in an element named like boilerplate, with placeholders for the title and body.
WRAPPER_TEMPLATES = [
    f"<form><div id=menu><ul>{NAV_LINKS}</ul></div><div><h2>{{}}</h2>{{}}</div><div id=footer>{COMMENT_TEXT}</div></form>",
    f"<div class='layout layout--sidebar'><div><h2>{{}}</h2>{{}}</div><aside><ul>{NAV_LINKS}</ul></aside></div>",
    f"<div class=content-sidebar-wrap><div class=content><h2>{{}}</h2>{{}}</div><div class=sidebar><p>{COMMENT_TEXT}",
    f"<div class=page-ad-margins><nav><ul>{NAV_LINKS}</ul></nav><article><h2>{{}}</h2>{{}}</article></div><footer>Imprint",
    f"<div class=widget><div class=post><h3>{{}}</h3>{{}}</div></div><div class=widget><ul>{NAV_LINKS}</ul></div>",
    "<div class=builder-widget><h1>{}</h1></div><div class=builder-widget-text><div class=builder-widget-box>{}",
]
# Deliberately corrupted markup.
MALFORMED_MARKUP = [
    *(
        "<![ endif ]>",
        "<![foo]>",
        "<![CDATA[x]]>",
        "<!>",
        "<!-->",
        "<!-- never closed",
        "<?php echo 1 ?>",
        "</>",
    ),
    *(
        "<svg><path d=M0>",
        "<svg/>",
        "<select><option>x",
        "<video>",
        "<noscript>",
        "<iframe src=x>",
        "<textarea>",
    ),
    *(
        '<img alt="never closed>',
        "<span title='it>",
        "</span></td></table>",
        "<b><i>",
        '<div class="x"',
        "<template>",
    ),
]
FUZZ_FRAGMENTS = [
    *"<>/!?-[]=\"'&#; \nx0\x00İſ",
    *"<p <a <svg <script </script <!-- --> <![ &#x <nav> <li> <h1> id= é".split(),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(make_df(spark, "html string", []))


def all_text(html: str) -> str:
    page = Page(html)
    return page.text(np.ones(len(page.parents), bool))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;amp; b&#x21; &lt;i&gt;<p>  c\n\td<br>e ", "a &amp; b! <i>\nc d e"),
        (
            "<p>un<b>bro</b><i>ken</i> <i>word</i><ul><li>one<li>two</ul>after",
            "unbroken word\none\ntwo\nafter",
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>x --><p><b>open<p>next',
            "open\nnext",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p>d<svg><text>e</text></svg>",
            "a\nb\nc\nd",
        ),
        ("<b><p>one</b> block</p><span><i>a</span>b", "one block\nab"),
        ("<div/>a<hr>b < c <", "a\nb < c <"),
        (
            "<p>if i<n and 1 <3</p><h1>x<math><mi>y</mi></math></h2>z",
            "if i<n and 1 <3\nxy\nz",
        ),
        (
            '<a title="a > b">c</a><svg><svg></svg>d</svg><a href="x>e</a> <a href="/y">f</a>',
            "ce f",
        ),
        pytest.param(
            f"a&#{'9' * 5_000};b&#{'0' * 5_000}65;&#x{'f' * 5_000};",
            "a\ufffdbA\ufffd",
            id="long numbers",
        ),
    ],
)
def test_parses_markup_into_text_blocks(html, text):
    assert all_text(html) == text


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_and_removes_boilerplate(model, name):
    assert extract_main_texts(pa.array([PAGES[name]]), model) == [ARTICLE]


@pytest.mark.parametrize(
    "around", ["<article>{}</article>", "<div class=post>{}</div>", "<main>{}</main>"]
)
@pytest.mark.parametrize(("part", "text"), BOILERPLATE_LOOKALIKES)
def test_keeps_content_named_like_boilerplate(model, around, part, text):
    article = around.format(
        f"<h1>Flood in the valley</h1><p>{FIRST}</p>{part}<p>{SECOND}</p>"
    )
    pages = [
        article,
        f"<nav><ul>{NAV_LINKS}</ul></nav>{article}<div class=sidebar><p>{COMMENT_TEXT}</div><footer>Imprint",
    ]
    assert (
        extract_main_texts(pa.array(pages), model)
        == [f"Flood in the valley\n{FIRST}\n{text}\n{SECOND}"] * 2
    )


@pytest.mark.parametrize(
    "around", ["<article>{}</article>", "<div class=post>{}</div>", "<main>{}</main>"]
)
@pytest.mark.parametrize(
    "section",
    ['<section id="{}">{}</section>', '<div class="section" id="{}">{}</div>'],
)
def test_section_with_ambiguous_id_is_classified_by_content(model, around, section):
    expected_by_content = {
        f"<h2>What came next</h2><p>{COMMENT_TEXT}": f"\nWhat came next\n{COMMENT_TEXT}",
        f"<p>{COMMENT_TEXT}": f"\n{COMMENT_TEXT}",
        f"<h2>More from us</h2><ul>{NAV_LINKS}</ul>": "",
        "<h2>Three thoughts</h2>"
        + f"<div class=comment><b>Ann</b><p>{COMMENT_TEXT}</div>" * 3: "",
    }
    for content, expected_text in expected_by_content.items():
        article_html = f"<h1>Flood in the valley</h1><p>{FIRST}</p><p>{SECOND}</p>"
        pages = [
            around.format(article_html + section.format(word, content))
            for word in sorted(AMBIGUOUS_WORDS)
        ]
        assert set(extract_main_texts(pa.array(pages), model)) == {
            ARTICLE + expected_text
        }


@pytest.mark.parametrize(
    "around", ["<article>{}</article>", "<div class=post>{}</div>", "<main>{}</main>"]
)
@pytest.mark.parametrize("part", DISGUISED_BOILERPLATE)
def test_detects_boilerplate_by_attributes_form_fields_and_links(model, around, part):
    bodies = [
        f"<p>{FIRST}</p>{part}<p>{SECOND}</p>",
        f"<p>{FIRST}</p><p>{SECOND}</p>{part}",
    ]
    pages = [
        f"<nav><ul>{NAV_LINKS}</ul></nav>"
        + around.format(f"<h1>Flood in the valley</h1>{body}")
        for body in bodies
    ]
    assert extract_main_texts(pa.array(pages), model) == [ARTICLE] * 2


@pytest.mark.parametrize("page", WRAPPER_TEMPLATES)
def test_keeps_article_inside_wrapper_named_like_boilerplate(model, page):
    assert extract_main_texts(
        pa.array([page.format("Flood in the valley", f"<p>{FIRST}<p>{SECOND}</p>")]),
        model,
    ) == [ARTICLE]


def test_does_not_fall_back_to_boilerplate_when_article_is_missing_or_short(model):
    sidebar = f"<div class=sidebar><h3>About us</h3><p>{COMMENT_TEXT}</p><ul class=menu>{NAV_LINKS}</ul></div>"
    teaser = f"<div class=sidebar><article><h3>Also today</h3><p>{FIRST}<p>{SECOND}</article></div>"
    comments = f"<div id=comments><article class=content><h3>Ann</h3><p>{COMMENT_TEXT}</article></div>"
    short_article = "<article><h1>Notice</h1><p>Closed today.</article>"
    pages = [
        f"<nav><ul>{NAV_LINKS}</ul></nav>{body}<footer>Imprint"
        for body in (sidebar, comments, short_article + teaser + comments)
    ]
    assert extract_main_texts(pa.array(pages), model) == [
        "",
        "",
        "Notice\nClosed today.",
    ]


@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_page_with_search_field_is_not_classified_as_form(model, heading):
    article = f"<{heading}>Flood in the valley</{heading}><p>{FIRST}</p><p>{SECOND}</p>"
    pages = [
        f"<div><input type=search>{article}</div>",
        f"<div><ul>{NAV_LINKS}</ul><input><div>{article}</div></div>",
    ]
    assert extract_main_texts(pa.array(pages), model) == [ARTICLE] * 2


def test_keeps_all_text_when_page_has_no_boilerplate(model):
    pages = [
        f"<p>{FIRST}</p><p>{SECOND}</p>",
        f"<html><body><div><p>{FIRST}</div>",
        f"{FIRST}\n\n{SECOND}",
        "Closed.",
    ]
    assert extract_main_texts(pa.array(pages), model) == [
        f"{FIRST}\n{SECOND}",
        FIRST,
        f"{FIRST} {SECOND}",
        "Closed.",
    ]


@pytest.mark.parametrize("fault", MALFORMED_MARKUP)
def test_keeps_text_around_malformed_markup(model, fault):
    article = f"<article><h1>Flood in the valley</h1><p>{FIRST}</p>{fault}<p>{SECOND}</p></article>"
    assert extract_main_texts(
        pa.array([f'{article}<footer><ul class="small">{NAV_LINKS}</ul></footer>']),
        model,
    ) == [ARTICLE]


@pytest.mark.parametrize(
    "opening",
    [f"<nav><ul>{NAV_LINKS}</ul>", f"<form><div class=menu><ul>{NAV_LINKS}</ul></div>"],
)
def test_keeps_article_after_unclosed_boilerplate_tag(model, opening):
    page = f"{opening}<article><h2>Flood in the valley</h2><p>{FIRST}</p><button><p>{SECOND}</p></article>"
    assert extract_main_texts(pa.array([page]), model) == [ARTICLE]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_fuzzed_markup_does_not_raise_and_keeps_surrounding_text(model, snippets):
    pages = [f"<p>before</p>{snippet}<hr><p>after</p>" for snippet in snippets]
    assert all(
        text.startswith("before\n") and text.endswith("\nafter")
        for text in map(all_text, pages)
    )
    assert len(
        pa.array(extract_main_texts(pa.array(pages + snippets), model))
    ) == 2 * len(snippets)


@pytest.mark.parametrize(
    "unit",
    ["<a ", "<!--", "<a b='", "<svg>", "<script>", "<!", "&#1", '<a b="x"y', "</"],
)
def test_repeated_malformed_markup_parses_in_linear_time(unit):
    assert all_text("before" + unit * 100_000).startswith("before")


def test_held_out_pages_keep_all_content_and_no_boilerplate(model):
    markup, expected = zip(*HELD_OUT_PAGES.values())
    actual = [text.split("\n") for text in extract_main_texts(pa.array(markup), model)]
    assert all(
        set(expected_lines) <= set(actual_lines)
        for expected_lines, actual_lines in zip(expected, actual)
    )
    assert actual == list(expected)


def test_held_out_layouts_have_high_exact_match_rate(model):
    markup = [SyntheticLayout(seed).page() for seed in range(10_000, 10_300)]
    pages = [Page(html) for html in markup]
    forest = Forest(pages)
    keep_mask = get_node_labels(pages, forest)[0] | (forest.own_length == 0)
    expected = [page.text(keep_mask[root:]) for page, root in zip(pages, forest.roots)]
    assert (
        np.mean(
            np.array(extract_main_texts(pa.array(markup), model)) == np.array(expected)
        )
        > 0.85
    )


def test_decode_tree_matches_brute_force_optimum():
    forest = Forest([Page("<div><p>a</p><div>b<p>c</p><p></p></div></div><p>d</p>")])
    nodes = range(len(forest.parents))
    rng = np.random.default_rng(0)
    children = [
        [child for child in nodes[1:] if forest.parents[child] == node]
        for node in nodes
    ]
    valid_masks = [
        np.array(mask)
        for mask in itertools.product([False, True], repeat=len(nodes))
        if all(
            forest.is_text[node]
            or mask[node] == any(mask[child] for child in children[node])
            for node in nodes
        )
    ]
    for logits in rng.normal(size=(200, len(nodes))):
        assert (
            decode_tree(forest, logits).tolist()
            == max(valid_masks, key=lambda mask: logits @ mask).tolist()
        )


def test_features_and_logits_match_per_node_traversal(model):
    pages = [Page(html) for html in PAGES.values()]
    forest = Forest(pages)
    features = forest.features()
    rows = forest.feature_rows()

    def get_children(page: Page, node: int) -> list[int]:
        return [
            child
            for child, parent in enumerate(page.parents)
            if parent == node != child
        ]

    def get_subtree(page: Page, node: int) -> list[int]:
        return [
            node,
            *(
                descendant
                for child in get_children(page, node)
                for descendant in get_subtree(page, child)
            ),
        ]

    def compute_logit(row: np.ndarray) -> float:
        total = 0.0
        for split_features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            index = 0
            while index < len(split_features):
                index = 2 * index + (
                    2 if row[split_features[index]] > thresholds[index] else 1
                )
            total += leaves[index - len(split_features)]
        return total

    for root, page in zip(forest.roots, pages):
        for node, parent in enumerate(page.parents):
            subtree = get_subtree(page, node)
            length = sum(len("".join(page.runs.get(i, "")).strip()) for i in subtree)
            expected = {
                "length": length,
                "density": length / len(subtree),
                "link_density": sum(page.link_lengths[i] for i in subtree)
                / max(length, 1),
                "children": len(get_children(page, node)),
                "siblings": len(get_children(page, parent)),
            }
            assert {
                name: features[name][root + node] for name in expected
            } == pytest.approx(expected)
    assert model.logits(rows) == pytest.approx([compute_logit(row) for row in rows])


def test_boosted_trees_learn_feature_interaction():
    rows = np.random.default_rng(0).uniform(size=(4_000, 4)).astype(np.float32)
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    trees = fit_boosted_trees(rows[:3_000], labels[:3_000].astype(float))
    assert np.mean((trees.logits(rows[3_000:]) > 0) == labels[3_000:]) > 0.96


def test_with_main_text_handles_edge_cases_and_preserves_columns(spark, model):
    long_page = "<article><h1>Long</h1>" + f"<p>{FIRST}" * 30_000
    deep_page = "<div>" * 3_000 + f"<article><h1>Deep</h1><p>{FIRST}"
    rows = [
        *enumerate(
            [None, "", f"<nav><ul>{NAV_LINKS}</ul></nav>", long_page, deep_page]
        ),
        (None, "<"),
        (1, ""),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, html string", rows)
    )
    extracted_df = with_main_text(pages_df, model, output="size")
    assert extracted_df.columns == pages_df.columns
    texts = [
        text
        for _, text in collect_sorted_rows(extracted_df.select("page_id", "size"))[1:]
    ]
    assert texts == ["", "", "", "", "Long" + f"\n{FIRST}" * 30_000, f"Deep\n{FIRST}"]
    assert with_main_text(pages_df.limit(0), model).collect() == []
