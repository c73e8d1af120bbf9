"""All pages are synthetic."""

import hashlib
import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanetally.llm import jobs
from lanetally.llm.html_extraction import extract_main_text, rank_content_paths
from lanetally.llm.html_outline import DIGEST_BYTES, Outline
from lanetally.runtime import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import collect_ordered_by_id, generate_text

ONE, TWO, OTHER = (
    " ".join(generate_text(seed, num_words).split())
    for seed, num_words in ((1, 60), (2, 40), (3, 15))
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title\n{ONE}\n{TWO}"
LINKS = '<a href="/">Home</a> | <a href="/a">About us</a> | <a href="/c">Contact</a>'

LAYOUTS = [
    f"<header>{OTHER}</header><nav>{LINKS}</nav><main><article>{BODY}</article><aside>{OTHER}</aside></main>",
    f'<div id="topNav">{OTHER}</div><div class="post-body">{BODY}</div><div class="comments">{ONE * 5}</div>',
    f"<div><div>{LINKS}</div><div>{BODY}</div><div>{OTHER}</div></div>",
    f"<table><tr><td>{LINKS}<td>{BODY}<td>{OTHER}<tr><td>{OTHER}</table>",
    f"<body class='sidebar-left'><ul><li>{LINKS}</ul>{BODY}<footer>{OTHER}</footer>",
    f'<form id="page"><div class="menu">{LINKS}</div><div>{BODY}</div></form>',
    f'<div class="content-sidebar-wrap"><main>{BODY}</main><div class="sidebar">{ONE * 3}</div></div>',
    f'<article><header><h1>Title</h1><p>By someone</p></header><p>{ONE}<div class="ad">{OTHER}</div><p>{TWO}'
    f'<form><p>{OTHER}</p></form><section id="comments"><article>{ONE * 3}</article></section></article>',
    f'<article class="post tag-social"><h1>Title</h1><section>{ONE}</section><section>{TWO}</section></article>',
    f'<div class="text"><h1>Title</h1>{ONE}</div><div class="promo">{OTHER}</div><div class="text">{TWO}</div>',
    f'<div role="dialog">{OTHER}</div><div><p hidden>{OTHER}<h1>Title</h1>{ONE}<br>{TWO}<button>More</button></div>',
    f'<div class="post"><h1>Title</h1><div class="post-body"><p>{ONE}<p>{TWO}</div></div>',
    f'<main><div class="k1">{BODY}</div><div class="k2"><div>{ONE}</div><div>{TWO}</div></div></main>',
    f'{LINKS.replace(" | ", "") * 200}<div class="x3ad9 comments-open">{BODY}<p>{LINKS}</p></div>',
    f"<DIV title='a > b'><!-- <p>{OTHER}</p> -->{BODY}<SCRIPT>x = '</div>{OTHER}'</SCRIPT><style>p{{}}</style>",
    f'<div class="page ad-layout"><article>{BODY}</article><div class="ad">{ONE * 3}</div></div><div>{OTHER}</div>',
    f'<div class="ad-layout"><div class="k1">{BODY}</div><div class="ad-slot">{ONE * 3}</div></div>',
    f'<article class="post topic-social-policy">{BODY}</article><div class="user-comment">{ONE * 3}</div>',
    f'<article class="post sponsored">{BODY}<div class="share-buttons">{OTHER}</div></article>',
    f"<div><label>Search<article>{BODY}</article></div><form><label>Mail</label></form>",
    f"<div><label>{BODY}</div>",
    f'<article><h1>Title</h1><section id="discussion">{ONE}</section><section id="related-work">{TWO}</section>',
    f'<article><h1>Title</h1><p>{ONE[:9]}<span class="search-highlight">{ONE[9:]}</span><p>{TWO}<i class=ad>Buy</i>',
    f"<article><header><h1>Title</h1><p>{ONE}</p></header><p>{TWO}</p><footer>{OTHER}</footer></article>",
    f'<div aria-hidden="true"><main><header><h1>Title</h1></header>{ONE}<p>{TWO}</main></div><dialog>{OTHER}</dialog>',
    f'<article>{BODY}</article><div class="comment-thread">{f"<div class=comment-body>{ONE}</div>" * 50}</div>',
]


def own_text(markup: str) -> str:
    outline = Outline(markup, {})
    return outline.text(outline.best()) if outline.best() else ""


def make_pages_df(spark, pages):
    return create_small_df(
        spark,
        [(n, *page) for n, page in enumerate(pages)],
        "page_id long, url string, html string",
    )


@pytest.mark.parametrize("markup", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_common_layouts(markup):
    assert own_text(markup) == TEXT


def test_decodes_entities_once_and_strips_inline_markup():
    markup = "<p> a&amp;lt;b &#233;&#x1F600;&nbsp;\n c<b>d</b> <a href=x>link</a> 1 < 2 </p><p> </p><li>x<li>y"
    assert own_text(markup) == "a&lt;b é\U0001f600 cd link 1 < 2\nx\ny"
    assert own_text(f"&#{'9' * 5000};&#xD800;") == "\ufffd\ufffd"


@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- --> = \" ' & a p div td script <p> </p> <div> </div> <nav> x".split()
        )
    )
)
def test_malformed_markup_yields_normalized_text(fragments):
    assert all(
        line == " ".join(line.split())
        for line in own_text("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b>",
        "<a href='",
        "<div>x",
        "<nav>x",
        "<!--",
        "<div class=a>x<nav>y</nav></div>",
    ],
)
def test_long_repeated_markup_parses_in_linear_time(opening):
    assert own_text(f"<p>{ONE}</p>" + opening * 50_000)


def test_host_consensus_selects_article_over_longer_comments(spark, setting):
    def make_markup(page_number, article, comments):
        return f'<div class="k1 n-{page_number}"><p>{article}</p></div><div><div class="k2"><p>{comments}</p></div></div>'

    typical_pages = [
        (f"https://Blog.example.com/{n}", make_markup(n, f"{ONE} {n}", OTHER))
        for n in range(4)
    ]
    second_template_pages = [("https://blog.example.com/x", f"<main>{BODY}</main>")] * 2
    outlier_pages = [
        (f"https://{host}.example.com/", make_markup(77, TWO, ONE * 3))
        for host in ("blog", "other")
    ]
    pages_df = make_pages_df(
        spark, [*outlier_pages, *typical_pages, *second_template_pages]
    )
    assert collect_sorted_rows(
        rank_content_paths(pages_df), "path", "votes", "pages"
    ) == [("/div.k1.n-0", 4, 5), ("/main", 2, 2)]
    actual = collect_ordered_by_id(extract_main_text(pages_df), "text", "by_consensus")
    assert actual[:2] == [(TWO, True), (ONE * 3, False)] and actual[-1] == (TEXT, True)
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            collect_ordered_by_id(extract_main_text(pages_df), "text", "by_consensus")
            == actual
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_each_host_template_has_its_own_consensus_path(spark, setting, broadcast_limit):
    def make_page(template, article, comments):
        markup = f'<div class="t{template}">{article}</div><div><div class="k">{comments}</div></div>'
        return "https://example.com/", markup

    outlier_df = make_pages_df(
        spark, [make_page(template, TWO, ONE * 3) for template in range(40)]
    )
    typical_df = make_pages_df(
        spark, [make_page(template, ONE, OTHER) for template in range(40)] * 2
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        actual = collect_ordered_by_id(
            extract_main_text(outlier_df.union(typical_df)), "text", "by_consensus"
        )
    assert sorted(actual) == sorted([(TWO, True)] * 40 + [(ONE, True)] * 80)


def test_path_digests_match_sha256_and_handle_deep_nesting():
    for outline in (Outline(markup, {}) for markup in LAYOUTS):
        expected = {
            container: hashlib.sha256(container.path().encode()).digest()[:DIGEST_BYTES]
            for container in outline.containers
        }
        assert outline.path_digests() == expected
    assert len(set(Outline("<div>x" * 50_000, {}).path_digests().values())) == 50_001


def test_votes_match_reference_and_wrapped_articles_are_extracted(spark):
    rng = random.Random(1)
    pages = [
        (f"https://host{n % 5}.example/", rng.choice(LAYOUTS[n % 5 :: 5]))
        for n in range(120)
    ]
    pages += [
        (
            "https://wrapped.example/",
            f'<div class="page ad-layout"><article>{BODY}</article></div>',
        )
    ] * 20
    votes, page_counts = Counter(), Counter()
    for url, markup in pages:
        outline, host = Outline(markup, {}), url.split("/")[2]
        votes[host, outline.best().path()] += 1
        page_counts.update(
            {(host, container.path()) for container in outline.containers}
        )
    expected = [
        (*key, count, page_counts[key])
        for key, count in votes.items()
        if count >= 2 and 2 * count > page_counts[key]
    ]
    assert collect_sorted_rows(
        rank_content_paths(make_pages_df(spark, pages)),
        "host",
        "path",
        "votes",
        "pages",
    ) == sorted(expected)
    assert (
        collect_ordered_by_id(
            extract_main_text(make_pages_df(spark, pages)), "text", "by_consensus"
        )[120:]
        == [(TEXT, True)] * 20
    )


def test_ties_select_first_container_and_boilerplate_is_never_selected():
    assert own_text(f"<div><div>{ONE}</div></div><td><div>{ONE.upper()}</div>") == ONE
    boilerplate = f'<div class="cookie-notice">{ONE}</div><div id="comments"><article>{TWO}</article></div>'
    assert (
        own_text(
            f"<header><div><h1>Site</h1></div></header>{boilerplate}<footer><div>{OTHER}</div></footer>"
        )
        == ""
    )


def test_small_container_is_counted_on_every_page_containing_it(spark):
    box = f'<div class="box">{OTHER}</div>'
    many_containers = (
        f"<main>{BODY}</main>"
        + f"<div><div><div><div>{TWO}</div></div></div></div>" * 9
        + box
    )
    markups = [f"<article>{BODY}</article>{box}", *[many_containers] * 3, *[box] * 2]
    pages_df = make_pages_df(
        spark, [("https://example.com/", markup) for markup in markups]
    )
    assert collect_sorted_rows(
        rank_content_paths(pages_df), "path", "votes", "pages"
    ) == [("/main", 3, 3)]
    assert collect_ordered_by_id(extract_main_text(pages_df), "text", "by_consensus")[
        0
    ] == (TEXT, False)


def test_handles_pages_without_url_or_article(spark):
    pages_df = make_pages_df(
        spark,
        [
            (None, BODY),
            *(("http://a/", markup) for markup in (None, "", f"<nav>{ONE}</nav>")),
        ],
    )
    assert (
        collect_ordered_by_id(extract_main_text(pages_df.union(pages_df)), "text")
        == [TEXT] * 2 + [""] * 6
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_tables):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = map(
        extract_article,
        collect_ordered_by_id(jobs.read_table(spark, sample_tables, "pages"), "html"),
    )
    assert collect_ordered_by_id(
        jobs.page_texts(spark, sample_tables), "text", "n_chars"
    ) == [(text, len(text)) for text in expected]
