"""Test main text extraction on synthetic sites, and the suffix array against brute force."""

import html
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.batches import lengths_to_offsets
from reelrank.llm.html_blocks import read_blocks
from reelrank.llm.html_extraction import extract_main_text
from reelrank.llm.suffix_array import build_suffix_array, count_streams_sharing_ngrams
from tests.llm.support import TABLE_SCHEMAS, generate_text, with_clashing_columns
from tests.support import create_df, collect_sorted_rows, table

NOTICE = generate_text(-1, 25)
ABOUT = generate_text(-2, 400)
LEGAL = generate_text(-3, 12)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>"

# Layouts range from fully semantic markup to none, where only repetition identifies the template.
LAYOUTS = {
    "declared": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>"
    "<h1>{title}</h1></header>{body}<footer>{legal}</footer></article><section id=comments>"
    "<article><p>{other}</p></article></section></main><aside>{about}</aside>",
    "classes": "<body class=has-sidebar><div class=cookieNotice>{notice}</div><div class=post>"
    "<h1>{title}</h1><div class=ad-slot>{other}</div><div class=text>{body}</div></div>"
    "<div class=comment-list><p>{other}<p>{other}</div><form><p>{legal}<input></form>",
    "unnamed": "<div><h1>Site</h1>{menu}</div><div><p>{about}<p>{notice}</div><div><h1>{title}</h1>"
    "{body}<div>Share this</div></div><div><h3>Readers say</h3><div><p>Ann<p>{other}</div></div>",
    "flat": "<p>{notice}</p><p>Skip to text</p><h1>{title}</h1>{body}<p>{about}<p>{legal}",
    "no h1": "<div>{menu}</div><div><h2>{title}</h2><div>{body}<p>Share this</div></div>"
    "<div><div><p>Ann<p>{other}</div></div><div><p>{about}<p>{legal}</div>",
    "open end": "<div><header><h1>{title}</h1></header>{body}<h3>Readers say</h3>"
    "<div><p>Ann<p>{other}</div></div>",
    "table": "<form><table><tr><td>{menu}{about}<td><h1>{title}</h1>{body}<tr><td>{legal}</form>",
}


def article(seed):
    paragraphs = (
        generate_text(10_000 + 10 * seed + i, 30) for i in range(1 + seed % 4)
    )
    return [generate_text(seed, 5), *paragraphs]


def page(layout, blocks, seed=0):
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    boilerplate = {"menu": MENU_HTML, "notice": NOTICE, "about": ABOUT, "legal": LEGAL}
    return LAYOUTS[layout].format(
        title=blocks[0], body=body, other=generate_text(-99 - seed), **boilerplate
    )


def run_extraction(spark, rows, **options):
    pages_df = with_clashing_columns(create_df(spark, rows, TABLE_SCHEMAS["pages"]))
    return collect_sorted_rows(
        extract_main_text(pages_df, **options), "page_id", "text"
    )


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_suffix_array_and_shared_ngram_counts_match_brute_force(depth):
    rng = np.random.default_rng(depth)
    streams = [rng.integers(0, 2, size).tolist() for size in (40, 0, 5, 300, 8, 90)]
    tokens = np.array([token for stream in streams for token in stream])
    expected_order = sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + depth].tolist()
    )
    assert build_suffix_array(tokens, depth)[0].tolist() == expected_order

    streams_by_ngram = defaultdict(set)
    stream_ngrams = [list(zip(*(s[n:] for n in range(depth)))) for s in streams]
    for stream_id, ngrams in enumerate(stream_ngrams):
        for ngram in ngrams:
            streams_by_ngram[ngram].add(stream_id)
    assert count_streams_sharing_ngrams(
        tokens, lengths_to_offsets(list(map(len, streams))), depth
    ).tolist() == [
        max(
            (
                len(streams_by_ngram[ngram])
                for ngram in ngrams[max(0, i - depth + 1) : i + 1]
            ),
            default=1,
        )
        for stream, ngrams in zip(streams, stream_ngrams)
        for i in range(len(stream))
    ]


@pytest.mark.parametrize("group_bytes", [2**22, 60_000])
def test_extracts_article_from_every_layout_even_when_hosts_are_split(
    spark, group_bytes
):
    page_layouts = enumerate(list(LAYOUTS) * 60, start=100)
    rows = [
        (i, f"https://{layout}.test/{i}", page(layout, article(i), i))
        for i, layout in page_layouts
    ]
    actual = run_extraction(spark, rows, group_bytes=group_bytes)
    assert actual == [(i, "\n".join(article(i))) for i, *_ in rows]


def test_duplicate_error_pages_do_not_affect_template_detection(spark):
    rows = [(i, "a", page("flat", article(i))) for i in range(100, 140)]
    error_rows = [
        (i, "a", "<p>Not found" if i % 2 else None) for i in range(1_000, 4_000)
    ]
    expected = [(i, "\n".join(article(i))) for i, *_ in rows]
    expected += [(i, "Not found" if markup else "") for i, _, markup in error_rows]
    assert run_extraction(spark, rows + error_rows) == expected


def test_result_is_independent_of_group_size(spark):
    host_pages = [
        (layout, page(layout, article(i), i))
        for i, layout in enumerate([*LAYOUTS] * 9, 100)
    ]
    host_pages += [
        ("near", page("flat", [*article(7), f"seen {i} times"])) for i in range(12)
    ]
    host_pages += [("near", page("flat", article(i))) for i in range(3)]
    pages_df = create_df(
        spark, [(i, *row) for i, row in enumerate(host_pages)], TABLE_SCHEMAS["pages"]
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df, group_pages=1)
    ) == collect_sorted_rows(extract_main_text(pages_df))


@pytest.mark.parametrize("group_pages", [100, 3])
def test_removes_per_section_templates_and_preserves_near_duplicate_articles(
    spark, group_pages
):
    def render_section_page(section, blocks):
        word_counts = {"notice": 25, "about": 400, "legal": 12}
        boilerplate = {
            name: generate_text(50_000 + section + size, size)
            for name, size in word_counts.items()
        }
        body = "".join(f"<p>{block}" for block in blocks[1:])
        markup = LAYOUTS["flat"].format(title=blocks[0], body=body, **boilerplate)
        return markup.replace("Skip to text", f"Skip {section}")

    section_articles = [
        (i % 2, [*article(i), "Summary", generate_text(-i, 9)]) for i in range(100, 120)
    ]
    section_articles += [(i % 2, article(i)) for i in range(120, 170)]
    section_articles += [(2, article(i)) for i in range(170, 174)]
    section_articles += [
        (0, [*article(7), generate_text(-i, 70)]) for i in range(200, 206)
    ]
    section_articles += [
        (1, [f"title {i}", *article(11)[1:], f"seen {i} times"]) for i in range(6)
    ]
    rows = [
        (i, "a", render_section_page(*row)) for i, row in enumerate(section_articles)
    ]
    actual = run_extraction(spark, rows, group_pages=group_pages)
    assert actual == [
        (i, "\n".join(blocks)) for i, (_, blocks) in enumerate(section_articles)
    ]


def test_keeps_single_word_block_before_template(spark):
    rows = [(i, "a", page("flat", [f"title{i}", f"word{i}"])) for i in range(5)]
    assert run_extraction(spark, rows) == [(i, f"title{i}\nword{i}") for i in range(5)]


def test_keeps_single_link_and_drops_link_list_in_article(spark):
    markup = (
        f"<article><h1><a>Title</a></h1><p><a>Source</a><p>Text{MENU_HTML}</article>"
    )
    assert run_extraction(spark, [(0, "a", markup)]) == [(0, "Title\nSource\nText")]


def test_keeps_article_text_despite_misleading_attributes_or_containers(spark):
    title, a, b, c = texts = [
        generate_text(i, size) for i, size in enumerate((4, 12, 90, 15))
    ]
    divs = f"<div class=intro><p>{a}</div><div class=body><p>{b}<p>{a}</div><div class=end><p>{c}"
    links = f"<p>Sources:<ul><li><a href=/1>{a}</a><li><a href=/2>{c}</a></ul>"
    content = f"<h2>{title}</h2><p>{a}<p>{b}<p>{c}"
    cases = {
        f"<article class='post topic-social-policy'>{content}</article>": texts,
        f"<h1>{title}</h1><div class=content-sidebar-wrap><article><p>{a}<p>{b}<p>{c}": texts,
        f"<div class=sidebar-left><article>{content}</article></div><p class=ad>Buy": texts,
        f"<article><h2 id=related-work>{title}</h2><p>{a}<section id=discussion><p>{b}</section>"
        f"<h2 id=cookies>{c}</h2><section id=comments><p>First!</section>": texts,
        f"<main>{divs}</div></main>": [a, b, a, c],
        f"<div><h1>{title}</h1>{divs}</div></div>": [title, a, b, a, c],
        f"<article><p>{b}{links}</article>": [b, "Sources:", a, c],
    }
    rows = [(i, f"host{i}", markup) for i, markup in enumerate(cases)]
    assert run_extraction(spark, rows) == [
        (i, "\n".join(blocks)) for i, blocks in enumerate(cases.values())
    ]


def test_template_removal_on_split_host_matches_naive_ngram_count(spark):
    rng, pages = np.random.default_rng(0), []
    for i in range(80):
        boilerplate = [
            generate_text(-1 - block_id, 50).split()
            for block_id in range(8)
            if rng.random() < 1 - block_id / 14
        ]
        for words in boilerplate:
            words += generate_text(rng.integers(2**30).item(), rng.integers(25)).split()
        pages.append(
            [
                generate_text(i, 9).split(),
                generate_text(1_000 + i, 200).split(),
                *boilerplate,
            ]
        )
    page_ngrams = [
        list(zip(*(sum(blocks, [])[shift:] for shift in range(8)))) for blocks in pages
    ]
    page_counts = Counter(ngram for ngrams in page_ngrams for ngram in set(ngrams))

    def iter_content_blocks(blocks, ngrams):
        frequent_starts = [
            i
            for i, ngram in enumerate(ngrams)
            if page_counts[ngram] >= 0.7 * len(pages)
        ]
        covered = {i + n for i in frequent_starts for n in range(8)}
        ends = accumulate(map(len, blocks))
        for words, end in zip(blocks, ends):
            if (
                len(covered.intersection(range(end - len(words), end))) / len(words)
                < 0.8
            ):
                yield " ".join(words)

    markup = (
        "<article><h1>" + "</h1><p>".join(map(" ".join, blocks)) for blocks in pages
    )
    expected = [
        "\n".join(iter_content_blocks(*page)) for page in zip(pages, page_ngrams)
    ]
    actual = run_extraction(
        spark, [(i, "a", text) for i, text in enumerate(markup)], group_pages=7
    )
    assert actual == list(enumerate(expected))
    assert (
        2 * 80
        < sum(text.count("\n") + 1 for text in expected)
        < sum(map(len, pages)) - 80
    )


def test_extracts_similar_sibling_sections_together(spark):
    title, *texts = article(3)
    sections = "".join(f"<section><h2>Part</h2><p>{text}</section>" for text in texts)
    markup = f"<h1>{title}</h1>{sections}<div><p>Not<p>this</div>"
    assert run_extraction(spark, [(0, "a", markup)]) == [
        (0, "\nPart\n".join([title, *texts]))
    ]


def test_templates_are_learned_per_host(spark):
    urls = ["http://a.test/1", "https://user@A.test:80/2?x", "http://b.test/1"]
    rows = [(i, url, page("flat", article(i))) for i, url in enumerate(urls, start=10)]
    assert [NOTICE in text for _, text in run_extraction(spark, rows)] == [
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("layout", ["declared", "classes"])
def test_preserves_articles_on_duplicate_and_near_duplicate_pages(spark, layout):
    host_articles = [("a", article(7))] * 8
    host_articles += [("b", [*article(7), f"seen {i} times"]) for i in range(8)]
    host_articles += [("c", [f"title {i}", *article(7)[1:]]) for i in range(8)]
    rows = [
        (i, host, page(layout, blocks))
        for i, (host, blocks) in enumerate(host_articles)
    ]
    assert run_extraction(spark, rows) == [
        (i, "\n".join(blocks)) for i, (_, blocks) in enumerate(host_articles)
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#x41;&eacute; <p>d<br>e",
            ["a bc &lt; Aé", "d", "e"],
        ),
        (
            "<script>x = '</p><p>no'</script><style>p {}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<p hidden>no<p style='display: none'>no<p>a<span class=ad>no</span> b",
            ["a b"],
        ),
        ("</div></p>a < b <![odd]><![CDATA[no]]> <img alt='>'>c", ["a < b c"]),
        ("<ul><li class=promo>no<li>yes</ul><nav><p>no</nav>after", ["yes", "after"]),
        ("<p>before<aside>no</aside>after", ["before", "after"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_markup_into_visible_text_blocks(markup, blocks):
    assert read_blocks(markup)[0] == blocks


def test_returns_one_row_per_edge_case_input(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (None, None, None),
        (1, None, ""),
        (2, "", "<p>x"),
        (2, "", "<p>x"),
        (3, "a", long_text),
    ]
    rows += [(4, "b", "<nav>only a menu</nav>")]
    assert run_extraction(spark, rows) == [
        (None, ""),
        (1, ""),
        (2, "x"),
        (2, "x"),
        (3, long_text),
        (4, ""),
    ]


def test_sample_main_text_matches_article_element(spark, sample):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<.*?>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = table(sample, "pages").assign(
        text=lambda df: df.html.map(extract_article_text)
    )
    expected = sorted(zip(pages.page_id, pages.url, pages.text, pages.text.str.len()))
    assert collect_sorted_rows(queries.page_main_texts(spark, sample)) == expected
