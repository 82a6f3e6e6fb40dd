"""Test main text extraction on HTML pages with known article content."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gristwork.llm.host_repeats import TokenStream, build_suffix_array
from gristwork.llm.html_blocks import read_page
from gristwork.llm.jobs import page_main_text
from gristwork.llm.main_text import MainTextExtractor
from tests.llm.corpus import get_test_data_dir, sort_rows, generate_text, table, words


def extract_main_text(spark, rows, **settings):
    pages_df = table(spark, rows, "page_id long, url string, html string")
    return sort_rows(MainTextExtractor(**settings).extract(pages_df).collect())


def make_non_semantic_page(host, page_number, paragraphs):
    """Build a page with no semantic markup. Adverts rotate across pages, and one appears only once."""
    menu = "".join(f"<li>{word}" for word in words((host, "menu"), 6))
    body = "".join(
        f"<p>{paragraph}</p>"
        for paragraph in [*paragraphs, generate_text((host, "plea"), 9)]
    )
    return (
        f"<div><ul>{menu}</ul></div><div>{generate_text((host, 'advert', page_number % 4, page_number == 5), 12)}</div>"
        f"<div class=c7>{body}</div><div>&copy; {host} {generate_text(host, 8)} {page_number}</div>"
    )


def test_detects_boilerplate_from_repetition_alone(either):
    articles = {}
    for host, num_pages in {"big.example": 300, "small.example": 12}.items():
        for i in range(num_pages):
            paragraphs = [
                generate_text((host, i // 2 * 2, part), 40) for part in range(3)
            ]
            paragraphs += [generate_text("a common line", 10)] * (i % 5 == 0) + [
                generate_text((host, i), 3)
            ] * (i % 3)
            articles[f"http://{host}/{i}"] = (
                make_non_semantic_page(host, i, paragraphs),
                "\n".join(paragraphs),
            )
    actual = extract_main_text(
        either,
        [(1, url, page) for url, (page, _) in articles.items()],
        shard_bytes=500_000,
    )
    assert actual == sort_rows((1, url, text) for url, (_, text) in articles.items())


def test_removes_only_template_text_inside_articles(spark):
    notice = generate_text("notice", 12)
    story = generate_text("story", 200)
    texts = {
        f"http://news.example/{i}": [generate_text(i, 8), notice] for i in range(8)
    }
    texts |= {f"http://mirror.example/{i}": [story, f"edition {i}"] for i in range(8)}
    rows = [
        (0, url, f"<article><p>{'<p>'.join(parts)}</article>")
        for url, parts in texts.items()
    ]
    expected = [
        (0, url, "\n".join(part for part in parts if part != notice))
        for url, parts in texts.items()
    ]
    assert extract_main_text(spark, rows) == sort_rows(expected)


@pytest.mark.parametrize("shard_bytes", [5_000, 2 << 20])
def test_counts_repeats_per_host_across_shards(spark, shard_bytes):
    cases, story = {}, generate_text("story", 200)
    for i in range(24):
        paragraphs = [generate_text((i, part), 40) for part in range(3)]
        cases[f"http://plain.example/{i}"] = make_non_semantic_page(
            "plain.example", i, paragraphs
        ), "\n".join(paragraphs)
        cases[f"http://news.example/{i}"] = (
            f"<article><p>{paragraphs[0]}<p>{generate_text('notice', 12)}</article>",
            paragraphs[0],
        )
        cases[f"http://mirror.example/{i}"] = (
            f"<p>{story}<p>edition {i}",
            f"{story}\nedition {i}",
        )
        cases[f"http://copies.example/{i}"] = (
            f"<p>{generate_text(i > 0, 40)}",
            generate_text(i > 0, 40),
        )
    actual = extract_main_text(
        spark,
        [(1, url, page) for url, (page, _) in cases.items()],
        shard_bytes=shard_bytes,
    )
    assert actual == sort_rows((1, url, text) for url, (_, text) in cases.items())


@pytest.mark.parametrize("shard_bytes", [150_000, 2 << 20])
def test_template_blocks_match_brute_force_ngram_counts(either, shard_bytes):
    """Notices have page frequencies above and below the threshold, with shuffled block order and no markup hints."""
    rng, pages = random.Random(1), []
    page_ids_by_freq = {
        freq: set(rng.sample(range(200), freq)) for freq in (5, 60, 119, 120, 121, 200)
    }
    for page_id in range(200):
        blocks = [
            generate_text(page_id, 60),
            *(
                generate_text(("notice", freq), 10)
                for freq in page_ids_by_freq
                if page_id in page_ids_by_freq[freq]
            ),
        ]
        pages.append(rng.sample(blocks, len(blocks)))

    def extract_ngrams(block):
        tokens = ["<p>", *block.split()]
        return {tuple(tokens[i : i + 6]) for i in range(len(tokens) - 5)}

    counts = Counter(
        ngram for blocks in pages for ngram in set().union(*map(extract_ngrams, blocks))
    )
    expected_blocks = [
        [
            block
            for block in blocks
            if min(counts[ngram] for ngram in extract_ngrams(block)) < 120
        ]
        for blocks in pages
    ]
    rows = [
        (page_id, "http://a/", f"<article><p>{'<p>'.join(blocks)}")
        for page_id, blocks in enumerate(pages)
    ]
    actual = extract_main_text(
        either, rows + rows[:50], recurring_share=0.6, shard_bytes=shard_bytes
    )
    assert actual == sort_rows(
        (*row[:2], "\n".join(expected_blocks[row[0]])) for row in rows + rows[:50]
    )
    assert sum(map(len, expected_blocks)) == 200 + 5 + 60 + 119


def test_preserves_article_despite_misleading_markup(spark):
    story = generate_text("story", 80)
    teaser = "<article><h3>More</h3><p>a teaser</article>"
    cases = [
        (
            f"<div class='content-sidebar-wrap'><p>{story}<div class=sidebar>about us</div></div>",
            story,
        ),
        (
            f"<form><p>{story}<div class=cookie-banner>we use cookies</div><label>name</label></form>",
            story,
        ),
        (
            f"<div class='page sidebar-left'><p>{story}</div><div id=comments><p>{story} {story}</div>",
            story,
        ),
        (
            f"<article class='post comments-open'><h2>Title</h2><p>{story}</article>",
            f"Title\n{story}",
        ),
        (f"<main><p>{story}</main>{teaser}", story),
        (f"<main><p>{story}</p>{teaser}</main>", story),
        (f"<article><p>{story}</article>{teaser}", story),
        (
            "The <span class='share-price'>42 dollars</span> quote",
            "The 42 dollars quote",
        ),
        (f"<div class=ad>{story}</div><article><p>brief</article>", "brief"),
    ]
    rows = [(i, f"http://{i}.example/", page) for i, (page, _) in enumerate(cases)]
    assert [text for _, _, text in extract_main_text(spark, rows)] == [
        text for _, text in cases
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    cases = [
        ((1, None, "<p>no url"), "no url"),
        ((None, "http://a/", None), ""),
        ((2, "http://b/", ""), ""),
        ((3, "http://b/", "<nav>only a menu</nav>"), ""),
        *[((4, "http://c/", "<p>a repeated row"), "a repeated row")] * 3,
        ((5, "http://d/", f"{'<div><b>' * 20_000}{long_text}"), long_text),
    ]
    assert extract_main_text(spark, [row for row, _ in cases]) == sort_rows(
        (*row[:2], text) for row, text in cases
    )
    assert extract_main_text(spark, []) == []


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>c --><p> a\n\t<b>b</b>c ",
            ["a bc"],
        ),
        (
            "<p>&amp;lt; &eacute;&#x1F600;&#65;&nbsp;&lt;p&gt;<br>next<p>1 < 2",
            ["&lt; é😀A <p>", "next", "1 < 2"],
        ),
        (
            "<header>site</header>aside<article><header><h1>a</h1></header>b<footer>tags</article>",
            ["a", "b"],
        ),
        (
            "<main><p>a <span class='ad'>buy</span>b<div id=comments><article>first!</article></div></main>c",
            ["a b"],
        ),
        (
            "<form><div class='page sidebar-left'><main>text<form>search</form></main></div></form>",
            ["text"],
        ),
        (
            "<div class=has-sidebar>a<div hidden>b</div><p style='display: none'>c<p role=alert>d<p>e</div>",
            ["a", "e"],
        ),
        (
            "<article><h1>a</h1><h2 id=related-work>b</article><div class=related><article><h1>c",
            ["a", "b"],
        ),
        ("<ul><li class=ad>a<li>b</ul></div></b><![if x]>c<![ d]>", ["b", "c"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
)
def test_read_page_selects_blocks_by_markup(page, blocks):
    assert [block.text for block in read_page(page).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            [*"<>/![]-&#;?=\"' xp", "li", "div", "main", "script", "<p>", "</p>"]
        )
    ).map("".join)
)
def test_read_page_handles_arbitrary_markup(page):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in read_page(page).blocks
    )


@given(st.lists(st.integers(0, 2), min_size=5, max_size=60))
def test_suffix_array_is_sorted_by_fixed_length_prefix(tokens):
    suffix_array, intervals = build_suffix_array(np.array(tokens), 5)
    prefixes = sorted(tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4))
    assert [tuple(tokens[i : i + 5]) for i in suffix_array] == prefixes and len(
        intervals
    ) == len(set(prefixes)) + 1


def test_support_counts_distinct_pages():
    pages = [
        read_page(text)
        for text in ("x a b c d y q r s t q r s t u", "z a b c d w", "v b c d k")
    ]
    stream = TokenStream(pages, 4)
    assert stream.support(stream.repeats(2))[0].tolist() == [
        1,
        2,
        2,
        2,
        2,
        *[1] * 11,
        2,
        2,
        2,
        2,
        *[1] * 6,
    ]


def test_job_extracts_articles_from_sample_pages(spark):
    def extract_article(page):
        parts = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = spark.read.parquet(f"{get_test_data_dir('sf0.01')}/pages.parquet").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert sort_rows(
        page_main_text(spark, get_test_data_dir("sf0.01")).collect()
    ) == sort_rows(expected)
