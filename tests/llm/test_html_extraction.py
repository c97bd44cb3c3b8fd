"""Test boilerplate detection based on repetition across a host's pages. All pages are synthetic."""

import html
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    replace_random_words,
    make_df,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir, setting
from tillflow.llm.html_blocks import parse_blocks
from tillflow.llm.html_extraction import (
    BoilerplateDetector,
    extract_main_text,
    pages_per_token,
    suffix_array,
)
from tillflow.llm.queries import page_texts

PAGES_SCHEMA = "page_id bigint, url string, html string"
TOKEN_LIST_STRATEGY = st.lists(st.integers(0, 2), max_size=25)
BANNER = generate_text(901, 12)
NOTICE = generate_text(902, 15)


def make_paragraphs(seed: int) -> list[str]:
    return [generate_text(seed, 30), f"Short {seed}.", generate_text(seed + 500, 25)]


def make_unmarked_page(seed: int) -> str:
    """Build a page without semantic markup, so only repetition identifies its boilerplate."""
    first, second, third = make_paragraphs(seed)
    menu = ["Home", "News", "About us"]
    footer = ["Terms", "Privacy policy and more"]
    blocks = [*menu, BANNER, first, second, NOTICE, third, *footer]
    return "".join(f"<div>{block}</div>" for block in blocks)


def make_article_page(tag: str, *blocks: str) -> str:
    return f"<div><p>{BANNER}</div><{tag}><p>{'<p>'.join(blocks)}</{tag}>"


@settings(deadline=None)
@given(TOKEN_LIST_STRATEGY, st.integers(1, 30))
def test_suffixes_are_sorted_to_the_given_depth(tokens, depth):
    order, is_new_prefix = suffix_array(np.array(tokens, np.int32), depth)
    prefixes = [tokens[start : start + depth] for start in order]
    assert prefixes == sorted(
        tokens[start : start + depth] for start in range(len(tokens))
    )
    assert is_new_prefix.tolist() == [
        curr != prev for prev, curr in zip([None, *prefixes], prefixes)
    ]


@settings(deadline=None)
@given(st.lists(TOKEN_LIST_STRATEGY, min_size=1, max_size=5), st.integers(1, 5))
def test_ngrams_are_counted_once_per_page_and_never_span_pages(pages, ngram_size):
    ngrams = [
        [page[i : i + ngram_size] for i in range(len(page) - ngram_size + 1)]
        for page in pages
    ]
    counts = [
        [sum(ngram in other for other in ngrams) for ngram in page_ngrams]
        for page_ngrams in ngrams
    ]
    expected = [
        max(page_counts[max(i - ngram_size + 1, 0) : i + 1], default=0)
        for page, page_counts in zip(pages, counts)
        for i in range(len(page))
    ]
    tokens = np.array(sum(pages, []), np.int32)
    lengths = np.array(list(map(len, pages)))
    assert pages_per_token(tokens, lengths, ngram_size).tolist() == expected


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a &amp;\n b&nbsp;&#233;<br>c<p><b>d</b>e", ["a & b é c", "de"]),
        (f"&#{'0' * 5_000}65; &#{'9' * 5_000};", ["A \ufffd"]),
        ("&lt;p&gt; 1 < 2", ["<p> 1 < 2"]),
        (
            "<title>t</title><script>'</p>'</script><STYLE>p{}</STYLE>a<!-- <p> -->b",
            ["ab"],
        ),
        (
            "<p title='a>b'>a</i></div><ul><li>b<li>c</ul>d<script>open",
            ["a", "b", "c", "d"],
        ),
        ("<header>x</header><nav>x</nav><p>a</p><aside>x</aside><form>x</form>", ["a"]),
        (
            "<div class='cookie-notice'>x</div><p>a <span class=ad>x</span>b<p hidden>x",
            ["a b"],
        ),
        (
            "<div class=has-sidebar><p>a</p><div><a href=/x>Read more</a></div></div>",
            ["a"],
        ),
        (
            "x<article><header><h1>a</h1></header><p><a>b</a><footer>x</footer></article>x",
            ["a", "b"],
        ),
        ("<main><p>a</p><div id=comments><article>x</article></div></main><p>x", ["a"]),
        ("<div>" * 5_000 + "a" + "<b>" * 5_000 + "<i", ["a"]),
        ("<nav>only a menu</nav>", []),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_main_text_from_single_page(source, blocks):
    assert BoilerplateDetector().main_texts([source]) == ["\n\n".join(blocks)]


@pytest.mark.parametrize("use_markup", [False, True])
def test_removes_unmarked_boilerplate_shared_by_two_distinct_pages(use_markup):
    extract = BoilerplateDetector(use_markup=use_markup).main_texts
    assert extract([make_unmarked_page(1), make_unmarked_page(2)]) == [
        "\n\n".join(make_paragraphs(n)) for n in (1, 2)
    ]
    assert all(
        BANNER in text and generate_text(1, 30) in text
        for text in extract([make_unmarked_page(1)] * 3)
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_article_blocks_only_if_repeated_on_nearly_all_pages(tag):
    quote = generate_text(903, 20)
    articles = [[*make_paragraphs(seed), *[quote] * (seed % 2)] for seed in range(10)]
    texts = BoilerplateDetector().main_texts(
        [make_article_page(tag, NOTICE, *blocks) for blocks in articles]
    )
    assert texts == ["\n\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_text_of_near_duplicate_articles(tag):
    articles = [
        [*make_paragraphs(1), replace_random_words(generate_text(2, 10), seed, 1)]
        for seed in range(8)
    ]
    texts = BoilerplateDetector().main_texts(
        [make_article_page(tag, *blocks) for blocks in articles]
    )
    assert texts == ["\n\n".join(blocks) for blocks in articles]


def test_shards_large_host_and_processes_hosts_independently(spark):
    rows = [
        (n, f"HTTP://u@Big.test:{n}/{n}", make_unmarked_page(n)) for n in range(200)
    ]
    pages = make_df(
        spark,
        [*rows, (200, "https://other.test", make_unmarked_page(200))],
        PAGES_SCHEMA,
    )
    texts = [
        text
        for *_, text in collect_sorted_rows(
            extract_main_text(pages, BoilerplateDetector(shard_bytes=20_000))
        )
    ]
    assert texts[:200] == ["\n\n".join(make_paragraphs(n)) for n in range(200)]
    assert BANNER in texts[200]


@pytest.mark.parametrize(
    "limit", [{"shard_pages": 1}, {"shard_bytes": 20_000}, {}], ids=str
)
def test_removes_block_shared_by_two_pages_at_any_shard_size(spark, limit):
    rows = [
        (
            n,
            f"//big.test/{n}",
            f"{make_unmarked_page(2_000 + n)}<div>{generate_text(5_000 + n % 225, 12)}</div>",
        )
        for n in range(450)
    ]
    results = collect_sorted_rows(
        extract_main_text(
            make_df(spark, rows, PAGES_SCHEMA), BoilerplateDetector(**limit)
        )
    )
    assert [text for *_, text in results] == [
        "\n\n".join(make_paragraphs(2_000 + n)) for n in range(450)
    ]


def test_sharded_extraction_matches_one_suffix_array_per_host(spark):
    rows = read_stored_rows(sample_dir("sf0.01"), "pages", "page_id", "url", "html")
    for n in range(20):
        source = make_article_page(
            "div", NOTICE, *make_paragraphs(n), *[generate_text(903, 20)] * (n % 2)
        )
        rows += [
            (n, f"//quotes.test/{copy}", f"{source}<!-- {copy} -->")
            for copy in range(3)
        ]
    detector = BoilerplateDetector(use_markup=False, shard_pages=2, shard_bytes=10_000)
    rows_by_host, expected = defaultdict(list), []
    for row in rows:
        rows_by_host[row[1].split("/")[2]].append(row)
    for ids, urls, sources in (zip(*pages) for pages in rows_by_host.values()):
        expected += zip(ids, urls, detector.main_texts(sources))
    assert collect_sorted_rows(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA), detector)
    ) == sorted(expected)


def test_processes_oversized_shard_of_duplicate_rows_in_chunks(spark):
    pages = make_df(
        spark, [(1, "//a.test", make_article_page("article", "a"))] * 100, PAGES_SCHEMA
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        results = collect_sorted_rows(
            extract_main_text(pages, BoilerplateDetector(shard_bytes=1_000))
        )
    assert results == [(1, "//a.test", "a")] * 100


def test_heavily_duplicated_row_does_not_affect_extracted_text(spark):
    page_ids = [0] * 20_000 + list(range(1, 30))
    pages = make_df(
        spark,
        [(n, f"//a.test/{n}", make_unmarked_page(n)) for n in page_ids],
        PAGES_SCHEMA,
    )
    counts_df = extract_main_text(pages).groupBy("page_id", "text").count()
    assert collect_sorted_rows(counts_df) == [
        (n, "\n\n".join(make_paragraphs(n)), page_ids.count(n)) for n in range(30)
    ]


def test_does_not_shuffle_stored_pages_or_leak_catalog_tables(spark, capsys):
    tables_before = spark.catalog.listTables()
    pages = make_df(
        spark,
        [(n, f"//a.test/{n}", make_unmarked_page(n)) for n in range(20)],
        PAGES_SCHEMA,
    )
    extract_main_text(pages, BoilerplateDetector(shard_pages=2)).explain("formatted")
    plan = capsys.readouterr().out
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput (.*)", plan)
    assert (
        "content#" in plan
        and exchange_inputs
        and not any("content#" in columns for columns in exchange_inputs)
    )
    assert spark.catalog.listTables() == tables_before


def test_page_texts_returns_article_of_each_sample_page(spark):
    expected = []
    for page_id, url, source in read_stored_rows(
        sample_dir("sf0.01"), "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, sample_dir("sf0.01"))) == sorted(
        expected
    )


def test_preserves_articles_and_removes_shared_footers_without_markup():
    sources_by_host = defaultdict(list)
    for url, source in read_stored_rows(sample_dir("sf0.1"), "pages", "url", "html"):
        sources_by_host[url.split("/")[2]].append(source)
    sources = max(sources_by_host.values(), key=len)
    footers = [parse_blocks(source)[-1].text for source in sources]
    no_markup_texts, articles = (
        BoilerplateDetector(use_markup=flag).main_texts(sources)
        for flag in (False, True)
    )
    assert all(article in text for article, text in zip(articles, no_markup_texts))
    footer_removed = [
        footer not in text
        for footer, text in zip(footers, no_markup_texts)
        if footers.count(footer) > 1
    ]
    assert all(footer_removed) and len(footer_removed) > len(sources) / 2


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, None, f"<p>{NOTICE}<p>a"),
        (1, "no host", f"<p>{NOTICE}<p>b"),
        (2, "no host", f"<p>{NOTICE}<p>c"),
        (3, "//a.test", None),
        (4, "//b.test", ""),
        *[(5, "//b.test", long_text)] * 2,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            make_df(spark, rows, PAGES_SCHEMA), "host shard text id"
        )
    )
    expected = [
        *(f"{NOTICE}\n\n{suffix}" for suffix in "abc"),
        "",
        "",
        long_text,
        long_text,
    ]
    assert collect_sorted_rows(result_df) == [
        (*row[:2], text) for row, text in zip(rows, expected)
    ]
