"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.cli import main
from panelcast.llm import html_text, jobs
from panelcast.llm.html_lines import parse_lines
from panelcast.llm.html_text import extract
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import append_parquet_file, rows_of, to_pandas

BLOCKS = [
    "A title",
    "Hi.",
    generate_text(1),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
    "End.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
NOISE = generate_text(4, 45)
COMMENTS_HTML = "".join(
    f"<div><b>user{n}</b><p>{generate_text(n, 35)}</p></div>" for n in range(10, 22)
)
FOOTER = "<div>All rights reserved.</div>"

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{MENU}</nav><main><article>{TITLE}{BODY}</article>"
    f"<aside><p>{NOISE}</p></aside></main><form><p>{NOISE}</p></form><footer>{NOISE}</footer>",
    "by class": f'<div id="cookieBar">{NOISE}</div><div class="page has-sidebar"><div class="post">'
    f'{TITLE}<div class="ad_slot">{NOISE}</div>{BODY}<div class="comments">{COMMENTS_HTML}</div></div>'
    f'<div class="left-sidebar"><p>{NOISE * 9}</p></div></div>',
    "no hints": f"<div>{MENU}</div><div><div>{TITLE}{BODY}</div><div>{COMMENTS_HTML}</div>"
    f"<div><h3>About</h3><p>{NOISE}</p>{MENU}</div></div>{FOOTER}",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<td>{MENU}<tr><td>Small print</table>",
    "flat": f"<div>Welcome</div>{MENU}{TITLE}{BODY}{MENU}{FOOTER}",
    "divs as paragraphs": f"{MENU}<div>{(TITLE + BODY).replace('p>', 'div>')}</div>{FOOTER}",
    "line breaks": f"{MENU}<div>{'<br><br/>'.join(BLOCKS)}</div>{FOOTER}",
    "unclosed": f"<nav>{MENU}<article>{TITLE}{BODY.replace('</p>', '<b>')}<footer>{NOISE}",
    "title apart": f"{MENU}<div>{TITLE}<div>{BODY}</div><div>{COMMENTS_HTML}</div></div>{FOOTER}",
    "sections": f"{MENU}<div><section>{TITLE}"
    f"{BODY.replace('<p>Short', '</section><section><p>Short')}</section></div>{FOOTER}",
    "own header": f"<article><header>{TITLE}<p>By somebody</p></header>{BODY}{MENU}"
    f'<section id="comments"><article><p>{NOISE * 9}</p></article></section></article>',
    "inside a form": f"<form>{MENU}<article>{TITLE}{BODY}</article><button>Go</button></form>",
    "unseen": f"<title>{NOISE}</title><div>{TITLE}<script>x = '<p>{NOISE}</p>'</script>{BODY}"
    f'<style>{NOISE}</style><!-- {NOISE} --><p hidden>a</p><p style="display: none">b</p></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split("\n") == BLOCKS
    )


def test_prefers_short_article_over_longer_unmarked_boilerplate():
    page = f"<div>{NOISE}</div><article><p>{generate_text(5, 20)}</p></article><div>{NOISE}</div>"
    assert extract(page) == generate_text(5, 20)


def test_decodes_entities_once_and_merges_inline_text():
    page = "<article><p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600;&nbsp; <b>b</b>old &amp;amp; </p>"
    page += '<p><a href="/">A cited work</a></p><ul><li>one<li>two</ul>'
    assert extract(page) == "a&b <p> é😀 bold &amp;\nA cited work\none\ntwo"


def test_text_to_tag_ratios_exclude_link_and_nav_text():
    lines = parse_lines(
        "<p>abcdef</p><p><a>link</a></p><nav>menu</nav><div><p>abcdef</p></div>"
    )
    assert html_text.tag_ratios(lines).tolist() == [6, 0, 0, 2]


def test_smoothing_raises_short_line_above_threshold():
    smoothed = html_text.smooth(
        np.array([2.0, 1, 0, 2, 1, 90, 80, 3, 95, 70, 0, 1, 9, 1, 0])
    )
    content_indices = np.flatnonzero(smoothed >= html_text.content_threshold(smoothed))
    assert {5, 6, 7, 8, 9} <= set(content_indices) <= {4, 5, 6, 7, 8, 9, 10}


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&/ a",
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<a>",
                "<nav>",
                "<article>",
                "<h1>",
            ]
            + [
                "<![x",
                "]>",
                "<!--",
                "<script>",
                "&#99999999999;",
                "&#xD800;",
                "<td>",
                "</b>",
            ]
        )
    )
)
def test_handles_malformed_markup(fragments):
    text = extract("".join(fragments))
    assert text.encode().decode() == text.strip()


def test_large_deeply_nested_page_is_not_truncated():
    paragraphs = [generate_text(n, 30) for n in range(5_000)]
    assert extract("<div>" * 5_000 + "<p><i>".join(paragraphs)) == "\n".join(paragraphs)


def test_job_extracts_article_from_every_page(spark, small_dir):
    result = to_pandas(jobs.page_main_texts(spark, small_dir), ["page_id"])
    pages = pd.read_parquet(f"{small_dir}/pages.parquet").sort_values("page_id")
    for page, text in zip(pages.html, result.text, strict=True):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        assert text == "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
    assert (result.n_chars == result.text.str.len()).all()


def test_corpus_job_runs_from_cli(spark, tiny_dir, tmp_path):
    main(["page_main_texts", tiny_dir, "--output", str(tmp_path / "texts")], jobs.JOBS)
    assert pd.read_parquet(tmp_path / "texts").n_chars.min() > 0


def test_handles_edge_case_pages_and_empty_table(spark, tmp_path):
    assert not jobs.page_main_texts(
        spark, append_parquet_file(tmp_path, jobs.PAGES, [])
    ).collect()
    pages = [{}, {"html": ""}, {"html": MENU}, *[{"page_id": 1, "html": "just 😀"}] * 2]
    data_dir = append_parquet_file(tmp_path, jobs.PAGES, pages)
    actual = rows_of(jobs.page_main_texts(spark, data_dir))
    assert actual == [(1, None, "just 😀", 6)] * 2 + [(None, None, "", 0)] * 3

    wide_df = with_conflicting_columns(jobs.PAGES.read(spark, data_dir))
    assert len(wide_df.withColumn("text", html_text.extract_main_text()).collect()) == 5
