"""Test main text extraction on synthetic HTML pages, with and without semantic markup."""

import html
import re

import pandas as pd

from holdfast.llm import jobs
from holdfast.llm.html_text import find_dense_regions, extract_main_text
from tests.llm.texts import evaluate_column, prose

A, B, C = (prose(seed, 60) for seed in range(3))
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a> |" for n in range(9))
    + "</ul>"
)

PAGES = {
    None: "",
    "": "",
    "<html><nav>only a menu</nav><div class=ad>and an advert</div></html>": "",
    "just text, 1 < 2": "just text, 1 < 2",
    "<article>Hi</article><footer>A much longer footer than the article</footer>": "Hi",
    "<p>a &amp;lt; b&nbsp;&#233;\n\t<b>c</b>d<br>e &#"
    + "9" * 5000: "a &lt; b é cd e \ufffd",
    "<title>T</title><script>'</p><p>x'</script><!-- <p>y --><P title='a>b'>z<style>p{}": "z",
    f"<div>{MENU}</div><div>Log in</div><div><h1>Title</h1><p>{A}<p>Short.<p>{B}</div>"
    "<div><p>All rights reserved</p><p>Imprint</p></div>": f"Title {A} Short. {B}",
    f"<div><p>{A}</p><div class='mid-ad'><p>{C}</p><p>{C}</p></div><p><a>link</a></p><p>{B}</p>"
    f"</div><section id=userComments><article><p>{C} {C}</p></article></section>": f"{A} link {B}",
    f"<body class=sidebar><form><header>Site</header><div class=has-sidebar><main><header><h1>Own"
    f"</h1></header><p>{A}<p class=share>Share<p>{B}<form><label>Mail</label></form></main>"
    f"<aside>{C}</aside><p hidden>{C}</div></form>": f"Own {A} {B}",
    f"<div>{C}</div><article><p>{A}</p></article><div>{B}</div>": A,
    f"<main><article><p>{A}</p></article><div><h3>More</h3>{MENU}<p>{B}</div></main>": A,
    f"<div>Log in</div><div><h1>Title</h1><div><p>{A}<p>{B}</div></div>": f"Title {A} {B}",
    "<div>" * 5_000 + f"<p><b>{A}" * 2_000: " ".join([A] * 2_000),
}


def test_keeps_only_text_dense_regions():
    lengths = [20, 0, 0, 0, 10, 300, 0, 0, 200, 5, 0, 0, 0, 30, 0, 0, 0, 250]
    assert find_dense_regions(lengths, 3, 0.4) == [slice(4, 10), slice(17, 18)]
    assert find_dense_regions([], 3, 0.4) == find_dense_regions([0, 0], 3, 0.4) == []


def test_extracts_main_text_from_synthetic_pages(spark):
    assert evaluate_column(spark, list(PAGES), extract_main_text("text")) == list(
        PAGES.values()
    )


def test_extracts_article_text_from_sample_pages(result, medium_dir):
    pages = pd.read_parquet(f"{medium_dir}/pages.parquet")
    report = result(jobs.page_articles, medium_dir).merge(pages)
    assert len(report) == len(pages)
    for row in report.itertuples():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
