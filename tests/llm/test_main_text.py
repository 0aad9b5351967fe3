import os
import random
import re
import time

import pytest

from hirelens.llm.main_text import extract_main_text, fit_elements, read_page
from hirelens.llm.training_pages import MARK, made_page


@pytest.fixture(scope="module")
def model(spark):
    return fit_elements(spark)


def texts(spark, model, pages):
    rows = spark.createDataFrame([(i, h, "x") for i, h in enumerate(pages)], "page_id long, html string, text string")
    return [r.text for r in extract_main_text(rows, model, ["page_id"]).orderBy("page_id").collect()]


def test_unseen_invented_pages(spark, model):
    rng = random.Random(99)
    pages = [made_page(rng) for _ in range(200)]
    wanted = ["\n".join(t.replace(MARK, "") for _, t in read_page(p).blocks if MARK in t) for p in pages]
    found = texts(spark, model, [p.replace(MARK, "") for p in pages])
    assert sum(a == b for a, b in zip(found, wanted, strict=True)) > 0.85 * len(pages)


def test_odd_pages(spark, model):
    long = "<article>" + "<p>Some words, and more of them in a long paragraph of text.</p>" * 3000 + "</article>"
    pages = [None, "", "<", "<nav><a href=x>Home</a></nav>", "<div>" * 3000 + "x", long, '<script>var a="</p>";</script>']
    found = texts(spark, model, pages)
    assert found[:2] == ["", ""]
    assert found[5].count("\n") == 2999 and found[6] == ""


def test_sample_pages_give_their_articles(spark, model):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "pages.parquet"))
    rows = extract_main_text(pages, model, ["page_id", "html"]).collect()
    wanted = ["\n".join(t for _, t in read_page(re.search("(?s)<article>.*</article>", r.html)[0]).blocks) for r in rows]
    assert [r.text for r in rows] == wanted


ARTICLE = "<h1>The old bridge</h1>" + "<p>The town built its stone bridge long ago, and people still cross it each day.</p>" * 3


@pytest.mark.parametrize(
    "page",
    [
        '<div class="has-sidebar"><article>{}</article></div>',
        '<div class="site no-sidebar"><article>{}</article></div>',
        '<div class="wrap login-off"><article>{}</article></div>',
        '<div class="wrap"><article>{}</article></div>',
        '<article class="post category-news tag-bridges">{}</article>',
        '<body class="home nav-open"><div id="page" class="hide-comments"><main>{}</main></div>',
    ],
)
def test_names_that_mention_other_parts_drop_nothing(spark, model, page):
    menu = '<nav><a href="/">Home</a> <a href="/n">News</a></nav>'
    wanted = "\n".join(t for _, t in read_page(ARTICLE).blocks)
    assert texts(spark, model, [menu + page.format(ARTICLE)]) == [wanted]


@pytest.mark.parametrize("name", ["comments", "kommentare", "commentaires", "comentarios"])
def test_reader_comments_go_in_four_languages(spark, model, name):
    said = "<div><b>Kim</b><p>I walked over it last week, and it was lovely.</p></div>" * 2
    wanted = "\n".join(t for _, t in read_page(ARTICLE).blocks)
    assert texts(spark, model, [f'<article>{ARTICLE}<section id="{name}"><h3>4</h3>{said}</section></article>']) == [wanted]


def test_broken_pages_take_little_time():
    begin = time.process_time()
    for page in ("<a " * 1_000_000, "<div>" * 200_000 + "</p>" * 200_000, "</p>" * 500_000 + "<b"):
        read_page(page)
    assert time.process_time() - begin < 60
