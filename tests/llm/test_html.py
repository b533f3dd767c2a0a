"""Main text of hand-written pages, marked and unmarked."""

import os
import random
import re

import pytest

from reviewlake.llm import html as H

COSTS = {"li": 3.0, "ul": 3.0, "a": 3.0, "div": 1.5, "p": 0.1, "h1": 0.1}

STORY = "<h1>A &amp; B</h1><p>First <b>bold</b>ly told\n story.<br>Next&nbsp;line<p>Second &lt;b&gt; part, with more words here."
EXPECTED = "A & B First boldly told story. Next line Second <b> part, with more words here."
MENU = "<div><ul><li><a href='/'>Home</a><li><a>News of today</a></ul></div>"


def test_marked_page():
    page = (
        f"<html><head><title>t</title><script>x='</p>'</script></head><body class='with-sidebar'>{MENU}<nav>go</nav>"
        f"<div>{'<a href=x>stray words</a> ' * 60}</div><article>{STORY}<aside>see also</aside><div class='comments'><p>nice</p></div>"
        f"<form>mail</form><ul><li>one<li>two</ul></article><!-- <p>hidden --><footer>end</footer></body>"
    )
    assert H.main_text(page, COSTS) == EXPECTED + " one two"


def test_unmarked_page():
    page = f"<body>{MENU}<div id=cookie-notice>We use cookies</div><div>{STORY}</div>{MENU}<div role='banner'>Buy</div>"
    assert H.main_text(page, COSTS) == EXPECTED


def test_marks_that_are_not_the_main_text():
    post = f"<div>{STORY}</div>"
    comment = "<article class='comment-body'><p>A reader's long answer to this post, with more words than the post has itself.</article>"
    assert H.main_text(f"<body>{MENU}{post}{comment * 3}</body>", COSTS) == EXPECTED
    assert H.main_text(f"<body><!-- <article> -->{post}<script>x = '<article>'</script></body>", COSTS) == EXPECTED
    cards = f"<ul>{'<li><article><a>Read on</a></article>' * 5}</ul>"
    assert H.main_text(f"<body><main>{STORY}</main>{cards}</body>", COSTS) == EXPECTED


def test_layout_around_the_main_text():
    assert H.main_text(f"<div class='content-sidebar-wrap'><form>{STORY}</form><div class=sidebar>See also</div></div>", COSTS) == EXPECTED
    assert H.main_text(f"<nav>menu<div>{STORY}</div>", COSTS) == EXPECTED


@pytest.mark.parametrize("sentence", ["日本語の記事です。今日は東京で大きな会議がありました。", "这是一篇关于城市历史的文章，作者是当地人。",
                                      "นี่คือบทความเกี่ยวกับประวัติศาสตร์ของเมือง"])
def test_scripts_without_blanks(sentence):
    story = "".join(f"<div>{sentence}{n}</div>" for n in range(10))
    page = f"<body>{MENU}<div>{story}</div>{MENU}</body>"
    assert H.main_text(page, COSTS | {"div": 3.0}) == " ".join(f"{sentence}{n}" for n in range(10))


def test_names_and_links():
    assert H.main_text(f"<div class='social-science'>{STORY}</div>", COSTS) == EXPECTED
    assert H.main_text(f"<div class='entry-header'>{STORY}</div><div class='post-comments'>{STORY}</div>", {}) == EXPECTED
    assert H.main_text(f"<div class='siteNav'>{STORY}</div>", COSTS) == ""
    links = "<div>" + "<a href='/x'>Some other story</a> " * 9 + "</div>"
    assert H.main_text(f"{links}<div>{STORY}</div>{links}", {}) == EXPECTED
    assert H.main_text("<p><a>Our town</a> has a new bridge, as told by <a>the town's own paper of record</a>.", {}) == (
        "Our town has a new bridge, as told by the town's own paper of record.")


def test_scan_finds_the_best_of_all_stretches():
    pick = random.Random(2)
    for _ in range(500):
        scores = [pick.choice([-3, -1, -0.5, 0, 1, 2]) for _ in range(pick.randrange(12))]
        start, end = H.best_stretch(scores)
        sums = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert sum(scores[start:end]) == max([0, *sums])


def test_odd_pages():
    assert H.main_text("", COSTS) == ""
    assert H.main_text("plain words only", COSTS) == "plain words only"
    assert H.main_text("<p title='a>b'>x</p><p title=\"open>y", COSTS) == "x y"
    assert H.main_text("<nav>menu<article>text</article>", COSTS) == "text"
    assert H.main_text("<article><p class=ad>buy<p>text", COSTS) == "text"
    assert H.main_text("3 < 4 and 5 > 4", COSTS) == "3 < 4 and 5 > 4"
    long = "word " * 100_000
    assert H.main_text(f"<article>{long}</article>", COSTS) == long.strip()


def test_costs_and_rows(spark):
    rows = [(1, f"{MENU}<article>{STORY}</article>", "x"), (2, None, "x"), (2, None, "x"), (None, "", "x"), (3, f"{MENU}{STORY}", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    costs = H.learn_tag_costs(pages)
    assert costs["li"] > costs["p"] == H.TAG_COSTS[0]
    found = sorted((r.page_id or 0, r.text) for r in H.extract_main_text(pages, costs).collect())
    assert found == [(0, ""), (1, EXPECTED), (2, ""), (2, ""), (3, EXPECTED)]
    empty = pages.filter("false")
    assert H.learn_tag_costs(empty) == {}
    assert H.extract_main_text(empty, {}).count() == 0


def test_sample_pages_without_their_mark(spark, data_dir):
    """The learnt costs find the same text when the mark is taken away."""
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet"))
    costs = H.learn_tag_costs(pages)
    texts = [r.html for r in pages.select("html").collect()]
    same = [H.main_text(t, costs) == H.main_text(re.sub("</?article>", "", t), costs) for t in texts]
    assert sum(same) > 0.95 * len(same)
