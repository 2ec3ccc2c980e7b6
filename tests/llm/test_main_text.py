import itertools
import math
import random
import re
from html import unescape

import pytest

from thermalert.llm.labelled_pages import labelled_pages
from thermalert.llm.main_text import default_model, main_text, marginals, parse, with_main_text


def test_article_of_every_page(spark, sf01):
    pages = with_main_text(spark.read.parquet(f"{sf01}/pages.parquet")).collect()
    assert len(pages) > 100
    for page in pages:
        inside = re.search(r"<article>(.*?)(</article>|$)", page.html, re.S)[1]
        assert page.text == " ".join(unescape(re.sub(r"</?(?!b>)[^>]*>", " ", re.sub("</?b>", "", inside))).split())


def test_other_layouts():
    # Invented pages.
    model = default_model()
    html = """<body><div class=nav-bar><a href=/>Home</a></div><div class="cookie-notice">We use cookies</div>
    <div class="post-content"><h2>Bread &amp; <i>but</i>ter</h2><p>Bake<br>it.<p>Eat &lt;it&gt;&nbsp;warm.
    <script>if (a < b) document.write("<p>no</p>")</script><form><p>Vote</p><input></form>
    <div class="ads"><p>Cheap ovens</p></div><p>End.</div>
    <div class="comments-area"><p>Lovely bread, thank you!</p></div>
    <aside><p>Also baked</p></aside><footer>Contact</footer></body>"""
    assert main_text(html, model) == "Bread & butter Bake it. Eat <it> warm. End."
    comment = "<article><p>Yes.</p><section id='comments'><h3>Comments</h3><p>No.</p></section></article>"
    assert main_text(comment, model) == "Yes."


PARAGRAPH = "<p>The council met on Monday and spoke about the road.</p>"


@pytest.mark.parametrize(
    "html",
    [
        "<article><p>See <a href=/r>the town report</a> for more.</p></article>",
        f"<article><h1>Road</h1>{PARAGRAPH}<p>See <a href=/r>the town report</a>.</p><h2>Sources</h2><ul><li><a href=/a>Report of 2020</a></li><li><a href=/b>Minutes</a></li></ul></article>",
        f"<article>{PARAGRAPH}<p><a href=/x>All of this paragraph is a link.</a></p></article>",
        f"<body>{PARAGRAPH * 3}</body>",
        f"<body><div>{PARAGRAPH * 2}</div></body>",
        PARAGRAPH,
    ],
)
def test_all_text_of_plain_articles(html):
    """Links, lists and missing marks cost no text; the pages are invented."""
    whole = " ".join(unescape(re.sub("</?a[^>]*>", "", html).replace("<", " <")).split())
    assert main_text(html, default_model()) == " ".join(re.sub("<[^>]*>", " ", whole).split())


def test_plain_blocks_around_the_text():
    html = f"<body><div><a href=/>Home</a> <a href=/n>News</a></div><div>{PARAGRAPH * 2}</div><div>Copyright 2020</div></body>"
    assert main_text(html, default_model()) == " ".join([PARAGRAPH[3:-4]] * 2)


def test_held_out_pages():
    """Pages drawn anew: nearly all text is told apart."""
    right = wrong = 0
    for html in labelled_pages(200, seed=2):
        page, model, own = parse(html), default_model(), [0]
        for i in range(1, len(page.tags)):
            label = re.search('data-main="([01])"', page.marks[i])
            own.append(int(label[1]) if label else own[page.parents[i]])
        content = model.content(page)
        for at, text in page.texts:
            if at >= 0 and text.strip():
                hit = (content[at] >= 0.5) == own[at]
                right, wrong = right + hit * len(text), wrong + (not hit) * len(text)
    assert right > 0.95 * (right + wrong)


def test_marginals_equal_enumeration():
    rng = random.Random(3)
    for _ in range(40):
        n, stays = rng.randint(2, 8), rng.uniform(0.5, 0.95)
        parents = [-1] + [rng.randrange(i) for i in range(1, n)]
        own, starts = [rng.gauss(0, 2) for _ in range(n)], [rng.uniform(0.01, 0.4) for _ in range(n)]
        total, content = 0.0, [0.0] * n
        for labels in itertools.product((0, 1), repeat=n - 1):
            labels = (0, *labels)
            weight = math.exp(sum(x for x, label in zip(own, labels) if label))
            for i in range(1, n):
                share = stays if labels[parents[i]] else starts[i]
                weight *= share if labels[i] else 1 - share
            total += weight
            content = [c + weight * label for c, label in zip(content, labels)]
        assert marginals(own, parents, starts, stays) == pytest.approx([c / total for c in content])


def test_odd_pages(spark):
    model = default_model()
    rows = [None, "", "<", "<!-- open", "<script>x", "<p", "<article>" + "<div>" * 30_000 + "deep", "<article><p>" + "a <b " * 20_000]
    pages = spark.createDataFrame([(h, "k") for h in rows], "html string, tags string")
    assert [r.text for r in with_main_text(pages).collect()][:6] == ["", "", "", "", "", ""]
    assert main_text("<article><p>cut &amp", model) == "cut &"
    assert with_main_text(pages.limit(0)).count() == 0
