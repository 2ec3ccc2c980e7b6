"""Labelled web pages to train the main-text model on, put together from typical parts.

Real pages repeat a few ways to mark up articles and what surrounds them.  Each
page here draws its layout, marks and texts from these; ``data-main`` says for an
element and what it holds whether it is main text.  All texts are invented.
"""

import random

WORDS = "the town council report river school opened new road after three years many people said that work will begin soon in spring when water is low and music plays at night".split()
LABELS = "Home News Sport About Contact Login Search Weather Culture Jobs Archive Help Imprint Privacy Terms Shop More".split()

CONTENT_MARKS = ["content", "post", "entry", "article-body", "story", "text", "main", "post-content", "page-content", "article"]
# By element, the marks of parts that are no main text.
SURROUNDINGS = {
    "nav": ["menu", "nav navbar", "navigation", "breadcrumb", "pagination pager", ""],
    "header": ["header", "site-header top", "masthead", ""],
    "footer": ["footer", "site-footer", "footer copyright", ""],
    "aside": ["sidebar", "related", "widget", ""],
    "form": ["newsletter subscribe signup", "search", "poll vote", "comment-form", ""],
    "section": ["comments", "comments discussion", "responses", "related links", "recommended teaser"],
    "div": [
        "ad", "ads", "ads advert", "advertisement sponsored", "promo banner", "cookie notice", "cookie-banner consent", "notice message", "alert warning",
        "sidebar widget", "share social", "comments", "comment reply", "comments-area", "popup modal overlay", "menu", "nav-bar", "footer", "header", "related recommended", "tags byline meta", "",
    ],
}
SITE_TOP, SITE_END = ["header", "nav", "div"], ["section", "aside", "form", "footer", "div"]


class PageWriter:
    def __init__(self, rng: random.Random):
        self.rng = rng

    def words(self, low: int, high: int) -> str:
        return " ".join(self.rng.choices(WORDS, k=self.rng.randint(low, high))).capitalize()

    def link(self, text: str) -> str:
        return f'<a href="/{self.rng.randrange(99)}">{text}</a>'

    def sentence(self) -> str:
        return self.words(3, 18) + self.rng.choice("...!?")

    def prose(self) -> str:
        """A paragraph's text, some with links or stressed words."""
        kind = self.rng.random()
        if kind < 0.25:
            return f"{self.words(1, 6)} {self.link(self.words(1, 6))} {self.words(1, 6).lower()}."
        if kind < 0.3:
            return self.link(self.sentence())
        if kind < 0.4:
            return f"{self.words(1, 3)} <b>{self.words(1, 3)}</b> {self.sentence()}"
        return " ".join(self.sentence() for _ in range(self.rng.randint(1, 4)))

    def block(self) -> str:
        """A part of an article."""
        kind = self.rng.random()
        if kind < 0.7:
            return f"<p>{self.prose()}</p>"
        if kind < 0.8:
            return f"<h2>{self.words(1, 5)}</h2><p>{self.prose()}</p>"
        items = [self.link(self.words(1, 6)) if kind < 0.86 else self.words(1, 9) for _ in range(self.rng.randint(2, 5))]
        if kind < 0.92:
            tag = self.rng.choice(["ul", "ol"])
            return f"<{tag}>{''.join(f'<li>{i}</li>' for i in items)}</{tag}>"
        return self.rng.choice([
            f"<blockquote><p>{self.prose()}</p></blockquote>",
            f"<table><tr>{''.join(f'<td>{i}</td>' for i in items)}</tr></table>",
            f"<figure><img src=x><figcaption>{self.sentence()}</figcaption></figure>",
            f"<div><p>{self.prose()}</p><p>{self.prose()}</p></div>",
            f"<pre><code>{self.words(2, 9)}</code></pre>",
            f"<dl><dt>{items[0]}</dt><dd>{self.sentence()}</dd></dl>",
            f"<section><h3>{self.words(1, 4)}</h3><p>{self.prose()}</p></section>",
        ])

    def surrounding(self, tags: list[str]) -> str:
        """A part of the page that is no main text."""
        tag = self.rng.choice(tags)
        mark = self.rng.choice(SURROUNDINGS[tag])
        labels = self.rng.sample(LABELS, self.rng.randint(1, 7))
        if tag == "nav" or "menu" in mark or "nav" in mark or self.rng.random() < 0.25:
            links = [self.link(label) for label in labels]
            inner = self.rng.choice([f"<ul>{''.join(f'<li>{a}</li>' for a in links)}</ul>", "".join(links)])
        elif tag == "div" and not mark:
            inner = self.words(1, 4)
        elif tag == "form":
            inner = f"<p>{self.words(1, 6)}</p><label>{labels[0]}</label><button>{labels[-1]}</button>"
        else:
            texts = [self.sentence() for _ in range(self.rng.randint(1, 4))]
            inner = self.rng.choice([texts[0], "".join(f"<p>{t}</p>" for t in texts), f"<h3>{labels[0]}</h3>" + "".join(f"<div><p>{t}</p></div>" for t in texts)])
        marked = self.rng.choice(["class", "class", "id"])
        return f'<{tag} data-main="0"{f""" {marked}="{mark}" """ if mark else ""}>{inner}</{tag}>'

    def page(self) -> str:
        rng = self.rng
        blocks = [self.block() for _ in range(rng.randint(1, 9))]
        if rng.random() < 0.7:
            blocks.insert(0, f"<h1>{self.words(1, 8)}</h1>")
        for _ in range(rng.choice([0, 0, 1, 2])):
            blocks.insert(rng.randrange(len(blocks) + 1), self.surrounding(["div", "div", "aside", "form", "section", "footer", "nav"]))
        tag = rng.choice(["article", "article", "main", "div", "div", "section", "body"])
        top = "".join(self.surrounding(SITE_TOP) for _ in range(rng.randint(0, 3)))
        end = "".join(self.surrounding(SITE_END) for _ in range(rng.randint(0, 4)))
        article = "".join(blocks)
        if tag == "body":
            return f'<html><body data-main="1">{top}{article}{end}</body></html>'
        mark = f' class="{rng.choice(CONTENT_MARKS)}"' if rng.random() < 0.5 else ""
        article = f'<{tag} data-main="1"{mark}>{article}</{tag}>'
        if rng.random() < 0.3:
            article = f'<div class="{rng.choice(["wrapper", "container", "page", "row layout"])}">{article}{self.surrounding(["aside", "div"])}</div>'
        return f"<html><body>{top}{article}{end}</body></html>"


def labelled_pages(n: int = 1_000, seed: int = 1) -> list[str]:
    """Pages that are the same in every process."""
    writer = PageWriter(random.Random(seed))
    return [writer.page() for _ in range(n)]
