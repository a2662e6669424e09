"""Labelled web pages to learn main-text extraction from.

The pages are composed from common layouts with invented words.  Every element
of the main text carries the class ``maintext``; menus, headers, footers,
sidebars, notices, adverts, forms and reader comments do not.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "ba co de fi gu la me no pu ra se ti vo an er is on ul ent al".split()

#: Openings of what surrounds an article, by its kind; the first word is the tag.
AROUND = {
    "menu": ["nav", "div class=menu", "div id=navbar", "div class=breadcrumbs", "ul class=main-nav", "div role=navigation"],
    "header": ["header", "div class=header", "div id=masthead", "div class=site-title", "div role=banner"],
    "footer": ["footer", "div class=footer", "div id=footer", "div class=copyright", "div class=bottom-links"],
    "sidebar": ["aside", "div class=sidebar", "div id=sidebar", "div class=related", "section class=recommended",
                "div class=widget", "div class=popular-posts"],
    "advert": ["div class=ad", "div class=advert", "div class=ads", "div class=sponsored", "div id=ad-banner",
               "aside class=advertisement", "div class=promo"],
    "notice": ["div class=cookie-notice", "div class=notice", "div id=consent", "div class=newsletter", "div class=alert",
               "div role=alert", "div class=popup", "div class=subscribe-box"],
    "form": ["form", "form class=search", "form id=signup"],
    "comments": ["div class=comments", "section id=comments", "ol class=comment-list", "div class=responses",
                 "div id=disqus-thread", "section class=reader-comments", "div class=replies"],
}
ARTICLES = ["article", "article", "main", "div class=content", "div class=post", "div class=entry-content",
            "div id=article-body", "section class=story", "div class=text", "div id=main", "div"]


class _Writer:
    def __init__(self, seed: int) -> None:
        self.pick = random.Random(seed)

    def word(self) -> str:
        return "".join(self.pick.choices(SYLLABLES, k=self.pick.randint(1, 4)))

    def words(self, low: int, high: int) -> str:
        return " ".join(self.word() for _ in range(self.pick.randint(low, high))).capitalize()

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(3, 18) + self.pick.choice("...!?") for _ in range(self.pick.randint(low, high)))

    def element(self, opening: str, inside: str, mark: bool = False) -> str:
        tag, _, attributes = opening.partition(" ")
        if mark and attributes.startswith("class="):
            attributes = f'class="{attributes[6:]} maintext"'
        elif mark:
            attributes = (attributes + " class=maintext").strip()
        return f"<{tag}{' ' * bool(attributes)}{attributes}>{inside}</{tag}>"

    def links(self, tag: str = "li") -> str:
        return "".join(f'<{tag}><a href="/{self.word()}">{self.words(1, 4)}</a></{tag}>'
                       for _ in range(self.pick.randint(2, 6)))

    def paragraph(self) -> str:
        text = self.sentences(1, 5)
        kind = self.pick.random()
        if kind < 0.1:
            return f"<p><b>{text}<br>"  # authors often leave elements open
        if kind < 0.2:
            return f"<p>{text} <a href=#>{self.word()}</a> {self.word()}."
        return f"<p>{text}</p>"

    def linked(self) -> str:
        """Article text that is mostly links: a reading list, a source, a table or a picture's caption."""
        links = lambda low, high: ", ".join(f'<a href="/{self.word()}">{self.words(1, 5)}</a>'
                                            for _ in range(self.pick.randint(low, high)))
        return self.pick.choice([
            f"<ul>{self.links()}</ul>", f"<ol>{self.links()}</ol>", f"<p>{self.word()} {links(2, 5)}.</p>", f"<p>{links(1, 1)}</p>",
            "<table>" + f"<tr><th>{self.words(1, 2)}<td>{links(1, 2)}" * 2 + "</table>",
            f"<figure><img src=x.png><figcaption>{self.words(1, 6)} {links(1, 1)}</figcaption></figure>",
            "<dl>" + f"<dt>{links(1, 1)}</dt><dd>{self.words(2, 9)}</dd>" * 2 + "</dl>"])

    def article(self) -> str:
        parts = [f"<h1>{self.words(2, 12)}{self.pick.choice(['', '.', '&amp;'])}</h1>"] if self.pick.random() < 0.8 else []
        for _ in range(self.pick.choice([0, 1, 2, 4, 8])):
            parts.append(self.pick.choices([
                self.paragraph(), f"<h2>{self.words(1, 7)}</h2>", f"<div>{self.sentences(1, 4)}</div>",
                "<ul>" + "".join(f"<li>{self.words(2, 12)}</li>" for _ in range(3)) + "</ul>",
                f"<blockquote>{self.sentences(1, 2)}</blockquote>", f"<pre>{self.words(3, 20)}</pre>",
                f"<table><tr><td>{self.words(1, 3)}<td>{self.words(1, 5)}</table>",
                f"<figure><figcaption>{self.words(3, 9)}</figcaption></figure>", self.linked()], [12, 2, 2, 1, 1, 1, 1, 1, 4])[0])
        return "".join(parts) or self.paragraph()

    def surrounding(self, kind: str) -> str:
        inside = {
            "menu": lambda: f"<ul>{self.links()}</ul>",
            "header": lambda: self.pick.choice([f"<h1>{self.words(1, 4)}</h1>", f"<p>{self.words(2, 8)}</p>", self.links("span")]),
            "footer": lambda: f"&copy; {self.word()} &middot; {self.sentences(1, 2)}",
            "sidebar": lambda: f"<h3>{self.words(1, 4)}</h3><ul>{self.links()}</ul>" + self.paragraph() * self.pick.randint(0, 1),
            "advert": lambda: self.pick.choice([self.sentences(1, 2), f"<p>{self.sentences(1, 3)}</p>"]),
            "notice": lambda: f"<p>{self.sentences(1, 3)}</p><button>{self.words(1, 2)}</button>",
            "form": lambda: f"<label>{self.words(1, 4)}</label><input><p>{self.sentences(1, 1)}</p><button>{self.word()}</button>",
            "comments": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(
                self.pick.choice(["<div class=comment><p>{}</p></div>", "<li><p>{}</p></li>", "<article><p>{}</p></article>",
                                  "<p>{}</p>"]).format(self.sentences(1, 4)) for _ in range(self.pick.randint(1, 4))),
        }[kind]()
        return self.element(self.pick.choice(AROUND[kind]), inside)

    def page(self) -> str:
        some = lambda *kinds: "".join(self.surrounding(k) for k in kinds if self.pick.random() < 0.6)
        opening = self.pick.choice(ARTICLES)
        body = self.element(opening, self.article(), mark=True)
        if self.pick.random() < 0.35:  # something foreign between two parts of one article
            tag = opening.partition(" ")[0]
            body += some("advert", "sidebar", "notice", "form") + self.element(opening, self.article(), mark=True)
            body = self.element(tag, body)
        body += some("comments")
        if self.pick.random() < 0.4:
            body = self.element(self.pick.choice(["div", "main", "div class=container", "div id=page"]), body)
        before, after = some("notice", "header", "menu", "advert", "form"), some("sidebar", "comments", "advert", "form", "footer", "notice")
        return f"<!DOCTYPE html><html><head><title>{self.words(2, 6)}</title></head><body>{before}{body}{after}</body></html>"


def labelled_pages(count: int = 800, seed: int = 0) -> Iterator[str]:
    return (_Writer(seed * 1_000_003 + i).page() for i in range(count))
