"""Labelled web pages for training the text extractor.

Each page is put together from a random layout; because every block is
written by a function that knows its purpose, its label is known as well.
"""

from __future__ import annotations

from html import escape
from random import Random

SYLLABLES = ["an", "be", "cor", "de", "el", "fi", "gra", "ho", "in", "ja", "ku", "lo", "mé", "no", "ör", "pa", "qui",
             "re", "st", "tion", "un", "ver", "wi", "zu"]

# Wrappers of the article and of what surrounds it: opening tag and closing tag.
ARTICLE = ["article", "main", 'div class="content"', 'div class="post-body"', 'div id="article"', 'section class="entry"',
           "div", 'div class="story text"', ""]
MENU = ["nav", 'div class="menu"', 'ul class="navigation"', 'div id="navbar"', "header", 'div class="breadcrumbs"']
SIDE = ["aside", 'div class="sidebar"', 'div class="related"', 'section class="widget"', 'div class="share social"']
ADVERT = ['div class="ad"', 'div class="advert"', 'aside class="ads"', 'div id="sponsor"', 'div class="promo banner"']
NOTICE = ['div class="cookie-notice"', 'div class="notice"', 'div id="consent"', 'div role="alert" class="alert"',
          'div class="newsletter subscribe"']
COMMENTS = ['section class="comments"', 'div id="comments"', 'div class="comment-list"', 'ol class="replies discussion"']
FOOTER = ["footer", 'div class="footer"', 'div id="bottom" class="copyright"']


class PageWriter:
    """Collects the markup of one page and whether each text block belongs to the article."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.html: list[str] = []
        self.labels: list[bool] = []

    def words(self, low: int, high: int, end: str = "") -> str:
        text = " ".join("".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4)))
                        for _ in range(self.random.randint(low, high)))
        return escape(text.capitalize() + end)

    def block(self, tag: str, inside: str, main: bool) -> None:
        self.html.append(f"<{tag}>{inside}</{tag.split()[0]}>")
        self.labels.append(main)

    def around(self, wrapper: str, *parts) -> None:
        if wrapper:
            self.html.append(f"<{wrapper}>")
        for part in parts:
            part()
        if wrapper:
            self.html.append(f"</{wrapper.split()[0]}>")

    def links(self) -> None:
        for _ in range(self.random.randint(2, 8)):
            self.block("li", f'<a href="/x">{self.words(1, 4)}</a>', False)

    def prose(self, main: bool, low: int = 1, high: int = 4) -> None:
        for _ in range(self.random.randint(low, high)):
            self.block("p", self.words(2, 60, "."), main)

    def form(self) -> None:
        self.around("form", lambda: self.block("label", self.words(1, 4), False),
                    lambda: self.block("button", self.words(1, 2), False))

    def surroundings(self) -> None:
        """One thing that isn't part of the article."""
        kind = self.random.choice([SIDE, ADVERT, ADVERT, NOTICE, "form"])
        if kind == "form":
            self.form()
        else:
            self.around(self.random.choice(kind), self.random.choice([self.links, lambda: self.prose(False, 1, 2)]))

    def bare(self) -> None:
        """Text directly inside a wrapper, without a paragraph of its own."""
        self.block(self.random.choice(ADVERT + NOTICE + SIDE), self.words(3, 25, "."), False)

    def article(self) -> None:
        self.block(self.random.choice(["h1", "h1", "h2"]), self.words(1, 12), True)
        for _ in range(self.random.randint(1, 6)):
            kind = self.random.random()
            if kind < 0.7:
                self.prose(True)
            elif kind < 0.9:
                self.block(self.random.choice(["h2", "h3", "li", "blockquote", "pre", "td", "figcaption", "div"]),
                           self.words(1, 30), True)
            elif kind < 0.95:
                self.bare()
            else:
                self.surroundings()

    def page(self) -> tuple[str, list[bool]]:
        chance = self.random.random
        if chance() < 0.85:
            self.around(self.random.choice(MENU), self.links)
        for _ in range(self.random.randint(0, 2)):
            self.random.choice([self.surroundings, self.bare])()
        self.around(self.random.choice(ARTICLE), self.article)
        for _ in range(self.random.randint(0, 2)):
            self.random.choice([self.surroundings, self.bare])()
        if chance() < 0.35:
            self.around(self.random.choice(COMMENTS), lambda: self.prose(False, 1, 5))
        if chance() < 0.85:
            self.block(self.random.choice(FOOTER), f"&copy; {self.words(1, 12)}", False)
        return f"<html><body>{''.join(self.html)}</body></html>", self.labels


def labelled_pages(n: int) -> list[tuple[str, list[bool]]]:
    return [PageWriter(seed).page() for seed in range(n)]
