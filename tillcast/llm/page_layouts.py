"""Generate synthetic labeled training pages that combine common web layouts with random filler text.

Only crawled pages that use ``article`` get labels. Synthetic pages cover the cases those may miss: plain ``div`` or
table layouts, non-semantic class names and ids, and ads, forms and comments embedded in an article.
"""

import random
from string import ascii_lowercase

from tillcast.llm.html_blocks import LABEL_ATTRIBUTE, ROLE_KEYWORDS

_TAG_BY_ROLE = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "content": "article",
}
_SEMANTIC_STYLES = ("tags", "names")
_MAIN = f' {LABEL_ATTRIBUTE}="yes"'
_OTHER = f' {LABEL_ATTRIBUTE}="no"'


class _LayoutGenerator(random.Random):
    """Random generator for one page. ``style`` selects semantic tags, descriptive names or non-semantic markup."""

    def word(self) -> str:
        return "".join(self.choices(ascii_lowercase, k=self.randint(2, 9)))

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join([self.word()] * self.randint(min_words, max_words))

    def prose(self) -> str:
        return self.words(1, self.choice((4, 15, 40, 60, 150))) + self.choice(
            (".", ".", ".", "?", "")
        )

    def maybe(self, probability: float, fragment: str) -> str:
        return fragment if self.random() < probability else ""

    def links(self) -> str:
        links = [
            f'<a href="/">{self.words(1, self.choice((1, 2, 8)))}</a>'
            for _ in range(self.randint(2, 6))
        ]
        return self.choice(
            (" | ".join(links), "<ul><li>" + "<li>".join(links) + "</ul>")
        )

    def box(
        self, role: str, inner_html: str, label: str = _OTHER, style: str | None = None
    ) -> str:
        style = style or self.style
        if style == "tags" and role in _TAG_BY_ROLE:
            return f"<{_TAG_BY_ROLE[role]}{label}>{inner_html}</{_TAG_BY_ROLE[role]}>"
        if style == "cells":
            return f"<table{label}><tr><td>{inner_html}</table>"
        name = (
            f"x{self.randrange(99)}"
            if style == "nothing"
            else self.choice(ROLE_KEYWORDS[role].split())
        )
        tag = self.choice(("div", "div", "section"))
        return f'<{tag} {self.choice(("class", "id"))}="{name}"{label}>{inner_html}</{tag}>'

    def blurb(self) -> str:
        return self.choice(
            ("{}", "<p>{}</p>", f"<h3>{self.words(1, 4)}</h3><p>{{}}</p>")
        ).format(self.prose())

    def stray(self) -> str:
        return self.maybe(
            0.25,
            self.box(
                "notice", self.choice((self.blurb(), self.links())), style="nothing"
            ),
        )

    def comments(self, style: str | None = None) -> str:
        tag = self.choice(("div", "div", "li", "article"))
        posts = (
            f"<{tag}><b>{self.word()}</b><p>{self.prose()}</p></{tag}>"
            for _ in range(self.randint(1, 5))
        )
        heading = self.choice(
            ("", f"<h2>{self.word()}</h2>", f"<h3>{self.word()}</h3>")
        )
        return self.box("comments", heading + "".join(posts), style=style)

    def interruption(self) -> str:
        style = self.style if self.style in _SEMANTIC_STYLES else "names"
        fields = f"<label>{self.words(1, 3)}</label><input><select><option>{self.word()}</select>"
        return self.choice(
            (
                self.box("advert", self.blurb(), style=style),
                self.box(
                    self.choice(("notice", "form", "sidebar", "sharing")),
                    self.blurb(),
                    style=style,
                ),
                self.box(self.choice(("sidebar", "sharing", "menu")), self.links()),
                f"<form{_OTHER}>{self.maybe(0.6, self.blurb())}{fields}<button>{self.word()}</button></form>",
                f'<p class="{self.choice(("ad", "notice", "byline"))}"{_OTHER}>{self.prose()}</p>',
                f"<div hidden{_OTHER}>{self.blurb()}</div>",
            )
        )

    def passage(self, paragraph_template: str) -> str:
        if self.random() < 0.7:
            link = self.maybe(
                0.2, f' <a href="/">{self.words(1, 5)}</a> {self.prose()}'
            )
            return paragraph_template.format(
                self.maybe(0.03, "© ") + self.prose() + link
            )
        heading_level = self.randint(2, 4)
        list_tag = self.choice(("ul", "ol"))
        return self.choice(
            (
                f"<h{heading_level}>{self.words(1, 8)}</h{heading_level}>{paragraph_template.format(self.prose())}",
                f"<{list_tag}><li>{self.words(1, 6)}<li>{self.prose()}</{list_tag}>",
                f"<blockquote>{self.blurb()}</blockquote>",
                f"<pre>{self.prose()}</pre>",
                f"<table><tr><th>{self.word()}<td>{self.words(1, 9)}</table>",
                f"<dl><dt>{self.word()}<dd>{self.prose()}</dl>",
                f"<figure><img><figcaption>{self.prose()}</figcaption></figure>",
                f'<p><a href="/">{self.words(1, 9)}</a></p>',
            )
        )

    def article(self, title: str) -> str:
        paragraph_template = self.choice(
            ("<p>{}</p>", "<p>{}</p>", "<p>{}", "<div>{}</div>", "{}<br><br>")
        )
        heading_level = self.choice((1, 1, 1, 2))
        n_parts = self.choice((1, 2, 3, 5, 8, 12))
        parts = [
            self.passage(paragraph_template) + self.maybe(0.15, self.interruption())
            for _ in range(n_parts)
        ]
        if self.random() < 0.2:
            parts = [
                f"<section>{''.join(parts[i : i + 3])}</section>"
                for i in range(0, len(parts), 3)
            ]
        body_template = self.choice(
            (
                "{}",
                "{}",
                "<div>{}</div>",
                '<div class="x">{}</div>',
                '<div class="text">{}</div>',
            )
        )
        header = self.maybe(0.8, f"<h{heading_level}{_MAIN}>{title}</h{heading_level}>")
        footer = ""
        if self.style in _SEMANTIC_STYLES:
            header = self.choice(
                (
                    header,
                    header,
                    self.box(
                        "header", header + self.maybe(0.5, f"<p>{self.words(2, 5)}</p>")
                    ),
                )
            )
            footer = self.maybe(0.2, self.box("footer", self.blurb())) + self.maybe(
                0.2, self.comments()
            )
        return self.box(
            "content", header + body_template.format("".join(parts)) + footer, _MAIN
        )

    def top(self) -> str:
        site_title = self.choice(
            ("<h1>{}</h1>", "<p>{}</p>", '<a href="/">{}</a>')
        ).format(self.word())
        notice = self.choice(
            (self.blurb(), f"<p>{self.prose()} cookies</p><button>ok</button>")
        )
        parts = [
            self.maybe(
                0.7, self.box("header", site_title + self.maybe(0.4, self.blurb()))
            ),
            self.box("menu", self.links()),
            self.maybe(0.4, self.box("notice", notice)),
            self.maybe(0.4, self.box("advert", self.blurb())),
            self.stray(),
        ]
        return "".join(self.sample(parts, len(parts)))

    def middle(self, title: str) -> str:
        main_column = (
            self.article(title)
            + self.maybe(0.3, self.interruption())
            + self.maybe(0.5, self.comments())
        )
        sidebar = self.maybe(
            0.7, self.box("sidebar", self.maybe(0.7, self.blurb()) + self.links())
        )
        templates = (
            "{}{}",
            "<div>{}{}</div>",
            '<div id="main">{}{}</div>',
            "<table><tr><td>{}<td>{}</table>",
        )
        template = self.choice(
            ("{}{}", "<main>{}{}</main>") if self.style == "tags" else templates
        )
        return template.format(*self.sample([main_column, sidebar], 2))

    def page(self) -> str:
        self.style = self.choices(
            (*_SEMANTIC_STYLES, "nothing", "cells"), (4, 4, 2, 1)
        )[0]
        title = self.words(2, 10)
        footer = self.box(
            "footer",
            self.maybe(0.5, self.links())
            + self.choice((self.blurb(), f"© {self.prose()}")),
        )
        return f"<title>{self.maybe(0.8, title)}</title>{self.top()}{self.middle(title)}{self.stray()}{footer}"


def layout_page(seed: int) -> str:
    """Generate a labeled HTML page deterministically from ``seed``."""
    return _LayoutGenerator(seed).page()
