"""Generate labelled training pages for the default extractor, using synthetic text in common website layouts.

Some pages use semantic elements or conventional class names, others use flat or nested plain ``div`` elements, and
some have misleading markup. This teaches the classifier to use word and link features, and how much weight to give
the markup.
"""

from __future__ import annotations

import re
from itertools import count
from random import Random

# Opening tags that look like boilerplate but wrap a whole page or an article section.
_WRAPPERS = (
    'div class="page sidebar-left"',
    'form id="everything"',
    'div class="nav-open"',
    'div id="ad-frame"',
)
_SECTIONS = (
    'section id="related-laws"',
    'div id="social-life"',
    'section id="market-share"',
    'div class="alert"',
)


class _SyntheticPage:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._numbers = count()
        self._marks_article = seed % 2 > 0
        self._marks_furniture = seed % 3 == 0
        self._paragraph = self._random.choice(("p", "p", "p", "p", "div"))
        self.main_blocks: list[str] = []

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"word{next(self._numbers)}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self._link(max_words)}</li>' for _ in range(self._random.randint(3, 6)))}</ul>"

    def _some(self, *parts: str) -> str:
        return "".join(self._random.sample(parts, self._random.randint(0, len(parts))))

    def _furniture(
        self, opening_tag: str, content: str, always_marked: bool = False
    ) -> str:
        opening_tag = opening_tag if self._marks_furniture or always_marked else "div"
        return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"

    def _main(
        self, tag: str, min_words: int, max_words: int, max_link_words: int = 0
    ) -> str:
        words = self._words(min_words, max_words).split()
        self.main_blocks.append(" ".join(words))
        n_link_words = self._random.choice((0, self._random.randint(0, max_link_words)))
        return f'<{tag}><a href="/">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}</{tag}>'

    def _article_part(self) -> str:
        weighted_builders = (
            (8, lambda: self._main(self._paragraph, 15, 120, 8)),
            (4, lambda: self._main("p", 1, 14, 4)),
            (1, lambda: self._main("div", 1 if self._marks_article else 40, 90, 1)),
            (
                2,
                lambda: self._main(self._random.choice(("h2", "h3")), 1, 9)
                + self._main("p", 10, 80),
            ),
            (1, lambda: self._main(self._random.choice(("blockquote", "pre")), 3, 40)),
            (
                1,
                lambda: f"<ul>{''.join(self._main('li', 1, 18, 1) for _ in range(3))}</ul>",
            ),
            (
                1,
                lambda: f"<table><tr>{''.join(self._main('td', 1, 4) for _ in range(3))}</tr></table>",
            ),
            (
                1,
                lambda: self._furniture(
                    'div class="advert"', self._words(1, 40), always_marked=True
                ),
            ),
            (1, lambda: self._furniture('div class="related"', self._links(9))),
            (
                1,
                lambda: self._furniture(
                    'div class="recommended"', self._teasers(), always_marked=True
                ),
            ),
            (
                2,
                lambda: self._furniture(
                    self._random.choice(_SECTIONS), self._section(), always_marked=True
                ),
            ),
        )
        weights, builders = zip(*weighted_builders)
        return self._random.choices(builders, weights)[0]()

    def _section(self) -> str:
        heading = self._main("h2", 1, 6) if self._random.random() < 0.7 else ""
        return heading + "".join(
            self._main("p", 20, 100, 3) for _ in range(self._random.randint(1, 3))
        )

    def _teasers(self) -> str:
        heading = self._random.choice(("h2", "h3"))
        return f"<{heading}>{self._words(1, 3)}</{heading}>{self._links(self._random.choice((1, 9)))}"

    def _comments(self) -> str:
        make_author = self._random.choice(
            (lambda: self._link(2), lambda: self._words(1, 6))
        )
        template = self._random.choice(
            ("<div><div>{}</div><p>{}</p></div>", "<div>{} {}</div>", "<p>{} {}</p>")
        )
        return "".join(
            template.format(make_author(), self._words(2, 90))
            for _ in range(self._random.randint(1, 5))
        )

    def html(self) -> str:
        if self._random.random() < 0.03:
            return self._main(
                self._random.choice(("p", "div", "body")),
                1,
                self._random.choice((5, 80)),
            )
        logo = self._random.choice(
            (f"<div>{self._link(3)}</div>", f"<h1>{self._words(1, 3)}</h1>")
        )
        before_article = self._some(
            self._furniture("header", f"{logo}<div>{self._words(2, 8)}</div>"),
            self._furniture("nav", self._links(2)),
            self._furniture(
                'div class="cookie-notice"', f"{self._words(8, 60)} {self._link(2)}"
            ),
            self._furniture('div class="advert"', self._words(1, 25)),
        )
        title = self._main("h1", 1, 14, 4) if self._random.random() < 0.9 else ""
        body = "".join(self._article_part() for _ in range(self._random.randint(1, 12)))
        body = self._random.choice((body, body, f"<div>{body}</div>"))
        tag = self._random.choice(("article", "main")) if self._marks_article else "div"
        after_article = self._some(
            self._furniture(
                'div class="share"', " ".join(self._link(2) for _ in range(3))
            ),
            self._furniture(
                'section id="comments"',
                f"<h3>{self._words(1, 3)}</h3>{self._comments()}",
            ),
            self._furniture(
                "aside",
                f"<h3>{self._words(1, 3)}</h3>{self._links(8)}<p>{self._words(4, 70)}</p>",
            ),
            self._furniture(
                "form",
                f"<label>{self._words(1, 12)}</label><input>",
                always_marked=True,
            ),
        )
        footer = self._furniture(
            "footer", f"{self._some(self._links(2))}<div>{self._words(2, 25)}</div>"
        )
        if not self._marks_article and self._random.random() < 0.25:
            page = f"{before_article}<div>{title}<div>{body}</div>{after_article}</div>{footer}"
        else:
            page = (
                f"{before_article}<{tag}>{title}{body}</{tag}>{after_article}{footer}"
            )
        if not self._marks_article and self._random.random() < 0.5:
            page = f"{before_article}{title}{body}{self._links(2)}{footer}"
            page = (
                re.sub(r"(</?)(?:p|h\d)>", r"\1div>", page)
                if self._random.random() < 0.5
                else page
            )
        if self._random.random() < 0.15:
            page = f"{self._some(before_article)}<{tag}>{title}{body}</{tag}>"
        if self._random.random() < 0.15:
            page = self._furniture(
                self._random.choice(_WRAPPERS), page, always_marked=True
            )
        return f"<html><body>{page}</body></html>"


def generate_example_pages(n_pages: int = 1_500) -> list[tuple[str, str]]:
    """Generate a deterministic list of ``(html, main_text)`` pairs."""
    return [
        (page.html(), "\n".join(page.main_blocks))
        for page in map(_SyntheticPage, range(n_pages))
    ]
