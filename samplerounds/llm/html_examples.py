"""A small synthetic training set of labelled pages, for crawls that have no labelled data yet.

Each page is assembled from common site sections in one of three markup styles: semantic
elements, ``div`` elements with descriptive classes, or bare ``div`` elements.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from random import Random

from samplerounds.llm.filler_text import generate_filler_text

# Maps each page section to its semantic tag and CSS class.
_PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "advert"),
    "article": ("article", "post-content"),
    "comments": (None, "comments"),
    "form": ("form", "newsletter"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
}


def generate_labelled_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``n_pages`` synthetic pages as ``(html, main_text)`` pairs."""
    rng = Random(seed)
    for _ in range(n_pages):
        yield _PageGenerator(rng, rng.choice(["semantic", "classes", "bare"])).page()


class _PageGenerator:
    def __init__(self, rng: Random, style: str):
        self._rng = rng
        self._style = style
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        top_sections = self._some(
            self._part(
                "header", lambda scale: f"<div>{self._words(1, 8 * scale)}</div>"
            ),
            self._part("menu", lambda scale: self._links(1, 2)),
            self._part("notice", lambda scale: self._blurb(10, 40 * scale)),
            self._part("advert", lambda scale: self._blurb(3, 25 * scale)),
        )
        article = self._article()
        side_sections = self._some(
            self._part("menu", lambda scale: self._links(1, 8)),
            self._part("comments", self._comments),
            self._part(
                "form",
                lambda scale: f"{self._blurb(4, 15 * scale)}<input><button>go</button>",
            ),
            self._part("sidebar", self._sidebar),
        )
        footer = self._part(
            "footer", lambda scale: self._blurb(4, 30 * scale) + self._links(1, 2)
        )
        content = self._rng.choice(["{}", "<div>{}</div>"]).format(
            article + side_sections
        )
        body = self._rng.choice(["{}", "<div>{}</div>"]).format(
            top_sections + content + self._some(footer)
        )
        return f"<html><body>{body}</body></html>", "\n".join(self._main_text)

    def _part(self, section: str, render_content: Callable[[int], str]) -> str:
        """Render a boilerplate section. ``render_content`` takes a word count scale factor.

        Some sections are left unmarked in every style, as happens even on well-structured sites.
        """
        if self._style == "bare" or self._rng.random() < 0.2:
            return f"<div>{render_content(1)}</div>"
        return self._marked(section, render_content(self._rng.choice([1, 1, 4])))

    def _marked(self, section: str, inner_html: str) -> str:
        tag, css_class = _PAGE_SECTIONS[section]
        if self._style == "semantic" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{css_class * (self._style != "bare")}">{inner_html}</div>'

    def _article(self) -> str:
        """Render the article.

        Without markup or a headline, only length can identify it, so long paragraphs are added.
        """
        rng = self._rng
        headline = self._kept("h1", 1, 14) if rng.random() < 0.85 else ""
        is_unmarked = self._style == "bare" and not headline
        paragraph_tag = rng.choice(["p"] if is_unmarked else ["p", "p", "p", "div"])
        body = [self._kept(paragraph_tag, 60, 150) for _ in range(3 * is_unmarked)]
        body += [
            self._passage(paragraph_tag) for _ in range(rng.choice([1, 2, 4, 7, 10]))
        ]
        rng.shuffle(body)
        text = rng.choice(["{}", "{}", "<div>{}</div>"]).format("".join(body))
        return self._marked(
            "article", headline + text + rng.choice(["", "", self._links(1, 8)])
        )

    def _passage(self, paragraph_tag: str) -> str:
        rng = self._rng
        kind = rng.choices(
            ["long", "short", "heading", "list", "inset"], [10, 5, 2, 1, 3]
        )[0]
        if kind == "list":
            return f"<ul>{''.join(self._kept('li', 1, 15) for _ in range(3))}</ul>"
        if kind == "heading":
            return self._kept("h2", 1, 8)
        if kind != "inset" or self._style == "bare":
            return self._kept(
                paragraph_tag, *((1, 14) if kind == "short" else (15, 150))
            )
        if rng.random() < 0.4:
            return f"<section><div><table><tr>{self._kept('td', 1, 30)}</table></div></section>"
        section = rng.choice(["advert", "comments", "form", "sidebar", None])
        if section is None:
            return f'<p class="notice">{self._words(3, 60)}</p>'
        return self._marked(
            section, self._comments(2) if section == "comments" else self._blurb(3, 60)
        )

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Render a block, sometimes ending in a link, and record it as main text."""
        words = self._words(min_words, max_words).split()
        self._main_text.append(" ".join(words))
        if len(words) > 4 and self._rng.random() < 0.25:
            n_linked = self._rng.randint(1, min(8, len(words) // 2))
            words[-n_linked:] = [f'<a href="/">{" ".join(words[-n_linked:])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _comments(self, scale: int) -> str:
        def render_comment() -> str:
            author = self._rng.choice([self._link(1, 2), self._words(1, 5)])
            return f"<div><div>{author}</div><p>{self._words(3, 50 * scale)}</p></div>"

        comments = (render_comment() for _ in range(self._rng.randint(1, 4)))
        return f"<h3>{self._words(1, 3)}</h3>{''.join(comments)}"

    def _sidebar(self, scale: int) -> str:
        widgets = self._some(self._blurb(10, 40 * scale), self._links(2, 10))
        return f"<h3>{self._words(1, 3)}</h3>{widgets}"

    def _blurb(self, min_words: int, max_words: int) -> str:
        text = f"{self._words(min_words, max_words)} {self._some(self._link(1, 3))}"
        return self._rng.choice([text, f"<p>{text}</p>"])

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._rng.randint(3, 6))
        ]
        list_items = "".join(f"<li>{link}</li>" for link in links)
        return self._rng.choice(
            [f"<ul>{list_items}</ul>", f"<div>{' | '.join(links)}</div>"]
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return generate_filler_text(self._rng, self._rng.randint(min_words, max_words))

    def _some(self, *fragments: str) -> str:
        return "".join(fragment for fragment in fragments if self._rng.random() < 0.65)
