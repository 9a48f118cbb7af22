"""Generate synthetic pages with known main text from common layouts and filler words.

These pages train the starter extraction model for users who have no labelled pages of their own.
Each page section has a semantic tag, a descriptive, random or misleading name, or no marker at all,
so the model has to learn density, structure and position as well as markup.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# Semantic tag and common class names for each page section.
SECTION_MARKUP = {
    "article": ("article", "content post entry-content story-body main article-text"),
    "header": ("header", "site-header masthead topbar"),
    "menu": ("nav", "navbar main-menu breadcrumbs pagination"),
    "footer": ("footer", "site-footer copyright footer-text"),
    "sidebar": ("aside", "sidebar widget-area side-content"),
    "notice": ("dialog", "cookie-banner notice consent-text modal"),
    "advert": ("div", "ad advert ad-slot sponsored-content promo"),
    "form": ("form", "newsletter search-box signup"),
    "comments": ("section", "comments comment-list discussion post-replies"),
    "extras": ("div", "share-buttons related-posts tags post-meta"),
}

# Ambiguous names that mark boilerplate on some sites and an article section's topic on others.
TOPICS = "side legal related discussion social consent search feedback popular sharing".split()

# CSS classes that themes add to an article's wrapper elements.
STATE_CLASSES = (
    "has-sidebar comments-closed content-sidebar-wrap ads-enabled menu-pushed".split()
)

FILLER_WORDS = ("of", "word", "filler", "sentence", "pause,", "stop.")


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Generate `n_pages` pairs of (HTML, main text)."""
    rng = random.Random(seed)
    return (_PageGenerator(rng).page() for _ in range(n_pages))


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.style = rng.choice(["semantic", "semantic", "classes", "classes", "bare"])
        self.main: list[str] = []
        self.has_headline = rng.random() < 0.85
        self.is_finished = False

    def page(self) -> tuple[str, str]:
        body = self.some("sidebar", "advert", odds=0.3) + self.article()
        body += self.some("extras", "advert", odds=0.3) + self.some(
            "comments", odds=0.5
        )
        body += self.some("form", "sidebar", odds=0.3)
        wrapper = "<main>{}</main>" if self.style == "semantic" else "<div>{}</div>"
        html = self.some("notice", "header", "menu") + self.perhaps(wrapper, body, 0.4)
        html += self.some("form", "notice", odds=0.15) + self.some("footer", odds=0.8)
        html = self.perhaps('<div id="page">{}</div>', html, 0.3)
        return self.perhaps("<form>{}</form>", html, 0.03), "\n\n".join(self.main)

    def perhaps(self, wrapper: str, html: str, odds: float) -> str:
        return wrapper.format(html) if self.chance.random() < odds else html

    def some(self, *sections: str, odds: float = 0.6) -> str:
        return "".join(
            self.furniture(section)
            for section in sections
            if self.chance.random() < odds
        )

    def count(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self.chance.random())

    def words(self, min_words: int, max_words: int) -> str:
        vocabulary = FILLER_WORDS[: self.chance.randint(3, 6)]
        return " ".join(
            self.chance.choices(vocabulary, k=self.count(min_words, max_words))
        )

    def name(self) -> str:
        """Generate a random name that carries no signal for the model."""
        return "".join(self.chance.choices("bcdfgklmnprstvz", k=6))

    def kept(self, min_words: int, max_words: int, suffix: str = "") -> str:
        self.main.append(self.words(min_words, max_words) + suffix)
        first, _, rest = self.main[-1].partition(" ")
        first = self.perhaps("<a href=/>{}</a>", first, 0.15)
        return f"{first} {self.perhaps('<b>{}</b>', rest, 0.2)}"

    def links(self) -> str:
        max_words = self.chance.choice([2, 2, 9])
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.count(2, 9))
        ]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self.chance.choice([list_html, " | ".join(links)])

    def mark(self, section: str, html: str, style: str) -> str:
        tag, class_names = SECTION_MARKUP[section]
        name = self.chance.choice(class_names.split())
        state_class = self.chance.choice(STATE_CLASSES) * (
            section == "article" and self.chance.random() < 0.2
        )
        extra_classes = f"{self.name() * (self.chance.random() < 0.3)} {state_class}"
        if style == "bare":
            return f'<div class="{extra_classes}">{html}</div>'
        if (
            style == "semantic"
            and tag not in ("div", "section")
            and self.chance.random() < 0.9
        ):
            return f'<{tag} class="{name * self.chance.randint(0, 1)} {extra_classes}">{html}</{tag}>'
        name = self.perhaps(f"{{}}-{self.name()}", name, 0.2)
        tag = self.chance.choice(
            ["div", "section" if section in ("article", "comments") else "div"]
        )
        if self.chance.random() < 0.2:
            return f'<{tag} id="{name}">{html}</{tag}>'
        return f'<{tag} class="{name} {extra_classes}">{html}</{tag}>'

    def thread(self, is_marked: bool, inside: bool) -> str:
        """Generate a comment thread. Inside the article, it always has a cue besides position."""
        heading = self.chance.choice(["", "3 comments", self.words(1, 4)])
        has_author = self.chance.random() < 0.6
        heading = "Comments" if inside and not (is_marked or has_author) else heading
        item_tag, author_tag = self.chance.choice(
            ["div", "li", "article"]
        ), self.chance.choice(["b", "div"])
        item_tag = item_tag if has_author else self.chance.choice(["div", "span"])
        posts = (
            f"<{item_tag}>{f'<{author_tag}>{self.name()[: self.count(2, 6)] * 3}</{author_tag}>' * has_author}"
            f"<{body_tag}>{self.words(3, 150)}</{body_tag}></{item_tag}>"
            for body_tag in [self.chance.choice(["p", "p", "div"])] * self.count(1, 8)
        )
        return f"<h3>{heading}</h3>{''.join(posts)}"

    def furniture(self, section: str, inside: bool = False) -> str:
        style = (
            "bare"
            if self.style == "semantic" and self.chance.random() < 0.15
            else self.style
        )
        if inside or section == "comments":
            style = self.chance.choice(["semantic", "classes"])
        prose = self.perhaps(
            "<p>{}</p>", self.words(1, 20 if self.style == "bare" else 150), 0.5
        )
        heading = self.chance.choice(["", f"<h3>{self.words(1, 4)}</h3>"])
        if section == "comments":
            if self.has_headline and self.is_finished and self.chance.random() < 0.5:
                style = "bare"
            html = self.thread(style != "bare", inside)
        elif section == "form":
            html = (
                f"{prose}<label>{self.words(1, 3)}</label><input><button>word</button>"
            )
        elif section == "header":
            html = self.perhaps("<h1>{}</h1>", self.words(1, 6), 0.4) + self.some(
                "menu"
            )
        elif section in ("menu", "extras"):
            html = self.chance.choice([self.links(), heading + self.links(), prose])
        else:
            html = self.chance.choice(
                [prose, prose, prose + self.links(), heading + self.links()]
            )
        return self.mark(section, html, style)

    def article(self) -> str:
        html = ""
        if self.has_headline:
            html = self.perhaps(
                "<header>{}</header>", f"<h1>{self.kept(1, 16)}</h1>", 0.15
            )
        min_words = 25 if self.style == "bare" else self.chance.choice([1, 1, 15])
        max_words = min_words * self.chance.choice([4, 20, 300 // min_words])
        has_intro = self.has_headline and self.chance.random() < 0.2
        if has_intro:
            tag = self.chance.choice(["div", "section"])
            html = f"<{tag}>{html}<p>{self.kept(min_words, max_words)}</p></{tag}>"
        builders = [self.passage] * 6 + [self.chapter] * self.chance.choice([0, 1, 6])
        n_parts = self.count(1, 12)
        body = "".join(
            build(min_words, max_words)
            for build in self.chance.choices(builders, k=n_parts)
        )
        html += self.perhaps("<div>{}</div>", body, 0.6 if has_intro else 0.3)
        self.is_finished = True
        if self.chance.random() < 0.2:
            html += self.furniture("extras", inside=True)
        if self.chance.random() < 0.2:
            html += self.furniture("comments", inside=True)
        if self.style == "semantic" and self.chance.random() < 0.15:
            return f"<main>{html}</main>"
        return self.mark("article", html, self.style)

    def chapter(self, min_words: int, max_words: int) -> str:
        """Generate an article section whose `id` is derived from its topic."""
        element_id = self.chance.choice([*TOPICS, self.name(), self.name()])
        element_id = self.perhaps(f"{{}}-{self.name()}", element_id, 0.6)
        tag = self.chance.choice(["section", "section", "div", "h2"])
        html = ""
        anchor = f' id="{element_id}"' * (tag == "h2")
        if tag != "section" or self.chance.random() < 0.7:
            html = f"<h2{anchor}>{self.kept(1, 6)}</h2>"
        html += "".join(
            f"<p>{self.kept(min_words, max_words)}</p>" for _ in range(self.count(1, 3))
        )
        return html if tag == "h2" else f'<{tag} id="{element_id}">{html}</{tag}>'

    def passage(self, min_words: int, max_words: int) -> str:
        html, sample = "", self.chance.random()
        if sample < 0.1:
            html = f"<h2>{self.kept(1, 10)}</h2>"
        elif sample < 0.15:
            html = f"<ul>{''.join(f'<li>{self.kept(1, 25)}' for _ in range(3))}</ul>"
        elif sample < 0.17:
            rows = "".join(
                f"<tr><td>{self.kept(1, 4)}<td>{self.kept(1, 9)}" for _ in range(2)
            )
            html = f"<table>{rows}</table>"
        elif sample < 0.19:
            html = f"<div hidden>{self.words(2, 60)}</div>"
        elif sample < 0.22:
            for _ in range(self.count(1, 3)):
                html += f"<div><b>{self.kept(1, 6, '?')}</b><p>{self.kept(9, 90)}</div>"
            html = f"<div>{html}</div>"
        tag = self.chance.choices(["p", "div", "blockquote", "pre"], [20, 2, 1, 1])[0]
        html += f"<{tag}>{self.kept(min_words, max_words)}</{tag}>"
        if self.chance.random() < 0.12:
            html += self.furniture(
                self.chance.choice(list(SECTION_MARKUP)[2:]), inside=True
            )
        return self.perhaps("<section>{}</section>", html, 0.08)
