"""Synthetic web pages with known main text, for training an extractor when no labelled pages are available.

Pages mix common markup styles (semantic tags, descriptive class names or ids, or neither) with common hard cases:
inline ads, comment sections longer than the article, and misleadingly named wrappers. Words are random letters.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martflow.llm.batches import Columns, map_batches

# Maps each page section to its typical (tags, class names or ids).
_PARTS = {
    "article": (
        "article article article main",
        "content post entry-content story-body articleBody main-content",
    ),
    "body": ("div section", "entry-content post-body article__body text"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs topbar"),
    "header": ("header", "header site-header masthead"),
    "footer": ("footer", "footer site-footer copyright"),
    "sidebar": ("aside", "sidebar widget-area related-posts side"),
    "notice": ("div dialog", "cookie-banner consent notice alert"),
    "advert": ("aside div", "ad ad-slot advert sponsored promo"),
    "form": ("form", "newsletter signup search-box"),
    "share": ("footer nav div", "share social tags post-meta"),
    "comments": ("section", "comments comment-list discussion replies"),
    "comment": ("article div", "comment comment-body post item content"),
}


def generate_synthetic_pages(
    spark: SparkSession, first_id: int, count: int
) -> DataFrame:
    """Generate ``(page_id, url, html, text)`` rows. Pages are seeded by id, so disjoint ids give a held-out set."""

    def generate_batch(batch: pa.RecordBatch) -> Columns:
        pages, texts = zip(
            *(_SyntheticPage(page_id).compose() for page_id in batch["id"].to_pylist())
        )
        return {
            "page_id": batch["id"],
            "url": [None] * len(pages),
            "html": pages,
            "text": texts,
        }

    ids = spark.range(first_id, first_id + count)
    return map_batches(
        ids, generate_batch, "page_id long, url string, html string, text string"
    )


class _SyntheticPage:
    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)
        self.tag_chance, self.name_chance = self.rng.choice(
            [(1, 1), (1, 0.2), (0, 1), (0.5, 0.7), (0, 0), (0, 0)]
        )
        self.clutter = self.rng.choices([0, 0.3, 0.6, 0.9], [1, 4, 4, 4])[0]
        self.paragraph_words = self.rng.choice(
            [6 if self.name_chance else 15, 25, 50, 50, 120]
        )
        self.site = self.words(2)
        self.blocks: list[str] = []

    def compose(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        # A missing article is only detectable when the page's sections have descriptive names.
        has_article = self.name_chance < 1 or self.chance(0.92)
        column = self.some(0.4, self.menu, self.advert) + (
            self.article() if has_article else ""
        )
        column += self.some(
            0.3, self.share, self.advert, self.sidebar, self.form
        ) + self.some(0.9, self.comments)
        if self.chance(0.4):
            column = (
                self.part("article", column) if self.chance(0.5) else self.box(column)
            )
        columns = [
            self.some(0.4, self.sidebar, self.menu),
            column,
            self.some(0.7, self.sidebar),
        ]
        middle = "".join(columns)
        if not self.tag_chance and self.chance(0.25):
            middle = (
                "<table><tr>"
                + "".join(f"<td>{cell}</td>" for cell in columns if cell)
                + "</tr></table>"
            )
        elif self.chance(0.4):
            middle = self.box(
                middle, self.rng.choice(["", "", "", "content", "layout has-sidebar"])
            )
        top = self.some(1, self.header, self.menu) + self.some(
            0.6, self.notice, self.advert
        )
        bottom = (
            self.some(0.3, self.form, self.advert)
            + self.some(1.3, self.footer)
            + self.some(0.3, self.notice)
        )
        body = top + middle + bottom
        for _ in range(self.rng.choice([0, 0, 0, 1, 1, 3])):
            body = (
                f"<form>{body}</form>"
                if self.blocks and self.chance(0.1)
                else self.box(body)
            )
        subject = self.blocks[0] if self.blocks and self.chance(0.7) else self.words(5)
        title = f"{subject} | {self.site}" if self.chance(0.5) else subject
        return (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>",
            "\n".join(self.blocks),
        )

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def some(self, weight: float, *builders) -> str:
        return "".join(
            builder()
            for builder in self.rng.sample(builders, len(builders))
            if self.chance(weight * self.clutter)
        )

    def several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(builder() for _ in range(self.rng.randint(min_count, max_count)))

    def words(self, mean_words: float) -> str:
        count = 1 + int(self.rng.gammavariate(1.5, mean_words / 1.5))
        lengths = (self.rng.randint(4, 6) for _ in range(count))
        return " ".join(
            "".join(self.rng.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def link(self, mean_words: float = 1) -> str:
        return f'<a href="/">{self.words(mean_words)}</a>'

    def links(self, mean_words: float = 1) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(2, 9, lambda: f'<li>{self.link(mean_words)}</li>')}</ul>"
        return self.rng.choice([" | ", " ", "<br>"]).join(
            self.link(mean_words) for _ in range(self.rng.randint(2, 8))
        )

    def blurb(self, mean_words: float) -> str:
        text = self.words(mean_words) + (" " + self.link(2) if self.chance(0.3) else "")
        return f"<p>{text}</p>" if self.chance(0.6) else text + " "

    def title(self) -> str:
        level = self.rng.randint(2, 4)
        return f"<h{level}>{self.words(2)}</h{level}>" if self.chance(0.6) else ""

    def box(self, inner_html: str, class_name: str = "") -> str:
        return (
            f'<div class="{class_name if self.name_chance else ""}">{inner_html}</div>'
        )

    def part(self, role: str, inner_html: str) -> str:
        tag, name = (self.rng.choice(options.split()) for options in _PARTS[role])
        tag = tag if self.chance(self.tag_chance) else "div"
        is_named = (
            self.chance(self.name_chance)
            or self.name_chance
            and tag in ("div", "section")
            and self.chance(0.8)
        )
        return f'<{tag} {self.rng.choice(["class", "id"])}="{name if is_named else "x"}">{inner_html}</{tag}>'

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        site_name = f'<a href="/">{self.site}</a>' if self.chance(0.5) else self.site
        logo = f"<h1>{site_name}</h1>" if self.chance(0.3) else self.box(site_name)
        return self.part(
            "header", logo + self.some(0.6, self.menu, self.form, lambda: self.blurb(8))
        )

    def footer(self) -> str:
        return self.part(
            "footer",
            self.some(0.7, self.links) + self.several(1, 2, lambda: self.blurb(18)),
        )

    def notice(self) -> str:
        return self.part(
            "notice",
            self.blurb(30) + self.some(1, lambda: f"<button>{self.words(1)}</button>"),
        )

    def advert(self) -> str:
        return self.part("advert", self.link(8) if self.chance(0.3) else self.blurb(14))

    def named_line(self) -> str:
        tag = self.rng.choice(["p", "div", "span"])
        class_name = self.rng.choice(["ad", "sponsored", "notice", "byline"])
        return f'<{tag} class="{class_name}">{self.words(14)}</{tag}> '

    def share(self) -> str:
        return self.part("share", self.links())

    def form(self) -> str:
        fields = self.several(1, 3, lambda: f"<label>{self.words(2)}</label><input>")
        return self.part(
            "form",
            self.some(0.8, self.title, lambda: self.blurb(15))
            + f"{fields}<button>ok</button>",
        )

    def sidebar(self) -> str:
        def build_teaser() -> str:
            return self.part("comment", f"<h3>{self.link(6)}</h3>{self.blurb(20)}")

        def build_widget() -> str:
            builders = [
                lambda: self.links(5),
                lambda: self.blurb(40),
                lambda: self.several(2, 4, build_teaser),
            ]
            inner_html = self.rng.choice(builders)()
            return (
                self.box(self.title() + inner_html)
                if self.chance(0.4)
                else self.title() + inner_html
            )

        return self.part("sidebar", self.several(1, 3, build_widget))

    def comments(self) -> str:
        author_template = self.rng.choice(
            [
                "",
                "<b>{}</b> ",
                '<a href="/">{}</a> ',
                "<div>{}</div>",
                "<h4>{}</h4>",
                "<p>{}</p>",
            ]
        )
        mean_words = self.rng.choice([12, 30, 60])
        wrapper = self.rng.choice(
            [self.part("comment", "{}")] * 4 + ["<li>{}</li>", "{}"]
        )

        def build_comment() -> str:
            author_html = author_template.format(self.words(2))
            return wrapper.format(
                author_html
                + self.several(1, 2, lambda: f"<p>{self.words(mean_words)}</p>")
            )

        thread = self.several(
            1, 8 if self.name_chance or wrapper != "{}" else 3, build_comment
        )
        thread = f"<ol>{thread}</ol>" if wrapper.startswith("<li") else thread
        return self.part("comments", self.title() + thread + self.some(0.4, self.form))

    def main(self, tag: str, mean_words: float) -> str:
        """Generate and record a main text block, and return its HTML, occasionally linking part or all of it."""
        self.blocks.append(
            self.words(mean_words) if self.chance(0.98) else str(self.rng.randrange(20))
        )
        words = self.blocks[-1].split()
        if self.chance(0.03):
            words = [f'<a href="/">{self.blocks[-1]}</a>']
        elif len(words) > 3 and self.chance(0.25):
            start = self.rng.randrange(len(words) - 1)
            words[start : start + 3] = [
                f'<a href="/">{" ".join(words[start : start + 3])}</a>'
            ]
        return (
            " ".join(words) + "<br><br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def article(self) -> str:
        headline = (
            self.main(self.rng.choice(["h1"] * 7 + ["h2"]), 7)
            if self.chance(0.9)
            else ""
        )
        if headline and self.chance(0.2):
            byline = (
                f'<p class="byline">{self.words(4)}</p>' if self.name_chance else ""
            )
            headline = (
                self.part("header", headline + byline)
                if self.chance(0.6)
                else headline + byline
            )
            outer_headline = ""
        else:
            outer_headline, headline = (
                (headline, "") if self.chance(0.12) else ("", headline)
            )
        tag = self.rng.choice(["p"] * 8 + ["div", "br"])
        has_rich_content = self.chance(0.6)
        max_paragraphs = self.rng.choices([1, 3, 8, 25, 150], [5, 5, 10, 4, 1])[0]

        def build_paragraph() -> str:
            mean_words = self.paragraph_words if self.chance(0.9) else 1
            return self.main(tag, mean_words) + (
                self.insert() if has_rich_content and self.chance(0.35) else ""
            )

        def build_section() -> str:
            inner_html = (
                self.main("h2", 4) if self.chance(0.7) else ""
            ) + self.several(1, 4, build_paragraph)
            return (
                f"<section>{inner_html}</section>"
                if self.tag_chance
                else self.box(inner_html)
            )

        body = (
            self.several(2, 5, build_section)
            if self.chance(0.15)
            else self.several(1, max_paragraphs, build_paragraph)
        )
        body = self.part("body", body) if self.chance(0.3) else body
        inner_html = (
            headline + body + self.some(0.15, self.share, self.comments, self.form)
        )
        omit_wrapper = (
            self.chance(0.1 if self.name_chance == 1 else 0)
            if self.clutter
            else self.chance(0.5)
        )
        return outer_headline + (
            inner_html if omit_wrapper else self.part("article", inner_html)
        )

    def insert(self) -> str:
        """Generate a random non-paragraph element for the article body, such as a heading, list, table or ad."""

        def build_row() -> str:
            return f"<tr>{self.several(3, 3, lambda: self.main('td', 2))}</tr>"

        builders = [
            lambda: self.main(self.rng.choice(["h2", "h3"]), 4),
            lambda: self.main("h2", 4),
            lambda: f"<ul>{self.several(2, 6, lambda: self.main('li', self.paragraph_words / 4))}</ul>",
            lambda: f"<blockquote>{self.main('p', 25)}</blockquote>",
            lambda: self.main(self.rng.choice(["blockquote", "pre"]), 20),
            lambda: f"<table>{self.several(2, 4, build_row)}</table>",
            lambda: f"<figure><img>{self.main('figcaption', 8)}</figure>",
            self.advert,
            self.named_line if self.name_chance else self.advert,
            self.sidebar if self.name_chance else self.share,
        ]
        return self.rng.choice(builders)()
