"""Synthetic labelled pages for training the default block classifier.

Pages combine common site sections, marked up with semantic tags, class names or neither. The
classifier only uses structural features, so the text consists of numbered placeholder words.
"""

import itertools
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page section to its semantic tag and equivalent class name.
_PAGE_SECTIONS = {
    "masthead": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "main": ("main", "content"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "related": ("aside", "related"),
    "signup": ("form", "newsletter"),
    "footer": ("footer", "footer"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "ad"),
    "comments": (None, "comments"),
}


def generate_example_pages(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with ``html`` and ``text`` (the main blocks, one per line)."""
    rng = random.Random(seed)
    pages = [_PageBuilder(rng).build() for _ in range(num_pages)]
    return spark.createDataFrame(
        pa.Table.from_pylist(pages), "html string, text string"
    )


class _PageBuilder:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.semantic = rng.random() < 0.5
        self.marked_share = rng.choice([1.0, 1.0, 0.7, 0.0])
        self.longest = rng.choice([4, 30, 90, 90])
        self.numbers = itertools.count()
        self.main = []

    def build(self) -> dict[str, str]:
        site_name = self.tag(self.chance.choice(["h1", "p", "div"]), self.link(1, 3))
        page_header = self.some(
            self.part("notice", self.line(6, 40)),
            self.part("masthead", site_name + self.some(self.line(3, 10))),
            self.part("menu", self.links(1, 2)),
            self.part("advert", self.line(4, 25)),
        )
        comments = (
            self.tag("div", self.line(1, 4) + self.line(3, 90))
            for _ in self.times(1, 4)
        )
        article_footer = self.some(
            self.part("related", self.tag("h3", self.words(1, 3)) + self.links(3, 9)),
            self.part("signup", self.line(5, 20)),
            self.part("comments", self.tag("h3", self.words(1, 2)) + "".join(comments)),
        )
        sidebar = self.tag("h3", self.words(1, 3)) + self.some(
            self.line(8, 50), self.links(1, 6)
        )
        columns = [
            self.part("main", self.article() + article_footer),
            self.some(self.part("sidebar", sidebar)),
        ]
        self.chance.shuffle(columns)
        footer = self.some(
            self.part("footer", self.some(self.links(1, 2)) + self.line(3, 30))
        )
        body = self.tag("body", page_header + "".join(columns) + footer)
        return {"html": self.tag("html", body), "text": "\n".join(self.main)}

    def article(self) -> str:
        heading_tag = self.chance.choice(["h1", "h1", "h1", "h2", None])
        headline = self.kept(heading_tag, 1, 14) if heading_tag else ""
        if heading_tag == "h1" and self.chance.random() < 0.25:
            lead = self.kept("p", 5, 40) if self.chance.random() < 0.5 else ""
            return self.tag(
                "div", headline + lead + self.part("article", self.paragraphs())
            )
        if heading_tag and self.marked_share == 1 and self.chance.random() < 0.3:
            headline = self.tag("header", headline + self.some(self.line(2, 6)))
        return self.part("article", headline + self.paragraphs())

    def paragraphs(self) -> str:
        parts = []
        tag = self.chance.choice(["p", "p", "p", "div"])
        for _ in self.times(1, 8):
            parts.append(
                self.kept(tag, 1, self.chance.choice([3, self.longest, self.longest]))
            )
            match self.chance.randrange(14):
                case 0:
                    parts.append(self.kept("h2", 1, 8))
                case 1:
                    items = (self.kept("li", 1, 12) for _ in self.times(2, 4))
                    parts.append(self.tag("ul", "".join(items)))
                case 2:
                    cells = (self.kept("td", 1, 3) for _ in self.times(2, 4))
                    parts.append(self.tag("table", self.tag("tr", "".join(cells))))
                case 3:
                    parts.append(
                        self.tag("section", self.kept("p", 1, 2 * self.longest))
                    )
                case 4:
                    parts.append(f'<div class="ad">{self.words(4, 25)}</div>')
                case 5:
                    parts.append(self.part("related", self.links(1, 9)))
        return "".join(parts)

    def kept(self, tag: str, min_words: int, max_words: int) -> str:
        words = self.words(min_words, max_words).split()
        self.main.append(" ".join(words))
        link_end = (
            self.chance.randint(0, len(words) * 3 // 4)
            if self.chance.random() < 0.2
            else 0
        )
        return self.tag(
            tag,
            f'<a href="/">{" ".join(words[:link_end])}</a> {" ".join(words[link_end:])}',
        )

    def part(self, section: str, inner_html: str) -> str:
        tag, class_name = _PAGE_SECTIONS[section]
        if self.chance.random() >= self.marked_share:
            return self.tag("div", inner_html)
        if tag and self.semantic:
            return self.tag(tag, inner_html)
        return f'<div class="{class_name}">{inner_html}</div>'

    def links(self, min_words: int, max_words: int) -> str:
        items = (
            self.tag("li", self.link(min_words, max_words)) for _ in self.times(2, 6)
        )
        return self.tag("ul", "".join(items))

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def line(self, min_words: int, max_words: int) -> str:
        return self.tag(
            self.chance.choice(["p", "div"]), self.words(min_words, max_words)
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"w{next(self.numbers)}"] * self.chance.randint(min_words, max_words)
        )

    def some(self, *parts: str) -> str:
        return "".join(part for part in parts if self.chance.random() < 0.7)

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.chance.randint(min_count, max_count))

    @staticmethod
    def tag(name: str, inner_html: str) -> str:
        return f"<{name}>{inner_html}</{name}>"
