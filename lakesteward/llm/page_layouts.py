"""Generate labelled synthetic pages in common site layouts, with filler text as the ground truth.

Crawled pages with good semantic markup give the content model no training examples of sites that
use unnamed containers or embed ads and comments in the article. These pages cover those cases.
"""

from random import Random
from string import ascii_lowercase

from lakesteward.llm.page_features import (
    ARTICLE_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
)


def generate_synthetic_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page, deterministic for a given seed."""
    generator = _PageGenerator(Random(seed))
    return generator.page(), "\n\n".join(generator.blocks)


class _PageGenerator:
    def __init__(self, rng: Random):
        self.blocks: list[str] = []
        self._random = rng
        self._pick = lambda *options: rng.choice(options)
        self._markup = self._pick(
            "tags", "tags", "names", "names", "opaque names", "no names"
        )

    def page(self) -> str:
        body = self._article()
        if self._chance(0.1):
            cells = _wrap_in_tag("td", "", self._links()) + _wrap_in_tag("td", "", body)
            copyright_cell = _wrap_in_tag("td", "", f"&copy; {self._words(1, 9)}")
            body = _wrap_in_tag(
                "table",
                "",
                _wrap_in_tag("tr", "", cells) + _wrap_in_tag("tr", "", copyright_cell),
            )
        for _ in range(self._pick(0, 1, 1, 2, 3)):
            css_class = self._pick(
                self._name(ARTICLE_WORDS), self._word(), "wrap has-sidebar"
            )
            tag = self._pick(
                *["div"] * 8, "form", "main" if self._markup == "tags" else "section"
            )
            body = _wrap_in_tag(
                tag, css_class, self._surroundings(1) + body + self._surroundings(2)
            )
        masthead = _wrap_in_tag(
            self._pick("h1", "div", "p"), "", self._pick(self._link, self._words)(1, 4)
        )
        tag = "header" if self._markup == "tags" else "div"
        header = _wrap_in_tag(
            tag, self._name({"header", "site-header", "top"}), masthead + self._links()
        )
        return (
            self._pick(header, header, "")
            + self._surroundings(2)
            + body
            + self._surroundings(3)
        )

    def _article(self) -> str:
        title = self._content(self._pick("h1", "h1", "h1", "h2"), self._words(2, 12))
        if self._chance(0.3):
            byline = _wrap_in_tag("p", "byline", self._words(2, 6)) * self._chance(0.5)
            title = _wrap_in_tag(
                self._pick("header", "div"),
                self._name({"entry-header"}),
                title + byline,
            )
        sections = [self._passage() for _ in range(self._pick(1, 1, 1, 2, 4))]
        if self._chance(0.3):
            tag, css_class = self._pick("section", "div"), self._pick("", self._word())
            sections = [_wrap_in_tag(tag, css_class, section) for section in sections]
        body = "".join(sections)
        if self._chance(0.3):
            body = _wrap_in_tag("div", self._name(ARTICLE_WORDS), body)
        tag = (
            self._pick("article", "article", "main")
            if self._markup == "tags"
            else "div"
        )
        article_html = title + body + self._surroundings(1, is_inset=True)
        return (
            article_html
            if self._chance(0.1)
            else _wrap_in_tag(tag, self._name(ARTICLE_WORDS), article_html)
        )

    def _passage(self) -> str:
        tag = self._pick(*["p"] * 7, "div")
        parts = [self._content(tag, self._prose(15, 120))]
        for _ in range(self._pick(0, 1, 3, 6)):
            block_type = self._pick(
                *["prose"] * 6, "heading", "quote", "list", "table", "figure", "box"
            )
            if block_type == "prose":
                parts.append(self._content(tag, self._prose(1, self._pick(6, 40, 120))))
            elif block_type == "heading":
                parts.append(
                    self._content(self._pick("h2", "h3", "h4"), self._words(1, 8))
                )
            elif block_type == "quote":
                quote = self._content(
                    self._pick("p", "pre", "blockquote"), self._prose(3, 40)
                )
                parts.append(self._pick(quote, _wrap_in_tag("blockquote", "", quote)))
            elif block_type == "list":
                list_tag, item_tag = self._pick(
                    ("ul", "li"), ("ol", "li"), ("dl", "dd")
                )
                parts.append(_wrap_in_tag(list_tag, "", self._items(item_tag, 12)))
            elif block_type == "table":
                rows = (
                    _wrap_in_tag("tr", "", self._items(cell_tag, 3))
                    for cell_tag in ("th", "td")
                )
                parts.append(_wrap_in_tag("table", "", "".join(rows)))
            elif block_type == "figure":
                parts.append(
                    _wrap_in_tag(
                        "figure", "", self._content("figcaption", self._words(2, 12))
                    )
                )
            else:
                parts.append(self._surroundings(2, is_inset=True))
        return "".join(parts)

    def _surroundings(self, max_blocks: int, is_inset: bool = False) -> str:
        parts = []
        for _ in range(self._random.randint(0, max_blocks)):
            block_type = self._pick(
                "links", "links", "note", "note", "legal", "form", "comments"
            )
            heading = _wrap_in_tag(
                self._pick("h2", "h3", "h4"), "", self._words(1, 3)
            ) * self._chance(0.4)
            if block_type == "links":
                inner_html = heading + self._links()
            elif block_type == "form":
                inner_html = (
                    _wrap_in_tag(self._pick("p", "label"), "", self._prose(1, 20))
                    + "<input>"
                )
            elif block_type == "comments":
                inner_html = heading + self._comments()
            else:
                note = "&copy; " * (block_type == "legal") + self._prose(
                    1, self._pick(8, 20, 50)
                )
                inner_html = self._pick(
                    note, _wrap_in_tag("p", "", note), note + self._link(1, 3)
                )
            tag = self._pick("div", "div", "section")
            css_class = self._name(BOILERPLATE_WORDS)
            if self._markup == "tags" and self._chance(0.5):
                tag = (
                    "form"
                    if block_type == "form"
                    else self._pick(*sorted(BOILERPLATE_TAGS))
                )
                css_class = ""
            elif is_inset and block_type not in ("links", "form"):
                css_class = self._pick(*sorted(BOILERPLATE_WORDS))
                tag = self._pick(tag, "p") if "<p" not in inner_html else tag
            omit_wrapper = block_type == "links" and not heading and self._chance(0.3)
            parts.append(
                inner_html if omit_wrapper else _wrap_in_tag(tag, css_class, inner_html)
            )
        return "".join(parts)

    def _comments(self) -> str:
        tag = self._pick("div", "li", "article")
        css_class = self._pick("", self._name({"comment"}))
        comments = (
            _wrap_in_tag("div", "", self._pick(self._link, self._words)(1, 3))
            + _wrap_in_tag("p", "", self._prose(3, 70))
            for _ in range(self._pick(1, 2, 3, 8))
        )
        return "".join(_wrap_in_tag(tag, css_class, comment) for comment in comments)

    def _links(self) -> str:
        max_words = self._pick(2, 2, 10)
        links = [self._link(1, max_words) for _ in range(self._random.randint(2, 5))]
        list_html = _wrap_in_tag(
            "ul", "", "".join(_wrap_in_tag("li", "", link) for link in links)
        )
        return self._pick(list_html, list_html, " | ".join(links))

    def _items(self, tag: str, max_words: int) -> str:
        return "".join(self._content(tag, self._words(1, max_words)) for _ in range(2))

    def _content(self, tag: str, text: str) -> str:
        self.blocks.append(text)
        if self._chance(0.2):
            link_end = self._random.randint(0, min(len(text) // 2, 60))
            text = f'<a href="/">{text[:link_end]}</a>{text[link_end:]}'
        return _wrap_in_tag(tag, "", text)

    def _name(self, semantic_names: set[str]) -> str:
        non_semantic_names = {"opaque names": self._word(), "no names": ""}
        return non_semantic_names.get(self._markup, self._pick(*sorted(semantic_names)))

    def _link(self, min_words: int, max_words: int) -> str:
        return f' <a href="/">{self._words(min_words, max_words)}</a>'

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._chance(0.85)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._word() for _ in range(self._random.randint(min_words, max_words))
        )

    def _word(self) -> str:
        return "".join(self._random.choices(ascii_lowercase, k=5))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _wrap_in_tag(tag: str, css_class: str, inner_html: str) -> str:
    return (
        f'<{tag} class="{css_class}">{inner_html}</{tag}>'
        if css_class
        else f"<{tag}>{inner_html}</{tag}>"
    )
