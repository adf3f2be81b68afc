"""Generate synthetic labelled pages in common web layouts, for users without their own training data.

Most pages surround an article with menus, notices, adverts, forms, teasers and comments. Sections are identified
by semantic tags, class names, both or neither, which forces the model to learn from structure too. The text is
placeholder content, since no feature depends on the article's language.
"""

from collections.abc import Callable
from random import Random

from quotewatch.llm.main_text.dom import HINT_WORDS, LABEL_ATTRIBUTE

# Semantic HTML tag for each section type that has one.
SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}

# Markup styles, as per-section probabilities of (a semantic tag, a descriptive class name).
STYLES = ((1, 1), (1, 1), (1, 0.5), (1, 0), (0, 1), (0, 1), (0.5, 0.5), (0, 0))

# Uninformative class names, and wrapper class names that suggest the wrong section type.
NEUTRAL_NAMES = ("box", "col", "container", "grid", "inner", "page", "row", "wrap")
MISLEADING_NAMES = (
    "has-sidebar",
    "menu-closed",
    "no-ads",
    "with-header",
    "comments-open",
    "content-sidebar-wrap",
)


def training_pages(n_pages: int, seed: int) -> list[str]:
    """Generate labelled HTML pages. The output is deterministic for a given seed."""
    return [
        _PageGenerator(Random(f"{seed}:{page_idx}")).html()
        for page_idx in range(n_pages)
    ]


class _PageGenerator:
    """Random generator for a single labelled HTML page."""

    def __init__(self, rng: Random):
        self.random = rng
        self.semantic, self.named = rng.choice(STYLES)
        self.has_article = max(self.semantic, self.named) < 1 or self.chance(0.88)
        self.clutter = rng.choice([0.25, 0.5, 0.8])
        self.paragraph_words = rng.choice([6, 20, 40, 40, 80])
        self.paragraph_form = rng.choice(
            ["<p>{}</p>"] * 7 + ["<div>{}</div>", "{}<br><br>"]
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def several(
        self,
        factory: Callable[[], str],
        min_count: int,
        max_count: int,
        separator: str = "",
    ) -> str:
        return separator.join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def some_of(self, *factories: Callable[[], str], rarity: float = 1.0) -> str:
        return "".join(
            factory() for factory in factories if self.chance(self.clutter * rarity)
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            ["x" * self.random.randint(2, 8)]
            * self.random.randint(min_words, max_words)
        )

    def sentence(self, mean_words: int) -> str:
        n_words = 1 + int(self.random.expovariate(1 / mean_words))
        return self.words(n_words, n_words) + "." * self.chance(0.85)

    def phrase(self, keyword: str) -> str:
        return keyword if self.chance(0.5) else self.words(1, 3)

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 1, 6)}</ul>"
        return self.several(
            lambda: self.link(max_words), 2, 7, self.random.choice([" ", " | ", "<br>"])
        )

    def loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def box(self, kind: str, obvious: bool = False) -> Callable[[str], str]:
        """Return a function that wraps content in a section. ``obvious`` forces an identifying tag or class name."""
        tag = SEMANTIC_TAGS.get(kind, "div") if self.chance(self.semantic) else "div"
        if tag == "div" and kind != "content" and self.chance(0.3 * self.semantic):
            tag = self.random.choice(["section", "aside"])
        is_generic = tag in ("div", "section")
        if (is_generic and (obvious or not self.has_article)) or self.chance(
            self.named * (1 if is_generic else 0.4)
        ):
            class_name = self.random.choice(
                HINT_WORDS[kind].split()
            ) + self.random.choice(["", "", "", "-box", "-content"])
        else:
            class_name = self.random.choice(["", f"c{self.random.randrange(99)}"])
        if kind == "content" and self.chance(0.05):
            class_name += " " + self.random.choice(MISLEADING_NAMES)
        return (
            lambda inner_html: f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{kind == "content":d}">{inner_html}</{tag}>'
        )

    def wrapped(
        self, inner_html: str, class_names: tuple[str, ...] = NEUTRAL_NAMES
    ) -> str:
        while self.chance(0.25):
            inner_html = (
                f'<div class="{self.random.choice(class_names)}">{inner_html}</div>'
            )
        return inner_html

    def menu(self) -> str:
        return self.box("menu")(self.wrapped(self.links()))

    def header(self) -> str:
        tag = self.random.choice(["div", "div", "p", "h2", "h1"])
        brand = (
            f"<{tag}>{self.link() if self.chance(0.6) else self.words(1, 3)}</{tag}>"
        )
        return self.box("header")(
            self.wrapped(
                brand + self.some_of(lambda: self.loose(self.sentence(6)), self.menu)
            )
        )

    def footer(self) -> str:
        about = self.some_of(self.links, lambda: f"<p>{self.sentence(25)}</p>")
        return self.box("footer")(
            self.wrapped(about + self.loose(f"{self.phrase('©')} {self.sentence(12)}"))
        )

    def notice(self, obvious: bool = False) -> str:
        text = self.loose(
            f"{self.phrase('cookie')} {self.sentence(20)} {self.some_of(self.link)}"
        )
        return self.box("notice", obvious)(
            text + self.some_of(lambda: f"<button>{self.words(1, 2)}</button>")
        )

    def advert(self, obvious: bool = False) -> str:
        if self.chance(0.3):
            return self.box("advert")(
                self.loose(f"{self.some_of(lambda: 'sponsor')} {self.link(10)}")
            )
        return self.box("advert", obvious)(
            self.loose(f"{self.phrase('advertisement')} {self.sentence(12)}")
        )

    def form(self, obvious: bool = False) -> str:
        call_to_action = self.some_of(
            lambda: self.loose(f"{self.phrase('subscribe')} {self.sentence(12)}")
        )
        fields = f"<label>{self.words(1, 6)}</label><input><button>{self.words(1, 2)}</button>"
        if self.chance(0.5):
            return f'<form {LABEL_ATTRIBUTE}="0">{call_to_action}{fields}</form>'
        return self.box("form", obvious)(f"{call_to_action}<form>{fields}</form>")

    def teasers(self, obvious: bool = False) -> str:
        heading = self.some_of(lambda: f"<h3>{self.words(1, 3)}</h3>")
        tag = self.random.choice(["article", "div"])
        if self.chance(0.6):
            return self.box("extra")(heading + self.links(self.random.choice([1, 8])))
        cards = self.several(
            lambda: f"<{tag}><h3>{self.link(7)}</h3><p>{self.sentence(15)}</p></{tag}>",
            2,
            4,
        )
        return self.box("extra", obvious)(heading + cards)

    def sidebar(self, obvious: bool = False) -> str:
        about = self.some_of(lambda: f"<h3>{self.words(1, 3)}</h3>") + self.loose(
            self.sentence(30)
        )
        widgets = (
            self.some_of(
                lambda: about, self.teasers, self.advert, lambda: self.links(6)
            )
            or about
        )
        return self.box("sidebar", obvious)(self.wrapped(widgets))

    def comments(self, obvious: bool = False) -> str:
        wrap_comment = self.box("comment") if self.chance(0.75) else str
        has_author = self.chance(0.6)
        template = self.random.choice(
            ["{}", "{}", "<article>{}</article>", '<div class="text">{}</div>']
        )

        def make_comment() -> str:
            author = (
                f"<div>{self.link() if self.chance(0.5) else self.words(1, 4)}</div>"
                * has_author
            )
            body = self.several(lambda: f"<p>{self.sentence(35)}</p>", 1, 2)
            return wrap_comment(
                template.format(
                    author
                    + body
                    + self.some_of(lambda: '<a href="/">reply</a>', rarity=0.5)
                )
            )

        heading = self.some_of(
            lambda: f"<h3>{self.phrase('comments')}</h3>", rarity=1.5
        )
        return self.box("comment", obvious or wrap_comment is str)(
            heading + self.wrapped(self.several(make_comment, 1, 6))
        )

    def paragraph(self) -> str:
        text = (
            self.link(5) if self.chance(0.05) else self.sentence(self.paragraph_words)
        )
        while self.chance(0.2):
            inline = self.random.choice(
                [self.link(5), self.link(5), f"<b>{self.words(1, 4)}</b>", "comment"]
            )
            text += f" {inline} {self.sentence(self.paragraph_words // 2)}"
        return self.paragraph_form.format(text)

    def feature(self) -> str:
        """Generate a non-paragraph article element, such as a heading, list or table."""

        def make_list_item() -> str:
            return f"<li>{self.sentence(7)} {self.link() * self.chance(0.2)}</li>"

        def make_table_row() -> str:
            return (
                f"<tr>{self.several(lambda: f'<td>{self.words(1, 3)}</td>', 2, 3)}</tr>"
            )

        factories = [
            lambda: f"<h2>{self.words(1, 8)}</h2>",
            lambda: f"<h3>{self.words(1, 8)}</h3>",
            lambda: f"<ul>{self.several(make_list_item, 2, 5)}</ul>",
            lambda: f"<table>{self.several(make_table_row, 1, 3)}</table>",
            lambda: f"<blockquote>{self.loose(self.sentence(25))}</blockquote>",
            lambda: f"<pre>{self.words(3, 30)}</pre>",
            lambda: f"<figure><img><figcaption>{self.sentence(8)}</figcaption></figure>",
        ]
        return self.random.choice(factories)()

    def passage(self, max_paragraphs: int) -> str:
        def make_paragraph_with_extras() -> str:
            make_boilerplate = self.random.choice(
                [
                    self.advert,
                    self.advert,
                    self.sidebar,
                    self.notice,
                    self.form,
                    self.teasers,
                ]
            )
            extras = self.some_of(self.feature, rarity=0.5) + self.some_of(
                lambda: make_boilerplate(obvious=True), rarity=0.2
            )
            return self.paragraph() + extras

        return self.several(make_paragraph_with_extras, 1, max_paragraphs)

    def article(self) -> str:
        if not self.has_article:
            return self.box("content")("") * self.chance(0.5)
        tag = self.random.choice(["h1"] * 6 + ["h2"])
        title = (
            f'<{tag} {LABEL_ATTRIBUTE}="1">{self.words(1, 12)}{"." * self.chance(0.3)}</{tag}>'
            * self.chance(0.9)
        )
        title += self.some_of(
            lambda: self.box("extra", obvious=True)(self.words(2, 6)), rarity=0.4
        )
        if self.chance(0.15):
            title = self.random.choice(
                ["<header>{}</header>", '<div class="entry-header">{}</div>']
            ).format(title)
        if self.chance(0.15):
            section_tag = self.random.choice(["section", "div"])
            heading = self.random.choice(["", f"<h2>{self.words(1, 6)}</h2>"])
            body = self.several(
                lambda: f"<{section_tag}>{heading}{self.passage(4)}</{section_tag}>",
                2,
                4,
            )
        else:
            body = self.wrapped(
                self.passage(self.random.choice([1, 3, 8, 8, 25])),
                ("entry-content", "text", "inner"),
            )
        footer_factories = (
            self.teasers,
            self.comments,
            lambda obvious: self.box("footer", obvious)(self.sentence(8)),
        )
        body += "".join(
            factory(obvious=True)
            for factory in footer_factories
            if self.chance(0.25 * self.clutter)
        )
        return (
            title + self.box("content")(body)
            if self.chance(0.1)
            else self.box("content")(title + body)
        )

    def html(self) -> str:
        column = self.some_of(self.menu, self.advert, rarity=0.4) + self.article()
        column += self.some_of(self.teasers, self.advert, rarity=0.5) + self.some_of(
            self.comments
        )
        column = self.wrapped(
            column + self.some_of(self.form, rarity=0.4),
            (*NEUTRAL_NAMES, "content", "main"),
        )
        columns = [
            f"<main>{column}</main>" if self.chance(0.4 * self.semantic) else column,
            self.some_of(self.sidebar),
        ]
        self.random.shuffle(columns)
        if not self.semantic and self.chance(0.2):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        top = (
            self.some_of(self.notice, self.header)
            + self.some_of(self.menu, rarity=2)
            + self.some_of(self.advert)
        )
        bottom = self.some_of(self.footer, rarity=3) + self.some_of(
            self.notice, rarity=0.4
        )
        class_names = NEUTRAL_NAMES + MISLEADING_NAMES
        page = self.wrapped(
            top + self.wrapped("".join(columns), class_names) + bottom, class_names
        )
        return f"<html><body>{f'<form>{page}</form>' if self.chance(0.03) else page}</body></html>"
