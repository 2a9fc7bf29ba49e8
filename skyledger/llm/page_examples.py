"""Synthetic web pages with ground-truth main text, used to train the extractor until labelled data is available.

Each page gets its own random site conventions: semantic tags or generic containers, descriptive or generated
class names, and well-formed or malformed markup. The words are meaningless, as the extractor does not read them.
"""

import random
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.batches import Batches, map_batches
from skyledger.llm.dom import ROLE_WORDS

EXAMPLE_PAGES = 1600

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
_LONG_WORDS = [
    first + second + suffix
    for first in _SYLLABLES
    for second in _SYLLABLES
    for suffix in ("", "ngo")
]
_WORDS = _SYLLABLES * 40 + _LONG_WORDS
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_GENERIC_NAMES = "block box col container grid inner item panel row wrap".split()

PartGenerator = Callable[[], str]


class _PageGenerator(random.Random):
    """Generates one page and records its main-content text blocks in `kept`."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.kept: list[str] = []
        self.semantic, self.telling = self.choice([0, 0, 0.6, 1, 1]), self.choice(
            [0, 0, 0.6, 1, 1]
        )
        self.nesting, self.busy = self.choice([0, 0, 0.2, 0.5]), self.choice(
            [0.3, 0.6, 0.9]
        )
        self.site_name = self.choice(["<div>{}</div>", "{}", "<h1>{}</h1>"])
        self.paragraph = self.choice(
            ["<p>{}</p>"] * 7 + ["<p>{}", '<div class="c7">{}</div>', "{}<br><br>"]
        )

    def often(self, probability: float) -> bool:
        return self.random() < probability

    def maybe(self, probability: float, generate: PartGenerator) -> str:
        return generate() if self.often(probability) else ""

    def several(self, min_count: int, max_count: int, generate: PartGenerator) -> str:
        return "".join(generate() for _ in range(self.randint(min_count, max_count)))

    def some(self, probability: float, *generators: PartGenerator) -> str:
        return "".join(
            self.maybe(probability * self.busy, generate)
            for generate in self.sample(generators, len(generators))
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [
                self.choice(_LONG_WORDS).title(),
                *self.choices(_WORDS, k=self.randint(min_words, max_words) - 1),
            ]
        )

    def prose(self, max_sentences: int) -> str:
        separator = self.choice([". "] * 8 + [", ", " "])
        return self.several(
            1, max_sentences, lambda: self.words(1, 18) + separator
        ).strip()

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/{self.randrange(999)}">{self.words(1, max_words)}</a>'

    def names(self, role: str, sure: bool = False) -> str:
        if role and (sure or self.often(self.telling)):
            word = self.choice(ROLE_WORDS[role].split())
            name = self.choice(
                [word] * 4
                + [f"site-{word}", f"{word}-box", f"post-{word}", f"{word}-text"]
            )
        else:
            name = self.choice(
                [
                    self.choice(_GENERIC_NAMES),
                    f"{self.choice(_SYLLABLES)}x{self.randrange(99)}",
                    "",
                ]
            )
        return f' {self.choice(["class", "class", "id"])}="{name}"' if name else ""

    def box(self, role: str, inner_html: str, sure: bool = False, tag: str = "") -> str:
        """Wrap markup in a site-style container for `role`. If `sure`, its tag, class or id always identifies the role."""
        while self.often(self.nesting):
            inner_html = f"<div{self.names('')}>{inner_html}</div>"
        if (tag := tag or _SEMANTIC_TAGS.get(role, "")) and self.often(self.semantic):
            return f"<{tag}{self.names(role if self.often(0.4) else '')}>{inner_html}</{tag}>"
        tag = "section" if self.often(0.3 * self.semantic) else "div"
        return f"<{tag}{self.names(role, sure)}>{inner_html}</{tag}>"

    def links(self, max_words: int = 2) -> str:
        if self.often(0.6):
            return f"<ul>{self.several(2, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        return self.choice([" | ", " ", "<br>"]).join(
            self.link(max_words) for _ in range(self.randint(2, 6))
        )

    def caption(self) -> str:
        return self.choice(
            ["<h2>{}</h2>", "<h3>{}</h3>", "<h3>{}</h3>", "<div>{}</div>", ""]
        ).format(self.words(1, 3))

    def blurb(self, max_sentences: int = 3) -> str:
        return self.choice(["<p>{}</p>", "<p>{}</p>", "{}"]).format(
            self.prose(max_sentences)
        )

    def menu(self) -> str:
        return self.box("menu", self.links())

    def form(self, sure: bool = False) -> str:
        fields = self.several(1, 3, lambda: f"<label>{self.words(1, 3)}</label><input>")
        fields += self.maybe(0.7, lambda: f"<button>{self.words(1, 2)}</button>")
        intro = self.caption() + self.maybe(0.6, self.blurb)
        if self.often(0.5):
            return f"<form>{intro}{fields}</form>"
        return self.box("form", f"{intro}<form>{fields}</form>", sure)

    def header(self) -> str:
        name = self.site_name.format(self.choice([self.link(), self.words(1, 2)]))
        tagline = self.maybe(
            0.5, partial(self.blurb, self.choice([1, 6]) if self.semantic == 1 else 1)
        )
        return self.box("header", name + tagline + self.some(0.7, self.menu, self.form))

    def footer(self) -> str:
        copyright_notice = self.choice(["<p>&copy; {}</p>", "&copy; {}"]).format(
            self.prose(2)
        )
        return self.box(
            "footer",
            self.some(0.7, self.links, self.menu, self.blurb) + copyright_notice,
        )

    def notice(self, sure: bool = False) -> str:
        action = self.choice([f"<button>{self.words(1, 2)}</button>", self.link(), ""])
        return self.box("notice", self.blurb(4) + action, sure or not action)

    def advert(self, sure: bool = False) -> str:
        if self.often(0.2):
            return f"<p{self.names('advert', sure=True)}>{self.prose(3)}</p>"
        if self.often(0.5):
            return self.box(
                "advert",
                self.blurb() + self.maybe(0.4, self.link),
                sure or self.often(0.7),
            )
        return self.box(
            "advert",
            self.maybe(0.4, lambda: f"<span>{self.words(1, 1)}</span> ")
            + self.link(9)
            + "<img>",
        )

    def hidden(self) -> str:
        return self.choice(
            ['<div style="display:none">{}</div>', "<div hidden>{}</div>"]
        ).format(self.blurb(5))

    def teasers(self, sure: bool = False) -> str:
        tag = "article" if self.often(0.6 * self.semantic) else "div"
        template = f"<{tag}{self.names(self.choice(['', '', 'content']))}><h3>{{}}</h3>{{}}</{tag}>"
        items = self.several(2, 4, lambda: template.format(self.link(7), self.blurb(2)))
        return self.box("sidebar", self.caption() + items, sure)

    def related(self) -> str:
        return self.box(
            self.choice(["sidebar", "share", "menu"]), self.caption() + self.links(7)
        )

    def sidebar(self) -> str:
        about = self.caption() + self.several(1, 3, lambda: f"<p>{self.prose(5)}</p>")
        widgets = self.some(
            0.6, self.related, self.teasers, self.advert, self.form, lambda: about
        )
        return self.box("sidebar", widgets or self.choice([about, self.links(5)]))

    def comments(self, sure: bool = False) -> str:
        tag = self.choice(["div", "div", "li", "article" if self.semantic else "div"])
        is_plain = self.often(0.25)
        author_template = (
            ""
            if is_plain
            else self.choice(
                ["<div>{}</div>", "<b>{}</b>", "<p>{} 12:30</p>", "<h4>{}</h4>"]
            )
        )
        reply = "" if is_plain else self.maybe(0.5, lambda: self.link(1))
        body_template = self.choice(
            ["{}", "{}", f"<div{self.names('content')}>{{}}</div>"]
        )
        is_unwrapped = tag != "li" and self.often(0.15)
        max_sentences = self.choice([2, 4, 9])
        start_tag = f"<{tag}{self.names('comment' if is_unwrapped or self.often(0.7) else '', is_unwrapped)}>"

        def generate_comment() -> str:
            body = body_template.format(
                self.several(1, 2, lambda: f"<p>{self.prose(max_sentences)}</p>")
            )
            return f"{start_tag}{author_template.format(self.choice([self.link(), self.words(1, 3)]))}{body}{reply}</{tag}>"

        thread = ("<ol>{}</ol>" if tag == "li" else "{}").format(
            self.several(1, 7, generate_comment)
        )
        if is_unwrapped:
            return thread
        return self.box(
            "comment",
            self.caption() + thread + self.maybe(0.3, self.form),
            sure or is_plain,
        )

    def keep(self, text: str) -> str:
        self.kept.append(text)
        return text

    def subheading(self) -> str:
        tag = self.choice(["h2", "h2", "h3"])
        class_name = self.choice(["", "", "", "section-header", "sub-head", "title"])
        return f'<{tag} class="{class_name}">{self.keep(self.words(1, 6))}</{tag}>'

    def running_text(self) -> str:
        words = self.keep(self.prose(self.choice([1, 3, 6, 6, 15]))).split()
        for _ in range(self.choice([0, 0, 0, 1, 2, 5])):
            index = self.randrange(len(words))
            inline_tag = self.choice(["a", "a", "b", "em", "span"])
            attrs = self.names(
                self.choice(["share", "content"]) if self.often(0.1) else ""
            )
            words[index] = f"<{inline_tag}{attrs}>{words[index]}</{inline_tag}>"
        if self.often(0.03):
            words.append(
                f"<span{self.names(self.choice(['advert', 'hidden']), sure=True)}>{self.words(1, 9)}</span>"
            )
        return self.paragraph.format(" ".join(words))

    def glossary(self) -> str:
        template = self.choice(
            ["<dt>{}</dt><dd>{}</dd>", "<dt>{}</dt><dd><p>{}</p></dd>"]
        )
        entries = self.several(
            2,
            7,
            lambda: template.format(
                self.keep(self.words(1, 3)), self.keep(self.prose(3))
            ),
        )
        return f"<dl>{entries}</dl>"

    def insert(self) -> str:
        """Generate an article element other than body text, such as a heading, list, table or code block."""

        def generate_elements(
            tag: str, min_count: int, max_count: int, max_words: int
        ) -> str:
            return self.several(
                min_count,
                max_count,
                lambda: f"<{tag}>{self.keep(self.words(1, max_words))}</{tag}>",
            )

        def generate_code_block() -> str:
            statement = self.words(2, 20)
            comment = self.words(1, 6)
            self.keep(f"{statement} {comment}")
            return f"<pre><code>{statement} <span{self.names('comment')}>{comment}</span></code></pre>"

        generators = [
            self.subheading,
            self.subheading,
            self.glossary,
            lambda: f"<ol>{self.several(2, 4, lambda: '<li>' + generate_elements('p', 1, 2, 25) + '</li>')}</ol>",
            lambda: f"<ul>{generate_elements('li', 2, 5, self.choice([3, 20]))}</ul>",
            lambda: f"<table>{self.several(1, 3, lambda: '<tr>' + generate_elements('td', 2, 3, 3) + '</tr>')}</table>",
            lambda: f"<blockquote>{generate_elements('p', 1, 2, 30)}</blockquote>",
            lambda: generate_elements("blockquote", 1, 1, 30),
            lambda: f"<figure><img>{generate_elements('figcaption', 1, 1, 12)}</figure>",
            lambda: f'<p><a href="/">{self.keep(self.words(1, 8))}</a></p>',
            generate_code_block,
        ]
        part = self.choice(generators)()
        return self.box("", part) if self.often(0.1) else part

    def passage(self, max_parts: int) -> str:
        def generate_part() -> str:
            if self.often(0.12 * self.busy):
                boilerplate = [
                    generate(sure=True)
                    for generate in (self.advert, self.notice, self.form)
                ]
                boilerplate.append(f'<div class="banner">{self.blurb(5)}</div>')
                return self.choice(
                    [
                        *boilerplate,
                        self.box("sidebar", self.blurb(), True),
                        self.hidden(),
                        self.related(),
                    ]
                )
            return self.insert() if self.often(0.4 * self.busy) else self.running_text()

        return self.running_text() + self.several(0, max_parts, generate_part)

    def chapters(self, level: int = 2) -> str:
        """Generate documentation-style titled sections, some with nested subsections."""

        def generate_section() -> str:
            title = f"<h{level}>{self.keep(self.words(1, 5))}</h{level}>"
            text = self.choice(
                [self.running_text, self.glossary, partial(self.passage, 3)]
            )()
            subsections = self.maybe(0.3 * (level == 2), partial(self.chapters, 3))
            return f'<section id="{self.choice(_LONG_WORDS)}">{title}{text}{subsections}</section>'

        return self.several(2, 8, generate_section)

    def continued(self, first_part: str) -> str:
        """Generate an article split across matching containers, separated by adverts or sidebars."""
        div_template = f"<div{self.names('content', sure=True)}>{{}}</div>"
        template = (
            "<article>{}</article>" if self.often(0.5 * self.semantic) else div_template
        )

        def generate_continuation() -> str:
            boilerplate = self.choice(
                [self.advert(sure=True), self.box("sidebar", self.blurb(), sure=True)]
            )
            return boilerplate + template.format(self.passage(4))

        return template.format(first_part) + self.several(1, 2, generate_continuation)

    def remarks(self) -> str:
        """Generate user comments in a generic container, identifiable only by their position after an `<article>`."""
        paragraphs = self.several(1, 7, lambda: f"<p>{self.prose(6)}</p>")
        return self.box("", f"<h3>{self.words(1, 2)}</h3>{paragraphs}")

    def article(self) -> str:
        tag = self.choice(
            ["h1"] * 7 + ["h2"] * (7 if "h1" in self.site_name else 1) + [""]
        )
        head = f"<{tag}>{self.keep(self.words(1, 12))}</{tag}>" if tag else ""
        head += self.maybe(
            0.3 * self.busy,
            lambda: self.box("share", f"{self.words(1, 3)} {self.link()}", sure=True),
        )
        if head and self.often(0.25):
            head = self.box("header", head)
        # A very short article can only be distinguished from boilerplate by its markup.
        lengths = (
            [0, 2, 6, 12] if self.semantic == 1 or self.telling == 1 else [3, 6, 12]
        )
        if self.often(0.2):
            attrs = self.names(self.choice(["", "content"]))
            generate_advert = partial(self.advert, sure=True)
            section_template = self.choice(
                ["<section>{}</section>", f"<div{attrs}>{{}}</div>"]
            )
            heading_probability = self.choice([0, 1])
            max_parts = self.choice([0, 3, 3] if 0 in lengths else [3])

            def generate_section() -> str:
                inner_html = self.maybe(
                    heading_probability, self.subheading
                ) + self.passage(max_parts)
                return section_template.format(inner_html) + self.maybe(
                    0.2, generate_advert
                )

            body = self.several(2, 4 if max_parts else 9, generate_section)
        elif head and self.often(0.08):
            body = self.passage(2) + self.chapters()
            if self.often(0.5):
                head, body = "", f"<section>{head}{body}</section>"
        else:
            body = self.passage(self.choice(lengths))
        body = self.box("content", body) if self.often(0.35) else body
        tail = self.some(
            0.25,
            self.related,
            partial(self.comments, sure=True),
            partial(self.teasers, sure=True),
        )
        tail += self.maybe(
            0.1, lambda: self.box("footer", self.blurb(1) + self.links(), sure=True)
        )
        if 0 in lengths and self.often(0.1):
            return self.continued(head + body) + tail
        if self.often(0.1):
            return head + self.box("content", body + tail, tag="article")
        if self.often(0.06):
            topic = self.choice(["social", "ads", "comments"])
            return f'<article class="post tag-{topic}">{head}{body}{tail}</article>'
        return (
            head + body + tail
            if self.often(0.1)
            else self.box("content", head + body + tail, tag="article")
        )

    def html(self) -> str:
        if self.often(0.04):
            return (
                self.passage(self.choice([0, 0, 4]))
                if self.often(0.6)
                else self.article()
            )
        has_article = self.often(0.97)
        content = self.some(0.3, self.menu, self.advert) + (
            self.article() if has_article else self.links(5)
        )
        content += self.maybe(0.2 * content.endswith("</article>"), self.remarks)
        content += (
            self.some(0.6, self.comments, self.teasers, self.related, self.advert)
            if has_article
            else ""
        )
        if self.often(0.5):
            content = self.box("content", content, tag="main")
        columns = [
            self.maybe(0.3 * self.busy, self.sidebar),
            content,
            self.maybe(0.7 * self.busy, self.sidebar),
        ]
        if not self.semantic and self.often(0.2):
            content = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        else:
            wrapper_role = self.choice(["", "", "", "content", "content", "sidebar"])
            content = self.choice(
                ["{}", f"<div{self.names(wrapper_role)}>{{}}</div>"]
            ).format("".join(columns))
        top = (
            self.maybe(0.7, self.header)
            + self.maybe(0.6, self.menu)
            + self.some(0.5, self.notice, self.advert)
        )
        bottom = self.some(
            0.3, self.comments, self.teasers, self.form, self.advert
        ) + self.maybe(0.9, self.footer)
        page_template = self.choice(
            ["{}"] * 12
            + [f"<div{self.names('')}>{{}}</div>"] * 6
            + ["<form><input>{}</form>"]
        )
        return page_template.format(top + content + bottom) + self.some(
            0.3, self.notice, self.hidden
        )


def generate_example_page(seed: int) -> tuple[str, str]:
    """Return the HTML and ground-truth main text of a synthetic page."""
    generator = _PageGenerator(seed)
    return generator.html(), "\n".join(generator.kept)


def generate_example_pages(
    spark: SparkSession, num_pages: int = EXAMPLE_PAGES, first_seed: int = 0
) -> DataFrame:
    """Return a DataFrame of `num_pages` synthetic pages with columns `page_id`, `html` and `text`."""

    def generate_batches(batches: Batches) -> Batches:
        for batch in batches:
            pages, texts = zip(
                *map(generate_example_page, batch["id"].to_pylist()), strict=True
            )
            yield pa.record_batch(
                {"page_id": batch["id"], "html": pages, "text": texts}
            )

    return map_batches(
        spark.range(first_seed, first_seed + num_pages),
        generate_batches,
        "page_id LONG, html STRING, text STRING",
    )
