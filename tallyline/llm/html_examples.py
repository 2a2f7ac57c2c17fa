"""Labelled training pages for the default extraction model: synthetic articles in random layouts."""

from __future__ import annotations

import re
from random import Random

from tallyline.llm.filler import generate_word, generate_words
from tallyline.llm.html_blocks import HINT_WORDS
from tallyline.llm.html_model import COMMENT_HEADINGS, BOILERPLATE_PHRASES

# The tags that a semantic layout uses for each page section.
_SEMANTIC_TAGS = {
    "content": ["article", "article", "main"],
    "menu": ["nav"],
    "top": ["header"],
    "bottom": ["footer"],
    "side": ["aside"],
}
_INLINE_TAG_PATTERN = re.compile(r"<[^>]*>")


def generate_labelled_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` synthetic pages as (HTML, main text) pairs."""
    rng = Random(seed)
    vocabulary = [*generate_words(rng, 5000).split(), *BOILERPLATE_PHRASES]
    return [_PageGenerator(rng, vocabulary).page() for _ in range(count)]


class _PageGenerator:
    """Generates one page, marking its sections with semantic tags, descriptive class names, both or neither."""

    def __init__(self, rng: Random, vocabulary: list[str]):
        self._random, self._vocabulary = rng, vocabulary
        self._style = rng.choice(["semantic", "named", "mixed", "bare"])
        self._paragraph_form = rng.choice(
            ["<p>{}</p>"] * 5 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        self._kept: list[str] = []

    def page(self) -> tuple[str, str]:
        headline = self._words(2, 10)
        site = self._words(1, 2)
        top_sections = [
            self._maybe(0.3, self._notice),
            self._maybe(0.6, self._header, site),
            self._maybe(0.8, self._menu),
        ]
        top_sections.append(self._maybe(0.4, self._advert))
        content = self._maybe(0.97, self._article, headline) + self._maybe(
            0.3, self._related
        )
        content += self._maybe(0.35, self._comments)
        columns = [
            self._random.choice(
                [
                    content,
                    content,
                    f"<div>{content}</div>",
                    self._part("content", content),
                ]
            )
        ]
        columns.insert(self._random.randint(0, 1), self._maybe(0.5, self._sidebar))
        layouts = (
            ["{}{}"] * 3
            + ["<div>{}{}</div>"] * 2
            + ["<table><tr><td>{}</td><td>{}</td></tr></table>"]
        )
        main_section = self._random.choice(layouts).format(*columns)
        bottom_sections = [
            self._maybe(0.2, self._form),
            self._maybe(0.9, self._footer, site),
            self._maybe(0.2, self._notice),
        ]
        wrappers = (
            ["{}"] * 8
            + ["<div>{}</div>"] * 3
            + ['<div class="has-sidebar">{}</div>', "<form>{}</form>"]
        )
        body = self._random.choice(wrappers).format(
            "".join([*top_sections, main_section, *bottom_sections])
        )
        title = self._random.choice([headline, f"{headline} | {site}", site])
        return (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>",
            "\n".join(self._kept),
        )

    def _article(self, headline: str) -> str:
        level = self._random.choice("1112")
        header = self._maybe(
            0.9, lambda: f"<h{level}>{self._keep(headline)}</h{level}>"
        ) + self._maybe(0.2, self._byline)
        header = self._part("top", header) if self._random.random() < 0.2 else header
        sections = [
            self._section(index)
            for index in range(self._random.choice([1, 1, 2, 3, 4]))
        ]
        wrapper = self._random.choice(
            ["{}"] * 5 + ["<section>{}</section>", "<div>{}</div>"]
        )
        body = "".join(map(wrapper.format, sections))
        footer = (
            self._maybe(0.2, self._related)
            + self._maybe(0.1, self._form)
            + self._maybe(0.1, self._comments)
        )
        footer += self._maybe(0.1, lambda: f"<footer>{self._prose(1)}</footer>")
        if self._random.random() < 0.15:
            return header + self._part("content", body + footer)
        return self._part(
            "content",
            header
            + self._random.choice([body, body, self._part("content", body)])
            + footer,
        )

    def _section(self, index: int) -> str:
        fragments = [
            self._maybe(
                0.7 if index else 0.1,
                lambda: f"<h2>{self._keep(self._words(1, 7))}</h2>",
            )
        ]
        for _ in range(self._random.randint(1, 5)):
            fragments.append(
                self._paragraph_form.format(
                    self._keep(self._prose(self._random.choice([1, 1, 2, 4, 7])))
                )
            )
            fragments += [
                self._maybe(0.12, self._insert),
                self._maybe(0.07, self._interruption),
            ]
        return "".join(fragments)

    def _insert(self) -> str:
        """Generate a list, blockquote, code block, figure or table that is labelled as main text."""
        wrapper, item_template = self._random.choice(
            [
                ("<ul>{}</ul>", "<li>{}</li>"),
                ("<ol>{}</ol>", "<li>{}"),
                ("<dl>{}</dl>", "<dd>{}</dd>"),
                ("<blockquote>{}</blockquote>", "<p>{}</p>"),
                ("{}", "<blockquote>{}</blockquote>"),
                ("{}", "<pre>{}</pre>"),
                ("{}", "<figure><img src=x><figcaption>{}</figcaption></figure>"),
                ("<table><tbody><tr>{}</tr></tbody></table>", "<td>{}</td>"),
                ("<table><tr>{}</tr></table>", "<th>{}</th>"),
            ]
        )
        items = (
            item_template.format(self._keep(self._words(1, 14)))
            for _ in range(self._random.randint(1, 4))
        )
        return wrapper.format("".join(items))

    def _interruption(self) -> str:
        if self._style == "bare":
            return f"<div>{self._link(3, 9)}</div>"
        hint = self._random.choice(
            ["advert", "advert", "notice", "side", "extra", "menu"]
        )
        return self._part(
            hint,
            self._random.choice(["{}", "<p>{}</p>"]).format(self._prose(1)),
            always_named=True,
        )

    def _byline(self) -> str:
        return f'<p class="byline">{self._words(1, 3)} {self._link(2, 2)}</p>'

    def _header(self, site: str) -> str:
        logo = self._random.choice(
            ['<h1><a href="/">{}</a></h1>', "<h1>{}</h1>", "<div>{}</div>", "{}"]
        ).format(site)
        return self._part(
            "top", logo + self._maybe(0.4, self._note) + self._maybe(0.4, self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _sidebar(self) -> str:
        widget_builders = [
            lambda: self._links(1, 7),
            self._note,
            lambda: self._note() + self._note(),
            self._advert,
        ]
        widgets = (
            self._maybe(0.7, self._heading) + build()
            for build in self._random.sample(widget_builders, 2)
        )
        return self._part(
            "side",
            "".join(map(self._random.choice(["{}", "<div>{}</div>"]).format, widgets)),
        )

    def _related(self) -> str:
        return self._part("extra", self._maybe(0.7, self._heading) + self._links(1, 9))

    def _comments(self) -> str:
        item_template = self._random.choice(
            ["<div>{}</div>", "<li>{}</li>", "<article>{}</article>", "{}"]
        )
        if self._random.random() < 0.5:
            item_template = self._part("comment", "{}")
        author_template = self._random.choice(
            ["<b>{}</b>", '<a href="/u">{}</a>', "<div>{}</div>", "<h4>{}</h4>", ""]
        )
        entries = (
            author_template.format(self._words(1, 2)) + self._note(4)
            for _ in range(self._random.randint(1, 6))
        )
        comment_heading = f"<h3>{self._random.choice(COMMENT_HEADINGS)}</h3>"
        heading = self._random.choice(
            [comment_heading, comment_heading, self._heading(), ""]
        )
        return self._part(
            "comment", heading + "".join(map(item_template.format, entries))
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._random.choice([self._pitch(), self._note(), self._link(3, 9)]),
        )

    def _notice(self) -> str:
        message = self._random.choice(["{}", "<p>{}</p>"]).format(self._pitch())
        return self._part("notice", message + self._maybe(0.5, self._link, 1, 2))

    def _form(self) -> str:
        return f"<form>{self._maybe(0.6, self._note)}<label>{self._words(1, 4)}</label><input name=q></form>"

    def _footer(self, site: str) -> str:
        copyright_template = self._random.choice(
            ["&copy; {} {}", "<p>&copy; {} {}</p>", "<p>{} {}</p>"]
        )
        return self._part(
            "bottom",
            self._maybe(0.5, self._links, 1, 2)
            + copyright_template.format(site, self._pitch()),
        )

    def _part(self, hint: str, inner_html: str, always_named: bool = False) -> str:
        style = (
            self._random.choice(["semantic", "named", "named", "bare"])
            if self._style == "mixed"
            else self._style
        )
        if style == "bare" and not always_named:
            return f'<div class="x{generate_word(self._random)}">{inner_html}</div>'
        class_attr = f' class="{self._random.choice(HINT_WORDS[hint])}"'
        if style == "semantic" and hint in _SEMANTIC_TAGS:
            tag = self._random.choice(_SEMANTIC_TAGS[hint])
            class_attr = self._random.choice(["", "", class_attr])
        else:
            tag = self._random.choice(["div"] * 5 + ["section"])
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._random.randint(2, 6))
        ]
        items = "".join(f"<li>{link}</li>" for link in links)
        return self._random.choice(
            [
                f"<ul>{items}</ul>",
                f"<ul>{items}</ul>",
                f"<div>{' | '.join(links)}</div>",
            ]
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/x">{self._words(min_words, max_words)}</a>'

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>"

    def _note(self, max_sentences: int = 2) -> str:
        return f"<p>{self._prose(self._random.randint(1, max_sentences))}</p>"

    def _pitch(self) -> str:
        return f"{self._maybe(0.4, self._random.choice, BOILERPLATE_PHRASES)} {self._prose(self._random.randint(1, 2))}"

    def _prose(self, num_sentences: int) -> str:
        sentences = (
            self._words(1, 18) + self._maybe(0.1, lambda: f" {self._link(1, 3)}")
            for _ in range(num_sentences)
        )
        return ". ".join(sentences) + self._random.choice([".", ".", ".", "?", ":", ""])

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._vocabulary, k=self._random.randint(min_words, max_words)
            )
        ).capitalize()

    def _keep(self, markup: str) -> str:
        self._kept.append(_INLINE_TAG_PATTERN.sub("", markup))
        return markup

    def _maybe(self, probability: float, build, *args) -> str:
        return build(*args) if self._random.random() < probability else ""
