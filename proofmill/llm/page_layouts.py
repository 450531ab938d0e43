"""Synthetic labelled training pages for the content model, randomly generated from common web layouts.

Crawled pages rarely have labels, and only the easy ones can be pseudo-labelled. Synthetic pages cover the harder
cases: sites without semantic tags or descriptive class names, comment threads, and boilerplate inside an article.
The model uses only structural features, so the pages contain placeholder text.
"""

import random
import re
import string
from collections.abc import Sequence

from proofmill.llm.page_outline import KEYWORDS_BY_ROLE, TOPIC_KEYWORDS

STYLES = ("semantic",) * 3 + ("named",) * 2 + ("opaque",) * 2 + ("bare",)
"""Markup styles, repeated by sampling weight: semantic tags, descriptive classes, obfuscated classes, or none."""


class _SyntheticPageGenerator:
    def __init__(self, seed: int, styles: Sequence[str]):
        self._random = random.Random(seed)
        self._style = self._pick(*styles)
        class_attr = self._class("text paragraph block")
        variants = (
            f"<p{class_attr}>{{}}</p>",
            f"<div{class_attr}>{{}}</div>",
            f"<div{class_attr}><p>{{}}</p></div>",
        )
        self._paragraph_markup = self._pick(*["<p>{}</p>"] * 6, *variants)
        self.main_text: list[str] = []

    def page(self) -> str:
        """Generate a full site layout or, occasionally, a fragment with only an article or paragraph."""
        return self._pick(
            *[self._site] * 40,
            self._article,
            self._paragraph,
            lambda: self._paragraph("{}"),
        )()

    def _site(self) -> str:
        header = self._some(0.6, self._masthead, self._menu) + self._some(
            0.3, self._notice, self._advert, self._trail
        )
        content = self._some(0.97, self._article) + self._some(
            0.4, self._link_box, self._comments
        )
        content += self._some(0.2, self._form, self._advert)
        columns = [
            (
                self._box("main", "main content column", content)
                if self._chance(0.5)
                else content
            )
        ]
        columns.insert(self._pick(0, 1), self._some(0.5, self._sidebar))
        layout = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._chance(0.1)
            else "".join(columns)
        )
        if self._chance(0.4):
            layout = self._box(
                "div", "container row layout content wrap has-sidebar", layout
            )
        body = (
            header
            + layout
            + self._some(0.9, self._footer)
            + self._some(0.2, self._notice)
        )
        if self._chance(0.1):
            body = re.sub(
                "<(main|article|div)",
                r"<\1 aria-hidden=true",
                body,
                count=self._pick(1, 3, 9),
            )
        return self._pick(
            *[body] * 12,
            *[self._box("div", "page wrapper", body)] * 6,
            f"<form>{body}</form>",
        )

    def _article(self) -> str:
        tag = self._pick(*["h1"] * 8, "h2", "")
        title = (
            tag
            and f"<{tag}{self._pick('', self._class('title headline'))}>{self._kept(1, 12)}</{tag}>"
        )
        byline = (
            self._box("div", "byline meta author date", self._words(2, 6))
            if self._chance(0.2)
            else ""
        )
        header = (
            self._box("header", "entry-header", title + byline)
            if title and self._chance(0.2)
            else title + byline
        )
        lead_template = self._pick(
            *[self._paragraph_markup] * 8,
            f"<p{self._class('lead intro')}>{{}}</p>",
            "{}",
        )
        parts = [
            self._passage(lead_template),
            *(self._passage() for _ in range(self._pick(*[0] * 8, 1, 2))),
        ]
        if len(parts) > 1 or self._chance(0.25):
            class_attr = self._class("entry-content post-body story-text")
            parts = [
                f"<div{class_attr}>{part}</div>{self._some(0.4, self._advert)}"
                for part in parts
            ]
        article = (
            header + "".join(parts) + self._some(0.1, self._comments, self._footer)
        )
        return (
            self._box("article", "post article content story", article)
            if self._chance(0.9)
            else article
        )

    def _passage(self, lead_template: str = "") -> str:
        passage = self._paragraph(lead_template)
        for _ in range(self._count(1, 20) - 1):
            passage += self._some(
                0.03, self._advert, self._link_box, self._form, self._trail
            )
            passage += (
                self._paragraph() if self._chance(0.75) else self._other_content()
            )
        return passage

    def _paragraph(self, template: str = "") -> str:
        words = self._kept(self._pick(1, 10), 150).split()
        if len(words) > 3 and self._chance(0.3):
            link_length = self._count(1, min(len(words) // 2, 20))
            words[1 : link_length + 1] = [
                f"<a href='/'>{' '.join(words[1 : link_length + 1])}</a>"
            ]
        return (template or self._paragraph_markup).format(" ".join(words))

    def _other_content(self) -> str:
        kind = self._pick(
            "h2",
            "h2",
            "h3",
            "blockquote",
            "pre",
            "list",
            "table",
            "section",
            "citation",
        )
        if kind == "citation":
            prefix, _, title = self._kept(6, 30).partition(" ")
            return self._paragraph_markup.format(f"{prefix} <a href='/'>{title}</a>")
        if kind == "list":
            return (
                "<ul>"
                + "".join(
                    f"<li>{self._kept(1, 25)}</li>" for _ in range(self._count(2, 6))
                )
                + "</ul>"
            )
        if kind == "table":
            rows = (
                f"<tr><td>{self._kept(1, 4)}<td>{self._kept(1, 9)}"
                for _ in range(self._count(1, 4))
            )
            return f"<table>{''.join(rows)}</table>"
        if kind == "section":
            return "".join(self._section() for _ in range(self._count(1, 3)))
        text = self._kept(1, 8 if kind.startswith("h") else 50)
        return f"<{kind}>{f'<p>{text}</p>' if kind == 'blockquote' and self._chance(0.5) else text}</{kind}>"

    def _section(self) -> str:
        heading = f"<h2>{self._kept(1, 8)}</h2>" if self._chance(0.8) else ""
        paragraphs = "".join(self._paragraph() for _ in range(self._count(1, 3)))
        return (
            f"<section{self._pick('', self._anchor())}>{heading}{paragraphs}</section>"
        )

    def _anchor(self) -> str:
        return (
            f" id={self._pick(*sorted(TOPIC_KEYWORDS))}"
            if self._style in ("semantic", "named")
            else ""
        )

    def _masthead(self) -> str:
        template = self._pick(
            "<a href='/'>{}</a>",
            "<div>{}</div>",
            "<h1>{}</h1>",
            "<h1><a href='/'>{}</a></h1>",
        )
        site_name = template.format(self._words(1, 3))
        return self._box(
            "header",
            "header masthead top",
            site_name + self._some(0.4, self._small_print, self._menu),
        )

    def _menu(self) -> str:
        return self._box("nav", "nav menu", self._links(2))

    def _trail(self) -> str:
        breadcrumbs = (
            f"<a href='/'>{self._words(1, 2)}</a>" for _ in range(self._count(1, 5))
        )
        return self._furniture("div", " ".join(breadcrumbs))

    def _link_box(self) -> str:
        heading = f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.7) else ""
        return self._furniture(
            self._pick("aside", "section", "div"), heading + self._links(10)
        )

    def _advert(self) -> str:
        text = self._pick("{}", "{}", "<p>{}</p>", "<a href='/'>{}</a>").format(
            self._words(1, 40)
        )
        return self._furniture(
            self._pick("div", "div", "aside", "p") if "<p>" not in text else "div", text
        )

    def _notice(self) -> str:
        return self._furniture(
            "div",
            self._small_print()
            + self._pick("", "<button>OK</button>", "<a href='/'>OK</a>"),
        )

    def _form(self) -> str:
        return f"<form>{self._some(0.8, self._small_print)}<input><button>Go</button></form>"

    def _sidebar(self) -> str:
        widgets = self._some(
            0.6, self._link_box, self._small_print, self._advert, self._form
        )
        return self._box("aside", "sidebar", widgets)

    def _comments(self) -> str:
        tag = self._pick("div", "div", "li", "article", "p")
        class_attr = self._pick("", self._class("comment reply item"))
        nested_template = f"<div{self._class('text body')}><p>{{}}</p></div>"
        template = (
            "{}" if tag == "p" else self._pick("{}", "<p>{}</p>", nested_template)
        )
        authors = (
            self._pick("", f"<b>{self._words(1, 3)}</b> ")
            for _ in range(self._count(1, 10))
        )
        posts = (
            f"<{tag}{class_attr}>{author}{template.format(self._words(6, 120))}</{tag}>"
            for author in authors
        )
        heading = f"<h3>{self._words(1, 2)}</h3>" if self._chance(0.7) else ""
        thread = heading + "".join(posts) + self._some(0.3, self._form)
        if self._chance(0.1) and (id_attr := self._anchor()):
            return f"<section{id_attr}>{thread}</section>"
        return self._box("section", "comments discussion", thread)

    def _footer(self) -> str:
        legal_text = self._pick(self._words(2, 30), self._small_print())
        return self._box("footer", "footer", legal_text + self._some(0.4, self._menu))

    def _small_print(self) -> str:
        return f"<p>{self._words(3, 60)}</p>"

    def _links(self, max_words: int) -> str:
        items = (
            f"<li><a href='/'>{self._words(1, max_words)}</a></li>"
            for _ in range(self._count(2, 7))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _furniture(self, tag: str, inner_html: str) -> str:
        if "<ul>" in inner_html and self._chance(0.15):
            return f"<div{self._anchor()}>{inner_html}</div>"
        return self._box(
            tag, " ".join(sorted(KEYWORDS_BY_ROLE["furniture"])), inner_html
        )

    def _box(self, tag: str, class_names: str, inner_html: str) -> str:
        if (
            self._style == "semantic"
            and tag not in ("div", "section", "p")
            and self._chance(0.7)
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        tag = tag if self._style == "semantic" else "div"
        return f"<{tag}{self._class(class_names)}>{inner_html}</{tag}>"

    def _class(self, class_names: str) -> str:
        name = (
            f"x{self._random.randrange(10**6)}"
            if self._style == "opaque"
            else self._pick(*class_names.split())
        )
        return "" if self._style == "bare" else f" class='{name}'"

    def _kept(self, min_words: int, max_words: int) -> str:
        self.main_text.append(self._words(min_words, max_words))
        return self.main_text[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        first_word = "".join(self._random.choices(string.ascii_lowercase, k=5))
        return " ".join(
            [first_word, *["words"] * (self._count(min_words, max_words) - 1)]
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _count(self, low: int, high: int) -> int:
        return int(low * ((high + 1) / low) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *options):
        return self._random.choice(options)


def practice_page(seed: int, styles: Sequence[str] = STYLES) -> tuple[str, str]:
    """Return a synthetic page's HTML and its main text. The output is deterministic for a given seed."""
    generator = _SyntheticPageGenerator(seed, styles)
    return f"<!DOCTYPE html><html><body>{generator.page()}</body></html>", "\n".join(
        generator.main_text
    )
