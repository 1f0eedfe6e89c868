"""Generate training examples for main-text extraction from unlabelled pages.

Some pages can be labelled from their semantic markup, but a model trained only on those would
overfit to that markup. The text of each sampled page is therefore also rendered into random
synthetic layouts, whose article blocks are known by construction. A layout may use semantic
elements, descriptive class names, or neither.
"""

import math
from functools import partial
from html import escape
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.documents import sample_by_hash
from payloom.llm.dom import BOILERPLATE_FLAGS, HINT_WORDS, DomNodes
from payloom.scratch import materialize_with_metrics
from payloom.tasks import Batches, map_batches

_SEMANTIC_TAGS = {"menu": "nav", "side": "aside", "frame": "footer", "action": "form"}
_MAX_PARAGRAPHS = 18
_AUTHOR_TEMPLATES = (
    "",
    "<b>{0}</b> ",
    "<div><a>{0}</a></div>",
    "<div>{0}</div>",
    "<h4>{0}</h4>",
)
_BODY_TEMPLATES = (
    "{}",
    "<p>{}</p>",
    "<p>{}</p>",
    "<div>{}</div>",
    "<div><p>{}</p></div>",
)


def generate_synthetic_examples(
    pages: DataFrame, max_pages: int, num_layouts: int
) -> DataFrame:
    """Generate (``html``, ``main_blocks``) examples from a sample of up to ``max_pages`` pages."""
    sample_df, metrics = materialize_with_metrics(
        sample_by_hash(pages.select("html").dropna(), max_pages, "html"),
        pages=F.count("*"),
    )
    layouts_per_page = math.ceil(num_layouts / max(metrics["pages"], 1))

    def generate_examples(batches: Batches) -> Batches:
        for batch in batches:
            examples = []
            for html in batch["html"].to_pylist():
                nodes, rng = DomNodes.parse([html]), Random(html)
                if blocks := _extract_article_texts(nodes):
                    examples.append({"html": html, "main_blocks": blocks})
                words = " ".join(nodes.texts).split() or ["text"]
                examples += [
                    _SyntheticLayout(words, rng).example()
                    for _ in range(layouts_per_page)
                ]
            yield pa.RecordBatch.from_pylist(examples)

    return map_batches(
        sample_df, generate_examples, "html string, main_blocks array<string>"
    )


def _extract_article_texts(nodes: DomNodes) -> list[str]:
    """The texts in the page's only titled ``article`` element, outside any clutter within it."""
    is_article = nodes.marked("article") & (
        nodes.subtree_sums(nodes.marked("title")) > 0
    )
    if is_article.sum() != 1:
        return []
    in_article = nodes.path_maxima(is_article)
    in_boilerplate = nodes.path_maxima(
        nodes.marked(*BOILERPLATE_FLAGS) & in_article & ~is_article
    )
    return [
        nodes.texts[node]
        for node in np.flatnonzero(in_article & ~in_boilerplate & nodes.marked("text"))
    ]


class _SyntheticLayout:
    """A randomly generated article page, with text sampled from the given words."""

    def __init__(self, words: list[str], rng: Random) -> None:
        self.words = words
        self.random = rng
        self.main_blocks = []
        self.semantic = rng.random() < 0.5
        self.named = rng.choice([0, 0.7, 1])
        self.blocks = 0
        self.title_tag = rng.choice(["h1"] * 6 + ["h2", None])

    def example(self) -> dict[str, object]:
        """Render the page and return its HTML with the article's text blocks."""
        side_renderers = [self._sidebar, self._advert, self._menu]
        main_column = (
            self._some(0.15, self._menu, self._advert, self._notice) + self._article()
        )
        main_column += self._some(
            0.3, self._comments, self._sidebar, self._form, self._advert
        )
        main_column = self._wrapper(main_column, "main" if self.semantic else "div")
        columns = [
            self._some(0.15, *side_renderers),
            main_column,
            self._some(0.3, *side_renderers),
        ]
        if self.random.random() < 0.1:
            middle = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>"
        else:
            middle = self._wrapper("".join(columns), "div")
        top = self._some(0.55, self._header, self._menu, self._notice, self._advert)
        bottom = self._some(0.25, self._comments, self._form, self._notice)
        html = f"<body>{self._wrapper(top + middle + bottom + self._footer(), 'div')}</body>"
        return {"html": html, "main_blocks": self.main_blocks}

    def _text(self, min_words: int, max_words: int, main: bool = False) -> str:
        """Generate a random text block, with a counter appended to make it unique on the page."""
        num_words = round(
            math.exp(self.random.uniform(math.log(min_words), math.log(max_words)))
        )
        self.blocks += 1
        text = " ".join(self.random.choices(self.words, k=num_words))[
            : 30 * num_words
        ].strip()
        text += str(self.blocks)
        if main:
            self.main_blocks.append(text)
        return escape(text)

    def _some(self, probability: float, *renderers) -> str:
        shuffled = self.random.sample(renderers, len(renderers))
        return "".join(
            render() for render in shuffled if self.random.random() < probability
        )

    def _box(
        self, hint: str, content: str, tag: str | None = None, told: bool = False
    ) -> str:
        """Wrap ``content`` in an element whose tag and class may reflect ``hint``, per the layout.

        ``told`` forces a descriptive class name when no semantic tag is used.
        """
        tag = (tag or _SEMANTIC_TAGS.get(hint)) if self.semantic else None
        if self.random.random() < self.named or (told and not tag):
            class_name = self.random.choice(HINT_WORDS[hint].split())
            class_name += self.random.choice(["", "", "", "", "-content"])
        else:
            class_name = f"c{self.random.randrange(100)}"
        tag = tag or self.random.choice(["div", "div", "section"])
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _wrapper(self, content: str, tag: str) -> str:
        class_names = (
            ["row", "page", "content", "main", "has-sidebar"] if self.named else ["row"]
        )
        if self.random.random() < 0.5:
            return content
        return f'<{tag} class="{self.random.choice(class_names)}">{content}</{tag}>'

    def _prose(self, min_words: int, max_words: int) -> str:
        templates = ["{}", "<p>{}</p>"] * 4 + ['<p class="text">{}</p>'] * bool(
            self.named
        )
        return self.random.choice(templates).format(self._text(min_words, max_words))

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._text(1, max_words)}</a> "
            for _ in range(self.random.randint(2, 6))
        ]
        if self.random.random() < 0.4:
            return "".join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _heading(self) -> str:
        return f"<h3>{self._text(1, 4)}</h3>"

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _header(self) -> str:
        headings = ["<h1>{}</h1>", "<h1><a>{}</a></h1>"] * (
            1 if self.title_tag == "h1" else 3
        )
        site_name_template = self.random.choice(
            ["<a>{}</a>", "<div>{}</div>", "<p>{}</p>", *headings]
        )
        tagline = self._some(0.35, lambda: self._prose(4, 25))
        content = (
            site_name_template.format(self._text(1, 5))
            + tagline
            + self._some(0.5, self._menu)
        )
        return self._box("frame", content, "header")

    def _footer(self) -> str:
        return self._box(
            "frame", self._prose(4, 40) + self._some(0.4, lambda: self._links(2))
        )

    def _notice(self, told: bool = False) -> str:
        button = self.random.choice(["", "<button>OK</button>"])
        return self._box("notice", self._prose(6, 50) + button, told=told)

    def _advert(self, told: bool = False) -> str:
        content = self.random.choice(["{}", "<a>{}</a>"]).format(self._prose(3, 40))
        return self._box("advert", content, told=told and not content.startswith("<a>"))

    def _related(self) -> str:
        """Render related links, which are distinguishable from the article without a class hint."""
        return self._box("side", self._some(0.7, self._heading) + self._links(14))

    def _form(self, told: bool = False) -> str:
        return self._box(
            "action", f"{self._prose(2, 25)}<input><button>Go</button>", told=told
        )

    def _sidebar(self, told: bool = False) -> str:
        content = self._some(0.6, lambda: self._links(9), lambda: self._prose(8, 80))
        content += self._some(0.35, self._teasers)
        return self._box("side", self._some(0.6, self._heading) + content, told=told)

    def _teasers(self) -> str:
        tag = "article" if self.semantic else "div"
        link = self.random.choice(["<h2><a>{}</a></h2>", "<a>{}</a> "])
        return self._entries(
            f"<{tag}>{link}{self.random.choice(_BODY_TEMPLATES)}</{tag}>", 14, 50
        )

    def _entries(self, template: str, max_label_words: int, max_body_words: int) -> str:
        """Render one to six entries from a template with label and body placeholders."""
        return "".join(
            template.format(
                self._text(1, max_label_words), self._text(6, max_body_words)
            )
            for _ in range(self.random.randint(1, 6))
        )

    def _comments(self, told: bool = False) -> str:
        choice = self.random.choice
        template = (
            choice(_AUTHOR_TEMPLATES)
            + choice(_BODY_TEMPLATES).format("{1}")
            + choice(["", "", "<a>Reply</a>"])
        )
        match self.random.randrange(6):
            case 0:
                comments = f"<ul>{self._entries(f'<li>{template}</li>', 4, 150)}</ul>"
            case 1:
                comments = self._entries("<p><b>{0}</b> {1}</p>", 4, 150)
            case _:
                wrapped_template = self._box(
                    "comment", template, choice([None, None, "article"])
                )
                comments = self._entries(wrapped_template, 4, 150)
        return self._box(
            "comment", self._some(0.6, self._heading) + comments, told=told
        )

    def _article(self) -> str:
        tag = self.title_tag
        title = f"<{tag}>{self._text(1, 14, main=True)}</{tag}>" if tag else ""
        if self.random.random() < 0.3:
            tag = "header" if self.semantic else "div"
            title = f'<{tag} class="top">{self._wrapper(title, "div")}</{tag}>'
        parts = self._paragraphs()
        hinted_renderers = (self._advert, self._sidebar, self._form, self._notice)
        for render in (
            self._related,
            *(partial(renderer, told=True) for renderer in hinted_renderers),
        ):
            if self.random.random() < 0.12:
                parts.insert(self.random.randint(0, len(parts)), render())
        body = "".join(parts)
        if self.random.random() < 0.4:
            body = self._box("content", body) + self._some(0.15, self._sidebar)
            body = self._wrapper(body, "div")
        body += self._some(0.12, lambda: self._comments(told=True), self._menu)
        if self.random.random() < 0.25:
            return title + self._wrapper(body, "div")
        return self._box("content", title + body, "article")

    def _paragraphs(self) -> list[str]:
        count = self.random.choice([1, 2, 3, 5, 8, _MAX_PARAGRAPHS])
        match self.random.randrange(10):
            case 0:
                return [self._text(15, 600, main=True).replace(" ", "<br>", count)]
            case 1 | 2:
                return [self._passage("div") for _ in range(count)]
            case 3 | 4:
                depth = self.random.randint(1, 3)
                template = "<div>" * depth + "{}" + "</div>" * depth
                return [template.format(self._passage("p")) for _ in range(count)]
        return [self._passage("p") for _ in range(count)]

    def _passage(self, tag: str) -> str:
        def render_one(tag_name: str, min_words: int, max_words: int) -> str:
            return f"<{tag_name}>{self._text(min_words, max_words, main=True)}</{tag_name}>"

        def render_many(tag_name: str, max_words: int) -> str:
            return "".join(
                render_one(tag_name, 1, max_words)
                for _ in range(self.random.randint(2, 4))
            )

        match self.random.randrange(24):
            case 0 | 1:
                return render_one("h2", 1, 9) + render_one(tag, 8, 200)
            case 2:
                return f"<section>{render_one('h2', 1, 9)}{render_many(tag, 200)}</section>"
            case 3:
                return f"<ul>{render_many('li', 25)}</ul>"
            case 4:
                return f"<table><tr>{render_many('th', 3)}</tr><tr>{render_many('td', 6)}</tr></table>"
            case 5:
                return f"<blockquote>{render_one('p', 5, 60)}</blockquote>"
            case 6:
                return f"<figure><img>{render_one('figcaption', 3, 20)}</figure>"
            case 7 | 8 | 9:
                inline_tag = self.random.choice(["a", "b", "em"])
                words = self._text(4, 200, main=True).split(" ")
                styled = f"<{inline_tag}>{' '.join(words[:2])}</{inline_tag}> {' '.join(words[2:])}"
                return f"<{tag}>{styled}</{tag}>"
        return render_one(tag, self.random.choice([1, 15, 15]), 300)
