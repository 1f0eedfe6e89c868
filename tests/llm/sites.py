"""HTML pages modeled on common site layouts, all held out from the extractor's training data.

All text, including reader comments, is synthetic.
"""

import re

from tests.llm.corpora import TextGenerator

SITE_TEMPLATES = {
    "magazine": """<header class=masthead><a class=logo href=/>{name}</a><p>{line}</p>
        <nav class=menu>{menu}</nav></header><main class=main><article class=story><h1>{title}</h1>
        {paragraphs}</article><section class=comments><h2>{name}</h2>{boxed_comments}</section>
        </main><aside class=sidebar><h3>{name}</h3><p>{blurb}</p>{stories}</aside>
        <footer class=footer><p>{line}</p>{menu}</footer>""",
    "blog": """<div class=page><div class=topbar><div class=logo>{name}</div>{menu}</div>
        <div class=wrap><div class=content><div class=post><h1>{title}</h1><div class=entry>
        {paragraphs}</div></div><div class=comments><h3>{name}</h3><ol class=commentlist>
        {listed_comments}</ol><form><label>{name}</label><textarea></textarea></form></div></div>
        <div class=sidebar><div class=widget><h4>{name}</h4><p>{blurb}</p></div><div class=widget>
        {stories}</div></div></div><div class=footer>{line}</div></div>""",
    "portal": """<div class=cookie><p>{blurb}</p><a href=#>OK</a></div><div class=nav>{menu}</div>
        <div class=left-rail>{stories}<p>{blurb}</p></div><div class=article><h1>{title}</h1>
        {paragraphs}</div><div class=replies>{plain_comments}</div>
        <div class=legal><p>{line}</p></div>""",
    "table": """<table><tr><td colspan=2 class=banner><b>{name}</b> {line}<tr><td class=menu>
        {bare_links}<td class=text><h1>{title}</h1>{paragraphs}<td class=promo>{blurb}
        <tr><td colspan=2 class=foot>{line}</table>""",
    "builder": """<div class=root><div class=navbar>{bare_links}</div><div class=body>
        <div class=head><h1>{title}</h1></div>{wrapped_paragraphs}</div><div class=related>
        {teasers}</div><div class=footer><div><span>{line}</span></div></div></div>""",
    "line breaks": """<div class=menu>{bare_links}</div><div class=content><h1>{title}</h1>
        {broken_text}</div><div class=comments>{signed_comments}</div>
        <div class=footer>{line}</div>""",
    "interrupted": """<div class=nav>{menu}</div><div class=story><h1>{title}</h1>{paragraphs}
        <div class=advert><a href=/buy>{line}</a></div>{paragraphs}<div class=related>
        <h4>{name}</h4>{stories}</div>{paragraphs}</div><div class=newsletter><p>{line}</p><input>
        <button>Go</button></div><div class=footer><p>{line}</p></div>""",
    "manual": """<div class=breadcrumb>{bare_links}</div><div class=row><div class=side>{stories}
        </div><div class=main><h1>{title}</h1>{sections}</div></div>
        <div class=footer>{line}</div>""",
    "untitled": """<div class=masthead><h1>{name}</h1>{menu}</div><div class=content>{paragraphs}
        </div><div class=sidebar>{teasers}</div><div class=comments><h3>{name}</h3>
        {boxed_comments}</div><div class=footer><p>{line}</p></div>""",
    "sidebar first": """<div class=notice><p>{blurb}</p><button>OK</button></div><div class=grid>
        <div class=sidebar><h3>{name}</h3><p>{blurb}</p>{menu}</div><div class=post><h1>{title}</h1>
        {unclosed_paragraphs}</div></div><div class=footer>{line}</div>""",
    "flat": """<nav class=menu>{menu}</nav><div class=ad>{line}</div><h1>{title}</h1>{paragraphs}
        <div class=comments><h2>{name}</h2>{boxed_comments}</div>
        <footer class=foot>{line}</footer>""",
    "nested replies": """<header class=top>{menu}</header><article class=post><h1>{title}</h1>
        <section class=body>{unclosed_paragraphs}</section><footer class=tags>{bare_links}</footer>
        <section class=discussion><h2>{name}</h2><ul>{listed_comments}<li><ul>{listed_comments}</ul>
        </ul></section></article>""",
    "second heading": """<div class=banner><h1><a href=/>{name}</a></h1><p>{line}</p></div>
        <div class=nav>{menu}</div><div class=entry><h2>{title}</h2>{paragraphs}</div>
        <div class=side><h2>{name}</h2>{stories}</div><div class=copyright>{line}</div>""",
    "deep frame": """<div class=app><div><div><div class=nav>{bare_links}</div><div><div><div>
        <h1>{title}</h1></div></div><div><div class=prose>{paragraphs}{points}{paragraphs}</div>
        <div class=rail><div>{teasers}</div></div></div></div></div></div><div class=consent><div>
        <p>{blurb}</p><button>OK</button></div></div></div>""",
    "split body": """<div class=menu>{menu}</div><main class=page><h1>{title}</h1><div class=text>
        {paragraphs}</div><div class=sponsor><a href=/buy><img> {line}</a></div><div class=text>
        {paragraphs}</div></main><div class=comments><h3>{name}</h3>{plain_comments}</div>
        <div class=footer>{bare_links}<p>{line}</p></div>""",
}


class Page:
    """A generated page, with its ``html`` and the expected main-content blocks in ``article``.

    If ``anonymous`` is set, semantic elements become ``div`` tags and class names are obfuscated.
    """

    writer = TextGenerator(21)

    def __init__(self, site, seed, anonymous):
        self.article, self.random = [], self.writer.random
        self.random.seed(f"{site} {seed}")
        self.html = re.sub(
            r"{(\w+)}", lambda match: getattr(self, match[1])(), SITE_TEMPLATES[site]
        )
        if anonymous:
            self.html = re.sub(
                r"class=[\w-]+", lambda match: f"class=x{len(match[0])}", self.html
            )
            semantic_tag_pattern = (
                r"(?<=[</])(header|nav|main|article|section|aside|footer)\b"
            )
            self.html = re.sub(semantic_tag_pattern, "div", self.html)

    def words(self, min_words, max_words):
        return " ".join(
            self.writer.text(self.random.randint(min_words, max_words)).split()
        )

    def main(self, min_words=8, max_words=120):
        self.article.append(self.words(min_words, max_words))
        return self.article[-1]

    def several(self, make_fragment, min_count=1, max_count=6):
        return "".join(
            make_fragment() for _ in range(self.random.randint(min_count, max_count))
        )

    def title(self):
        return self.main(3, 10)

    def name(self):
        return self.words(1, 3)

    def line(self):
        return self.words(6, 20)

    def blurb(self):
        return self.words(15, 70)

    def paragraphs(self):
        return self.several(lambda: f"<p>{self.main()}</p>")

    def wrapped_paragraphs(self):
        return self.several(
            lambda: f"<div class=block><div><p>{self.main()}</p></div></div>"
        )

    def unclosed_paragraphs(self):
        templates = ["<p><b>{}<br>", "<p>{}</p>"]
        return self.several(lambda: self.random.choice(templates).format(self.main()))

    def points(self):
        return f"<ol>{self.several(lambda: f'<li>{self.main(2, 20)}', 2)}</ol>"

    def broken_text(self):
        return self.several(lambda: f"{self.main()}<br><br>")

    def sections(self):
        return self.several(
            lambda: f"<div><h2>{self.title()}</h2>{self.paragraphs()}</div>"
        )

    def menu(self):
        return f"<ul>{self.several(lambda: f'<li><a href=/x>{self.name()}</a></li>', 3, 9)}</ul>"

    def bare_links(self):
        return self.several(lambda: f"<a href=/x>{self.name()}</a> | ", 3, 9)

    def stories(self):
        return f"<ul>{self.several(lambda: f'<li><a href=/x>{self.line()}</a></li>', 2)}</ul>"

    def teasers(self):
        return self.several(
            lambda: f"<div><a href=/x>{self.line()}</a><p>{self.line()}</p></div>"
        )

    def boxed_comments(self):
        template = "<div class=comment><span class=author>{}</span><p>{}</p></div>"
        return self.several(lambda: template.format(self.name(), self.blurb()))

    def listed_comments(self):
        template = (
            "<li><div class=meta>{}</div><div><p>{}</p></div><a href=#r>Reply</a></li>"
        )
        return self.several(lambda: template.format(self.name(), self.blurb()))

    def plain_comments(self):
        return self.several(lambda: f"<div class=reply><p>{self.blurb()}</p></div>")

    def signed_comments(self):
        return self.several(lambda: f"<p><b>{self.name()}</b>: {self.blurb()}</p>")
