"""Generate synthetic web pages with known main text, for training when no labelled pages exist.

Sites mark up their sections with semantic HTML5 elements, descriptive class names, or neither.
Each page uses a random mix of these styles and occasionally a misleading class name, so the model
has to learn structure as well as names.
"""

from __future__ import annotations

import random

from lendcart.llm.html.dom import TOKENS_BY_HINT


class SyntheticPageBuilder:
    """Build one random page, exposed as ``html`` and its ground-truth ``main_text``.

    Random numbers are used as words because the features depend on text length, not content.
    """

    def __init__(self, seed: int):
        self._random, self._main = random.Random(seed), []
        self._semantic = self._random.choice((0, 0, 0.5, 1, 1))
        self._named = self._random.choice((0, 0.5, 1, 1))
        self.html = self._table_page() if self._chance(0.06) else self._page()
        self.main_text = "\n".join(self._main)

    def _page(self) -> str:
        content = self._some(self._menu, self._advert, chance=0.15) + self._article()
        content += self._some(
            self._advert, self._links, self._comments, self._form, chance=0.3
        )
        if self._chance(0.5):
            content = self._box(content, "main", "content")
        columns = [content, self._some(self._sidebar, chance=0.5)]
        self._random.shuffle(columns)
        header = self._some(
            self._notice, self._masthead, self._menu, self._advert, chance=0.5
        )
        footer = self._some(self._footer, chance=0.9) + self._some(
            self._notice, chance=0.2
        )
        return self._wrapped(header + self._wrapped("".join(columns)) + footer)

    def _table_page(self) -> str:
        """Build a table-based layout whose sections are separated only by cells."""
        builders = (self._remark, self._remark, self._menu, self._advert)
        header, footer, *sidebars = (
            self._some(*builders, chance=0.35) for _ in range(4)
        )
        cells = [*filter(None, sidebars), self._story()]
        self._random.shuffle(cells)
        rows = filter(None, (header, "<td>".join(cells), footer))
        return self._wrapped("<table><tr><td>" + "<tr><td>".join(rows) + "</table>")

    def _article(self) -> str:
        content = self._story()
        return (
            content if self._chance(0.05) else self._box(content, "article", "content")
        )

    def _story(self) -> str:
        title_tag = self._random.choice(("h1",) * 12 + ("h2", "h3", None))
        title = self._kept(title_tag, 1, 14) if title_tag else ""
        if self._chance(0.15):
            title = self._box(title, "header", None)
        leading_links = self._some(self._links, chance=0.1)
        n_extra_blocks = self._random.choice((0, 0, 1, 2, 3, 5, 8, 12, 20))
        tag = self._random.choice(("p",) * 8 + ("div", "br"))
        blocks = [self._kept(tag, 1, 150)] + [
            self._article_block(tag) for _ in range(n_extra_blocks)
        ]
        if self._chance(0.1):
            wrapper = self._random.choice(("<div>{}</div>", "<div><div>{}</div></div>"))
            blocks = [wrapper.format(b) if b.startswith("<p>") else b for b in blocks]
        elif self._chance(0.15):
            size = self._random.randint(1, 4)
            sections = (
                blocks[start : start + size] for start in range(0, len(blocks), size)
            )
            blocks = [
                self._box("".join(section), "section", None) for section in sections
            ]
        body = "".join(blocks)
        if self._chance(0.3):
            body = self._box(body, "div", "content")
        elif self._chance(0.1):
            # The title spans the article and sidebar columns.
            title = self._box(title, "div", None)
            columns = self._box(body, "article", "content") + self._sidebar()
            body = self._wrapped(self._box(columns, "div", None))
        boilerplate = self._some(
            self._links, self._footer, self._comments, self._form, chance=0.1
        )
        return title + leading_links + body + boilerplate

    def _article_block(self, tag: str) -> str:
        rand = self._random.random()
        if rand < 0.72:
            return self._kept(tag, 1, 200)
        if rand < 0.84:
            return self._kept(
                self._random.choice(("h2", "h2", "h3", "blockquote", "pre")), 2, 20
            )
        if rand < 0.89:
            return (
                "<ul>"
                + "".join(self._kept("li", 1, 25) for _ in self._times(2, 5))
                + "</ul>"
            )
        if rand < 0.91:
            rows = (
                self._kept("td", 1, 8) + self._kept("td", 1, 8)
                for _ in self._times(1, 3)
            )
            return "<table><tr>" + "<tr>".join(rows) + "</table>"
        return self._random.choice(
            (self._advert, self._advert, self._links, self._form)
        )()

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._text(min_words, max_words).split(" ")
        self._main.append(" ".join(words))
        if len(words) > 5 and self._chance(0.25):
            start = self._random.randrange(len(words) - 2)
            words[start : start + 2] = [
                "<a>" + " ".join(words[start : start + 2]) + "</a>"
            ]
        text = " ".join(words)
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _menu(self) -> str:
        return self._box(self._link_list(1, 2), "nav", "navigation")

    def _links(self) -> str:
        return self._box(self._heading() + self._link_list(1, 10), "aside", "side")

    def _masthead(self) -> str:
        template = self._random.choice(
            ("<h1><a>{}</a></h1>", "<div>{}</div>", "<a>{}</a>", "{}")
        )
        content = template.format(self._text(1, 3)) + self._some(
            self._remark, self._menu, chance=0.5
        )
        return self._box(content, "header", "frame")

    def _sidebar(self) -> str:
        builders = (
            self._links,
            self._teaser,
            self._teaser,
            self._remark,
            self._advert,
            self._form,
        )
        return self._box(
            self._heading() + self._some(*builders, chance=0.4), "aside", "side"
        )

    def _teaser(self) -> str:
        return self._box(
            f"<h3><a>{self._text(3, 9)}</a></h3>{self._remark()}", "article", None
        )

    def _advert(self) -> str:
        template = self._random.choice(("{}", "{}", "<p>{}</p>", "<a>{}</a>"))
        css_class = self._random.choice(TOKENS_BY_HINT["advert"].split())
        if not self._chance(max(self._named, self._semantic)):
            template, css_class = "<a>{}</a>", ""
        return f'<div class="{css_class}">{template.format(self._text(2, 40))}</div>'

    def _notice(self) -> str:
        action = self._random.choice(
            ("", "<button></button>", f"<a>{self._text(1, 2)}</a>")
        )
        return self._box(self._remark() + action, "dialog", "notice")

    def _form(self) -> str:
        fields = f"<label>{self._text(1, 4)}</label><input>"
        return f"<form>{self._heading()}{self._some(self._remark, chance=0.5)}{fields}</form>"

    def _footer(self) -> str:
        content = self._some(self._menu, chance=0.4) + self._remark()
        return self._box(content, "footer", "frame")

    def _comments(self) -> str:
        author_template = self._random.choice(
            ("<div>{}</div>", "<a>{}</a>", "<b>{}</b>", "<h4>{}</h4>", "")
        )
        tag = self._random.choice(("div", "div", "li", "article"))
        css_class = self._random.choice(("comment", "comment-body", "")) * self._chance(
            self._named
        )
        entries = (
            f'<{tag} class="{css_class}">{author_template.format(self._text(1, 4))}'
            f"<p>{self._text(3, 150)}</{tag}>"
            for _ in self._times(1, 7)
        )
        return self._box(self._heading() + "".join(entries), "section", "comments")

    def _remark(self) -> str:
        return self._random.choice(("<p>{}</p>", "<p>{}</p>", "{}")).format(
            self._text(2, 70)
        )

    def _heading(self) -> str:
        return f"<h3>{self._text(1, 4)}</h3>" * self._chance(0.5)

    def _link_list(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a>{self._text(min_words, max_words)}</a>" for _ in self._times(1, 7)
        ]
        return (
            "<ul><li>" + "<li>".join(links) + "</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _box(self, content: str, tag: str, hint: str | None) -> str:
        tag = tag if self._chance(self._semantic) else "div"
        has_class = hint and self._chance(self._named)
        css_class = (
            self._random.choice(TOKENS_BY_HINT[hint].split()) if has_class else ""
        )
        if hint == "content" and self._chance(0.06):
            misleading_hint = self._random.choice(("frame", "side"))
            css_class += " " + self._random.choice(
                TOKENS_BY_HINT[misleading_hint].split()
            )
        return f'<{tag} class="{css_class}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        wrappers = (
            "<div>{}</div>",
            '<div class="sidebar-left">{}</div>',
            "<table><td>{}</table>",
        )
        (wrapper,) = self._random.choices(
            ("{}", *wrappers, "<form>{}</form>"), (20, 12, 1, 1, 0.5)
        )
        return wrapper.format(content)

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = round(
            min_words * (max_words / min_words) ** self._random.random() ** 0.6
        )
        bit_lengths = self._random.choices(range(4, 30), k=n_words)
        return " ".join(map(str, map(self._random.getrandbits, bit_lengths)))

    def _some(self, *builders, chance: float) -> str:
        return "".join(build() for build in builders if self._chance(chance))

    def _chance(self, chance: float) -> bool:
        return self._random.random() < chance

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))
