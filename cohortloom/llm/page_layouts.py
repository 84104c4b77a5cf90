"""Synthetic pages with labelled main text, for training the extractor on layouts a corpus may lack.

Pages range from semantic markup through descriptive class names to plain divs. The text is a placeholder
because no feature depends on its content: main-text blocks repeat one letter, and all other blocks another.
"""

from random import Random

MAIN_LETTER, OTHER_LETTER = "m", "x"

# Maps each page component to its semantic tag and typical class names.
LAYOUT_PARTS = {
    "page": (
        "div",
        ["page", "wrapper", "container", "site", "layout has-sidebar", "content"],
    ),
    "header": ("header", ["header", "site-header", "masthead", "topbar", "top"]),
    "menu": ("nav", ["nav", "main-menu", "navbar", "breadcrumbs", "links"]),
    "notice": (
        "div",
        ["cookie-banner", "consent", "notice", "alert", "popup-content", "bar"],
    ),
    "advert": (
        "div",
        ["ad", "ads", "advert", "sponsored", "promo", "ad-slot", "banner", "box"],
    ),
    "sidebar": (
        "aside",
        ["sidebar", "side", "widget-area", "rail", "secondary", "col"],
    ),
    "related": (
        "aside",
        ["related", "related-posts", "recommended", "trending", "more"],
    ),
    "share": ("div", ["share", "social", "post-tags", "tools"]),
    "form": ("form", ["newsletter", "subscribe", "search", "signup", "box"]),
    "comments": (
        "section",
        ["comments", "comment-list", "discussion", "responses", "replies", "thread"],
    ),
    "comment": ("article", ["comment", "comment-body", "reply", "item", "post"]),
    "footer": ("footer", ["footer", "site-footer", "legal", "copyright", "bottom"]),
    "column": ("main", ["main", "content", "main-content", "primary", "col"]),
    "article": ("article", ["article", "post", "entry", "story", "content"]),
    "title": ("header", ["entry-header", "article-head", "title", "headline"]),
    "byline": ("div", ["byline", "meta", "post-meta", "author"]),
    "body": (
        "div",
        ["article-body", "entry-content", "text", "post-body", "prose", "copy"],
    ),
    "section": ("section", ["section", "part", "text-block", "chapter"]),
}


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.semantic, self.telling = (
            self.random.choice([0, 0, 0.6, 1, 1]) for _ in range(2)
        )
        self.bare, self.busy = self.chance(0.3), self.random.choice(
            [0, 0.5, 1, 1, 1, 1, 1.4, 1.4]
        )
        self.paragraph_chars = self.random.choice([60, 150, 300, 500])
        self.paragraph_form = self.random.choice(
            ["<p>{}</p>"] * 9
            + ['<p class="para">{}</p>', '<p><span class="run">{}</span></p>']
            + ["<div>{}</div>", '<div class="para">{}</div>', "{}<br><br>"]
        )
        self.tags: dict[str, tuple[str, str]] = {}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, probability: float, html: str) -> str:
        return html if self.chance(probability * self.busy) else ""

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def text(
        self, median_chars: int, letter: str = OTHER_LETTER, sigma: float = 0.6
    ) -> str:
        return letter * max(2, int(median_chars * self.random.lognormvariate(0, sigma)))

    def part(self, name: str, *children: str) -> str:
        if name not in self.tags:
            tag, classes = LAYOUT_PARTS[name]
            opaque_class = (
                "" if self.bare else "".join(self.random.choices("bcdfghjk", k=5))
            )
            self.tags[name] = (
                (
                    tag
                    if self.chance(self.semantic) or name == "form" and self.chance(0.8)
                    else "div"
                ),
                (
                    self.random.choice(classes)
                    if self.chance(self.telling)
                    else opaque_class
                ),
            )
        tag, class_name = self.tags[name]
        return f'<{tag} class="{class_name}">{"".join(children)}</{tag}>'

    def perhaps_in(self, probability: float, name: str, *children: str) -> str:
        return (
            self.part(name, *children)
            if self.chance(probability)
            else "".join(children)
        )

    def line(self, median_chars: int) -> str:
        return self.random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br>"]
        ).format(self.text(median_chars))

    def heading(self) -> str:
        return self.maybe(0.6, f"<h3>{self.text(16)}</h3>")

    def links(self, median_chars: int) -> str:
        links = [f"<a>{self.text(median_chars)}</a>" for _ in self.times(2, 7)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.7)
            else " | ".join(links) + "<br>"
        )

    def advert(self) -> str:
        if self.chance(0.3 * self.telling):
            template = self.random.choice(
                ['<p class="advert">{}</p>', '<span class="sponsored">{}</span><br>']
            )
            return template.format(self.text(90))
        content = self.random.choice(
            [self.text(70), self.line(90), f"<a>{self.text(50)}</a>"]
        )
        return self.part("advert", content, self.maybe(0.3, f"<a>{self.text(12)}</a>"))

    def notice(self) -> str:
        action = self.random.choice(
            ["<button></button>", f"<a>{self.text(10)}</a>", ""]
        )
        return self.part(
            "notice", self.random.choice([self.text(120), self.line(140)]), action
        )

    def form(self) -> str:
        label = self.maybe(0.5, f"<label>{self.text(20)}</label>")
        return self.part(
            "form",
            self.heading(),
            self.maybe(0.6, self.line(80)),
            label,
            "<input><button></button>",
        )

    def related(self) -> str:
        teasers = [
            f"<div><h4><a>{self.text(40)}</a></h4>{self.line(110)}</div>"
            for _ in self.times(1, 4)
        ]
        return self.part(
            "related",
            self.heading(),
            self.links(40) if self.chance(0.6) else "".join(teasers),
        )

    def sidebar(self) -> str:
        about = "".join(f"<p>{self.text(150)}</p>" for _ in self.times(1, 3))
        widgets = self.random.sample(
            [about, self.links(20), self.related(), self.form()],
            self.random.randint(1, 3),
        )
        return self.part("sidebar", self.heading(), *widgets)

    def comments(self) -> str:
        author_template = self.random.choice(
            [
                "<div>{}</div>",
                "<div><a>{}</a></div>",
                "<b>{}</b>",
                "<h4>{}</h4>",
                "<p>{}</p>",
                "",
            ]
        )
        reply = self.maybe(0.4, f"<a>{self.text(6)}</a>")
        chars = self.random.choice([80, 160, self.paragraph_chars])
        entries = [
            author_template.format(self.text(14))
            + "".join(f"<p>{self.text(chars)}</p>" for _ in self.times(1, 2))
            + reply
            for _ in self.times(1, 7)
        ]
        if self.chance(0.25 * self.telling):
            anonymous_comments = "".join(
                f"<p>{self.text(2 * chars)}</p>" for _ in self.times(1, 14)
            )
            tag = self.random.choice(["div", "section"])
            return (
                f'<{tag} class="comments">{self.heading()}{anonymous_comments}</{tag}>'
            )
        if self.chance(0.25):
            entries_html = f"<ol><li>{'<li>'.join(entries)}</ol>"
        else:
            entries_html = "".join(self.part("comment", entry) for entry in entries)
        return self.part(
            "comments", self.heading(), entries_html, self.maybe(0.3, self.form())
        )

    def paragraph(self) -> str:
        link = f" <a>{self.text(14, MAIN_LETTER)}</a>" if self.chance(0.2) else ""
        return self.paragraph_form.format(
            self.text(self.paragraph_chars, MAIN_LETTER, 1.1) + link
        )

    def inset(self) -> str:
        items = [self.text(50, MAIN_LETTER) for _ in self.times(2, 5)]
        cells = "".join(f"<td>{self.text(14, MAIN_LETTER)}" for _ in self.times(2, 3))
        heading = f"<h2>{self.text(30, MAIN_LETTER)}</h2>"
        return self.random.choice(
            [
                heading,
                heading,
                f"<ul><li>{'<li>'.join(items)}</ul>",
                f"<blockquote>{self.paragraph()}</blockquote>",
                f"<pre>{items[0]}</pre>",
                f"<table>{f'<tr>{cells}' * len(items)}</table>",
                f"<figure><img><figcaption>{items[0]}</figcaption></figure>",
            ]
        )

    def passage(self, max_extra_blocks: int) -> str:
        blocks = [self.paragraph()]
        for _ in self.times(0, max_extra_blocks):
            make_boilerplate = self.random.choice(
                [self.advert, self.advert, self.related, self.form, self.notice]
            )
            blocks += [
                self.maybe(0.07, make_boilerplate()),
                self.inset() if self.chance(0.25) else self.paragraph(),
            ]
        return "".join(blocks)

    def article(self, comments: str) -> str:
        headline = self.random.choice(["<h1>{}</h1>"] * 7 + ["<h2>{}</h2>", ""]).format(
            self.text(45, MAIN_LETTER)
        )
        byline = self.maybe(0.25 * self.telling, self.part("byline", self.text(25)))
        share = self.maybe(0.3, self.part("share", self.links(8)))
        if self.chance(0.2):
            body = self.maybe(0.4, self.advert()).join(
                self.part("section", self.passage(4)) for _ in self.times(2, 4)
            )
        else:
            body = self.passage(self.random.choice([1, 5, 10, 20]))
        footer = self.maybe(0.15 * self.semantic, f"<footer>{self.line(60)}</footer>")
        title = self.perhaps_in(0.25, "title", headline, byline)
        return self.perhaps_in(
            0.93,
            "article",
            title,
            self.perhaps_in(0.4, "body", body),
            share,
            footer,
            comments,
        )

    def somewhere(self, html: str) -> list[str]:
        """Return three slots in random order, at most one of which contains ``html``."""
        return self.random.sample([self.maybe(0.5, html), "", ""], 3)

    def grid(self, column: str) -> str:
        """Build a table-based page layout with ``column`` in the middle cell."""
        top_row, bottom_row = (
            self.maybe(0.5, f"<tr><td>{self.text(chars)}") for chars in (20, 80)
        )
        side_cell = (
            self.sidebar()
            if self.chance(0.5)
            else self.line(80) + self.maybe(0.5, f"<a>{self.text(16)}</a>")
        )
        return f"<table>{top_row}<tr><td>{self.links(10)}<td>{column}</td><td>{side_cell}{bottom_row}</table>"

    def page(self) -> str:
        logo_template = self.random.choice(
            [
                "<h1><a>{}</a></h1>",
                "<h1>{}</h1>",
                "<div><a>{}</a></div>",
                "<div>{}</div>",
            ]
        )
        menu = self.part("menu", self.links(8))
        site_name = logo_template.format(self.text(self.random.choice([14, 14, 50])))
        header = self.part(
            "header", site_name, self.maybe(0.4, self.line(50)), self.maybe(0.6, menu)
        )
        comments, sidebar, notice = (
            self.somewhere(make())
            for make in (self.comments, self.sidebar, self.notice)
        )
        after_article = self.maybe(0.3, self.related()) + comments[1] + sidebar[0]
        column = self.perhaps_in(
            0.5,
            "column",
            self.maybe(0.2, menu),
            self.article(comments[0]),
            after_article,
        )
        middle = self.perhaps_in(0.4, "page", sidebar[1], column, sidebar[2])
        if self.chance(0.08):
            middle = self.grid(column)
        footer = self.part(
            "footer",
            self.maybe(0.5, self.links(10)),
            self.line(70),
            self.maybe(0.3, self.line(160)),
        )
        top = [
            self.maybe(0.6, header),
            self.maybe(0.6, menu),
            notice[1],
            self.maybe(0.4, self.advert()),
        ]
        bottom = [
            comments[2],
            self.maybe(0.2, self.advert()),
            self.maybe(0.2, self.form()),
            self.maybe(0.9, footer),
        ]
        html = self.perhaps_in(0.4, "page", notice[0], *top, middle, *bottom, notice[2])
        return f"<form>{html}</form>" if self.chance(0.03) else html


def composed_page(seed: int) -> str:
    """Generate a synthetic page in which a block is main text if and only if it starts with :data:`MAIN_LETTER`."""
    return _PageGenerator(seed).page()
