"""Synthetic HTML pages with known main content, used to train the extractor when no labelled pages are available.

Layouts include semantic markup, ``div`` elements with descriptive class names, and markup with no informative names,
so the model has to use tags, class names and structure. The text is filler; no feature depends on specific words.
"""

from random import Random

from tideloom.llm.dom import LABEL_ATTRIBUTE

# Maps each page section to its semantic HTML tag and commonly used class names.
_PAGE_SECTIONS = {
    "article": (
        "article",
        [
            "post",
            "entry-content",
            "article-body",
            "story",
            "content",
            "main-text",
            "post-42",
        ],
    ),
    "main": ("main", ["main", "content", "container", "page-body"]),
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs", "pagination"]),
    "header": ("header", ["site-header", "masthead", "top", "banner", "main-header"]),
    "footer": (
        "footer",
        ["footer", "site-footer", "legal", "bottom", "footer-content"],
    ),
    "sidebar": (
        "aside",
        ["sidebar", "widget", "related-posts", "right-rail", "related"],
    ),
    "notice": (
        "div",
        ["cookie-notice", "consent", "modal", "alert", "cookie-banner", "notice"],
    ),
    "advert": ("div", ["ad", "ad-slot", "advertisement", "sponsored-content", "promo"]),
    "comments": (
        "section",
        ["comments", "discussion", "comment-list", "post-comments"],
    ),
    "form": ("form", ["newsletter", "search", "subscribe", "share"]),
}
_WRAPPER_CLASSES = [
    "wrap",
    "row",
    "col-8",
    "x7",
    "layout has-sidebar",
    "page with-ads",
    "inner",
]


class _PageGenerator:
    """Generates a single page with a randomly chosen markup style and paragraph length."""

    def __init__(self, rng: Random):
        self.random = rng
        self.style = rng.choices(["semantic", "named", "bare"], [5, 4, 2])[0]
        self.wordiness = rng.choice(
            [2, 6, 25, 60, 150] if self.style != "bare" else [60, 100, 150]
        )

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.random.random() < probability else ""

    def words(self, min_words: int, max_words: int) -> str:
        return self.random.choice(
            ["a ", "sit ", "lorem ", "lorem ", "aliquam "]
        ) * self.random.randint(min_words, max_words)

    def several(self, min_count: int, max_count: int, make_markup) -> str:
        return "".join(
            make_markup() for _ in range(self.random.randint(min_count, max_count))
        )

    def part(
        self, section: str, inner: str, label: str = "no", named: bool = False
    ) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        tag = tag if self.style == "semantic" and self.random.random() < 0.85 else "div"
        omit_class = (
            self.style == "bare"
            and not named
            or tag not in ("div", "section")
            and self.random.random() < 0.7
        )
        class_attr = "" if omit_class else f' class="{self.random.choice(class_names)}"'
        return f'<{tag}{class_attr} {LABEL_ATTRIBUTE}="{label}">{inner}</{tag}>'

    def wrap(self, inner: str) -> str:
        while self.random.random() < 0.25:
            class_name = self.random.choice(
                _WRAPPER_CLASSES
                if "<h1>" in inner and self.wordiness > 25
                else _WRAPPER_CLASSES[:4]
            )
            tag = (
                "form"
                if class_name == "page with-ads"
                else self.random.choice(["div", "div", "section"])
            )
            inner = f'<{tag} class="{class_name}">{inner}</{tag}>'
        return inner

    def links(self, max_words: int) -> str:
        item_template, list_template = self.random.choice(
            [("<li>{}</li>", "<ul>{}</ul>"), ("{} | ", "{}"), ("<p>{}</p>", "{}")]
        )
        return list_template.format(
            self.several(
                1, 9, lambda: item_template.format(f"<a>{self.words(1, max_words)}</a>")
            )
        )

    def blurb(self) -> str:
        text = self.words(
            1, self.random.choice([8, 16] if self.style == "bare" else [8, 25, 150])
        )
        return self.random.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
            text + self.maybe(0.3, "<a>more</a>")
        )

    def comment(self) -> str:
        author = self.maybe(
            0.6, f"<div><a>{self.words(1, 2)}</a> {self.words(0, 3)}</div>"
        )
        tag = self.random.choice(["div", "li", "article"])
        class_name = self.random.choice(["comment", "", "comment-body"])
        return self.random.choice(
            [
                f'<{tag} class="{class_name}">{author}{self.blurb()}</{tag}>',
                self.blurb(),
            ]
        )

    def boilerplate(self, section: str, named: bool = False) -> str:
        heading = self.maybe(0.4, f"<h3>{self.words(1, 4)}</h3>")
        match section:
            case "menu":
                inner = self.links(2) + self.maybe(0.15, self.blurb())
                inner = (
                    inner
                    if self.style == "bare"
                    else self.maybe(0.8, inner) or self.words(1, 8)
                )
            case "header":
                title = self.random.choice(
                    ["<h1>{}</h1>", "<div><a>{}</a></div>", "{}"]
                ).format(self.words(1, 4))
                inner = (
                    title
                    + self.maybe(0.4, self.blurb())
                    + self.maybe(0.5, self.boilerplate("menu"))
                )
            case "sidebar":
                inner = heading + self.random.choice(
                    [self.links(8), self.several(1, 3, self.blurb) + self.links(6)]
                )
                inner = (
                    inner
                    if self.style == "bare"
                    else self.random.choice([inner, self.several(1, 4, self.blurb)])
                )
                inner = (
                    self.maybe(
                        0.15, f"<article>{inner}</article>" * (self.style != "bare")
                    )
                    or inner
                )
            case "comments":
                inner = (
                    heading
                    + self.several(1, 8, self.comment)
                    + self.maybe(0.3, self.boilerplate("form"))
                )
            case "form":
                inner = (
                    self.maybe(0.6, self.blurb())
                    + f"<label>{self.words(1, 4)}</label><input><button>Go</button>"
                )
            case _:
                inner = self.several(1, 2, self.blurb) + self.maybe(0.3, self.links(3))
        return self.part(
            section, self.wrap(inner), named=named or section == "comments"
        )

    def some(self, named: bool = False, **probabilities: float) -> str:
        sections = [
            section
            for section, probability in probabilities.items()
            if self.random.random() < probability
        ]
        return "".join(self.boilerplate(section, named) for section in sections)

    def passage(self, paragraph_template: str) -> str:
        text = self.words(1, self.random.choice([4, *[self.wordiness] * 3]))
        markup_weights = {
            paragraph_template.format(text): 24,
            paragraph_template.format(
                f"{text}<a>{self.words(1, 6)}</a> {self.words(0, 20)}"
            ): 5,
            f"<h2>{self.words(1, 8)}</h2>": 3,
            f"<ul>{self.several(2, 5, lambda: f'<li>{self.words(1, 15)}</li>')}</ul>": 2,
            f"<table>{f'<tr><td>{self.words(1, 3)}</td><td>{self.words(1, 6)}</td></tr>' * 2}</table>": 1,
            f"<blockquote><p>{text}</p></blockquote>": 1,
            f"<pre>{text}</pre>": 1,
            f"<div>{self.words(1, 12)}</div>{self.maybe(0.5, text)}": 1,
            f"<dl><dt>{self.words(1, 2)}</dt><dd>{self.words(1, 9)}</dd></dl>": 1,
            f"<p><a>{self.words(1, 9)}</a></p>": 1,
            self.links(6): 2 * (self.style != "bare"),
            f"<figure><img><figcaption>{self.words(2, 12)}</figcaption></figure>": 1,
            f"<section><h2>{self.words(1, 6)}</h2><p>{text}</p></section>": 1,
        }
        passage = self.random.choices(
            list(markup_weights), list(markup_weights.values())
        )[0]
        passage += self.maybe(
            0.02, f'<button {LABEL_ATTRIBUTE}="no">{self.words(1, 3)}</button>'
        )
        return passage + self.some(
            named=True, advert=0.04, sidebar=0.02, form=0.02, notice=0.02, menu=0.03
        )

    def article(self) -> str:
        paragraph_template = self.random.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [8, 1, 1]
        )[0]
        passages = self.several(
            0,
            self.random.choice([1, 4, 10, 25]),
            lambda: self.passage(paragraph_template),
        )
        body = self.wrap(
            paragraph_template.format(
                self.words(self.wordiness // 4 + 1, self.wordiness)
            )
            + passages
        )
        trailing_boilerplate = self.some(
            named=True, form=0.1, footer=0.15, comments=0.15
        )
        headline = self.maybe(0.85, f"<h1>{self.words(1, 12)}</h1>")
        if self.random.random() < 0.1:
            return f'<div {LABEL_ATTRIBUTE}="yes">{headline}</div>' + self.part(
                "article", body + trailing_boilerplate, "yes"
            )
        if self.style == "semantic" and self.random.random() < 0.2:
            headline = f"<header>{headline}</header>"
        if self.random.random() < 0.15:
            return f'<div {LABEL_ATTRIBUTE}="yes">{headline}{body}{trailing_boilerplate}</div>'
        return self.part(
            self.random.choice(["article"] * 4 + ["main"]),
            headline + body + trailing_boilerplate,
            "yes",
        )

    def page(self) -> str:
        if self.random.random() < 0.06:
            blocks = [("h1", 12)] * self.random.randint(0, 1) + [
                ("p", self.wordiness)
            ] * self.random.randint(1, 6)
            return "".join(
                f'<{tag} {LABEL_ATTRIBUTE}="yes">{self.words(1, max_words)}</{tag}>'
                for tag, max_words in blocks
            )
        main_column = (
            self.some(menu=0.15, advert=0.15)
            + self.article()
            + self.some(comments=0.35, sidebar=0.2, form=0.1)
        )
        main_column = (
            self.part("main", main_column)
            if self.random.random() < 0.4
            else self.wrap(main_column)
        )
        columns = [
            self.some(sidebar=0.2, menu=0.1),
            main_column,
            self.some(sidebar=0.4, advert=0.2),
        ]
        if self.style != "semantic" and self.random.random() < 0.15:
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        leading_boilerplate = self.some(notice=0.25, header=0.6, menu=0.6, advert=0.35)
        body = (
            leading_boilerplate
            + self.wrap("".join(columns))
            + self.some(form=0.15, footer=0.85, notice=0.15)
        )
        return f"<html><body>{self.wrap(body)}</body></html>"


def generate_synthetic_pages(num_pages: int, seed: int = 0) -> list[str]:
    rng = Random(seed)
    return [_PageGenerator(rng).page() for _ in range(num_pages)]
