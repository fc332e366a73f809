"""Render a known article in random page layouts to augment an extractor's training data.

Pages with explicit article markup are easy examples, and a model trained only on them would overfit
to that markup. Generated pages present the same paragraphs with and without semantic tags, under
descriptive, opaque and misleading class names, and surrounded by boilerplate (menus, notices, ads
and comments) drawn from the same vocabulary.
"""

from collections.abc import Sequence
from html import escape
from random import Random
from string import ascii_lowercase

# Prefixes every block of a generated page that belongs to the article.
MAIN_CONTENT_MARKER = "\ue000"

# Common class names and semantic tags for each page role.
CLASS_NAMES_BY_ROLE = {
    "advert": "ad ads advert advertisement promo sponsor sponsored".split(),
    "article": "article body content entry main post story text".split(),
    "comments": "comment comments replies".split(),
    "footer": "contentinfo footer".split(),
    "form": "newsletter subscribe".split(),
    "header": "banner header masthead".split(),
    "links": "related share social".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination".split(),
    "notice": "alert banner consent cookie cookies modal notice popup".split(),
    "sidebar": "complementary sidebar widget".split(),
}
TAGS_BY_ROLE = {
    "footer": "footer",
    "form": "form",
    "header": "header",
    "links": "aside",
    "menu": "nav",
}
TAGS_BY_ROLE |= {"notice": "dialog", "sidebar": "aside"}
# Class names that fit any role, and prefixes with which a wrapper refers to a role it does not have
# (e.g. "has-sidebar").
NEUTRAL_CLASS_NAMES = "area bar block box container inner layout list page site slot top wrap wrapper".split()
MODIFIER_CLASS_NAMES = "category content has tag with".split()
CONTROL_TAGS = "button label select svg template".split()

MAX_PARAGRAPHS = 10


def generate_page(paragraphs: Sequence[str], rng: Random) -> str:
    """Generate an HTML page with an article sampled from ``paragraphs``, which must not be empty."""
    return _LayoutGenerator(paragraphs, rng).page()


class _LayoutGenerator:
    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._paragraphs = [escape(text) for text in paragraphs]
        self._dice = rng
        self._words = " ".join(self._paragraphs).split()
        # Scales the boilerplate probabilities, so that some pages have almost none.
        self._clutter = rng.choice([1, 1, 1, 1, 0.15])

    def page(self) -> str:
        title = self._phrase(2, 9)
        site_name = self._phrase(1, 2)
        main_content = self._article(title) + self._parts(
            links=0.2, advert=0.2, form=0.1, comments=0.6
        )
        main_content = self._wrapped(
            self._parts(menu=0.15, advert=0.15, notice=0.1) + main_content
        )
        columns = [
            self._either(f"<main>{main_content}</main>", main_content),
            self._parts(sidebar=0.5),
        ]
        middle = self._wrapped("".join(self._dice.sample(columns, 2)))
        if self._happens(0.05):
            middle = f"<table><tr><td>{self._part('menu')}<td>{middle}</table>"
        top = self._parts(notice=0.3, header=0.5, menu=0.6, advert=0.25)
        body = self._wrapped(
            top + middle + self._parts(menu=0.2, footer=0.7, notice=0.15)
        )
        if self._happens(0.05):
            body = f"<form>{body}</form>"
        head = (
            f"<title>{MAIN_CONTENT_MARKER}{title} - {site_name}</title>"
            * self._happens(0.7)
        )
        attrs = self._either(self._wrapper_name(), "")
        return head + self._either(f"<html><body{attrs}>{body}</body></html>", body)

    def _article(self, title: str) -> str:
        heading_tag = self._dice.choice(["h1"] * 4 + ["h2", None])
        headline = (
            f"<{heading_tag}>{MAIN_CONTENT_MARKER}{title}</{heading_tag}>"
            if heading_tag
            else ""
        )
        if headline and self._happens(0.25):
            tag = self._either("header", "div")
            attrs = self._dice.choice(CLASS_NAMES_BY_ROLE["article"])
            headline = (
                f"<{tag}{self._either(f' class={attrs}-header', '')}>{headline}</{tag}>"
            )
        n_paragraphs = self._dice.randint(1, MAX_PARAGRAPHS)
        first, *rest = self._dice.choices(self._paragraphs, k=n_paragraphs)
        tag = self._dice.choice(["p"] * 8 + ["div", "span"])
        body = f"<{tag}>{MAIN_CONTENT_MARKER}{first}</{tag}>"
        for text in rest:
            body += self._inserts(advert=0.07, sidebar=0.03, notice=0.03, control=0.03)
            body += self._passage(MAIN_CONTENT_MARKER + text)
        if self._happens(0.3):
            body += self._inserts(links=0.3)
            body = f"<div{self._either(self._name('article'), self._opaque_name())}>{body}</div>"
        before = self._inserts(menu=0.05, advert=0.05, notice=0.05)
        after = self._inserts(
            advert=0.1, notice=0.1, links=0.2, form=0.1, footer=0.1, comments=0.4
        )
        tag = self._dice.choice(["article"] * 5 + ["div"] * 3 + ["main", "section"])
        attrs = self._either(self._name("article"), self._wrapper_name())
        article = headline + before + body + after
        return article if self._happens(0.12) else f"<{tag}{attrs}>{article}</{tag}>"

    def _passage(self, text: str) -> str:
        """Render an article paragraph using a random choice of common article markup."""
        if self._happens(0.55):
            return f"<p>{text}</p>"
        short_text = MAIN_CONTENT_MARKER + self._phrase(1, 5)
        heading_tag = self._either("h2", "h3")
        # Section ids are derived from headings, which can contain any word, even a boilerplate name.
        role = self._dice.choice(
            ["links"] * 5 + ["advert", "article", "menu", "notice"]
        )
        topic = self._either(
            self._dice.choice(CLASS_NAMES_BY_ROLE[role]), self._opaque_word()
        )
        topic = f"{topic} {self._opaque_word()}"
        id_attr = self._either(f' id="{topic.replace(" ", "-")}"', "")
        heading = f"<{heading_tag}>{MAIN_CONTENT_MARKER + topic if id_attr else short_text}</{heading_tag}>"
        section = f"<section{id_attr}>{heading}<p>{text}</p></section>"
        variants = [
            f"{heading}<p>{text}</p>",
            f"<{heading_tag}{id_attr}>{MAIN_CONTENT_MARKER}{topic}</{heading_tag}><p>{text}</p>",
            f"<div{id_attr}>{heading}<p>{text}</p></div>",
            f"<section{id_attr * (role == 'links')}><p>{text}</p><p>{text}</p></section>",
            f"<blockquote>{self._either('<p>', '')}{text}</blockquote>",
            "<{0}><li>{1}<li>{2}<li>{1}</{0}>".format(
                self._either("ul", "ol"), short_text, text
            ),
            f"<table><tr><th>{short_text}<th>{short_text}<tr><td>{short_text}<td>{text}</table>",
            f"<figure><img><figcaption>{short_text}</figcaption></figure>",
            f"<pre>{text}</pre>",
            f"<p{self._opaque_name()}>{text} <a href=/>{self._phrase(1, 4)}</a>.</p>",
            f"<div{self._either(self._name('article'), '')}><p>{text}</p></div>",
        ]
        return self._dice.choice(variants + [section] * 3)

    def _parts(self, **probabilities: float) -> str:
        return "".join(map(self._part, self._chosen(probabilities)))

    def _inserts(self, **probabilities: float) -> str:
        """Render boilerplate inside the article, where only its markup or heading identifies it."""
        return "".join(self._part(role, True) for role in self._chosen(probabilities))

    def _chosen(self, probabilities: dict[str, float]) -> list[str]:
        return [
            role
            for role, prob in probabilities.items()
            if self._happens(self._clutter * prob)
        ]

    def _part(self, role: str, force_role_name: bool = False) -> str:
        if role == "control":
            tag = self._dice.choice(
                CONTROL_TAGS + ["div hidden", "p hidden", "span hidden"]
            )
            return f"<{tag}>{self._remark()}</{tag.split()[0]}>"
        content = self._content(role)
        if role in TAGS_BY_ROLE and self._happens(0.4):
            return f"<{TAGS_BY_ROLE[role]}{self._either(self._name(role), '')}>{content}</{TAGS_BY_ROLE[role]}>"
        # Comments can also be a widget embedded by id, or separate <article> elements.
        if role == "comments" and self._happens(0.25):
            attrs = (
                "" if content.startswith("<article") else f" id={self._opaque_word()}"
            )
            return f"<div{attrs}>{content}</div>"
        if role == "comments" and self._happens(0.5):
            heading_tag = self._either("h2", "h3")
            keyword = self._dice.choice(CLASS_NAMES_BY_ROLE[role])
            heading = self._either(keyword, f"{self._phrase(1, 2)} {keyword}")
            content = f"<{heading_tag}>{heading}</{heading_tag}>{content}"
            force_role_name = False
            if self._happens(0.6):
                return content
        attrs = (
            self._name(role)
            if force_role_name or self._happens(0.65)
            else self._opaque_name()
        )
        tag = self._dice.choice(
            ["div"] * 4 + (["section"] if "<" in content else ["p", "span"])
        )
        return f"<{tag}{attrs}>{content}</{tag}><hr>"

    def _content(self, role: str) -> str:
        def repeat(render, max_count: int) -> str:
            return "".join(render() for _ in range(self._dice.randint(1, max_count)))

        links = (
            f"<ul>{repeat(lambda: f'<li><a href=/>{self._phrase(1, 5)}</a>', 4)}</ul>"
        )
        sentence = self._either("{}", "<p>{}</p>").format(self._remark())
        heading = f"<h3>{self._phrase(1, 3)}</h3>" * self._happens(0.5)
        if role == "comments":
            tag = self._dice.choice(["div", "div", "li", "article"] + [None] * 4)
            attrs = self._either(self._name(role), "")
            author = self._either("", "<div>{1}</div>")
            template = (
                f"<{tag}{attrs}>{author}<p>{{0}}</p></{tag}>" if tag else "<p>{0}</p>"
            )
            return repeat(
                lambda: template.format(self._remark(120), self._phrase(1, 2)), 6
            )
        variants_by_role = {
            "form": [f"{sentence}<label>{self._phrase(1, 3)}</label>", sentence],
            "header": [
                f"<h1>{self._phrase(1, 2)}</h1>{sentence}",
                sentence + links,
                sentence,
            ],
            "links": [heading + links, heading + links, self._phrase(1, 6)],
            "menu": [links, repeat(lambda: f"<a href=/>{self._phrase(1, 2)}</a> ", 5)],
            "sidebar": [
                heading + links,
                heading + repeat(lambda: f"<p>{self._remark()}</p>", 3),
            ],
        }
        return self._dice.choice(
            variants_by_role.get(role, [sentence, sentence, sentence + links])
        )

    def _wrapped(self, html: str) -> str:
        return (
            f"<div{self._wrapper_name()}>{html}</div>" if self._happens(0.35) else html
        )

    def _wrapper_name(self) -> str:
        if self._happens(0.5):
            return self._opaque_name()
        role_class = self._dice.choice(
            self._dice.choice(list(CLASS_NAMES_BY_ROLE.values()))
        )
        modifier_class = f"{self._dice.choice(MODIFIER_CLASS_NAMES)}-{role_class}"
        return f' class="{self._dice.choice(NEUTRAL_CLASS_NAMES + CLASS_NAMES_BY_ROLE["article"])} {modifier_class}"'

    def _name(self, role: str) -> str:
        extra_word = self._either(
            self._dice.choice(NEUTRAL_CLASS_NAMES), self._opaque_word()
        )
        words = [
            self._dice.choice(CLASS_NAMES_BY_ROLE[role]),
            *[extra_word] * self._happens(0.5),
        ]
        self._dice.shuffle(words)
        return f' {self._dice.choice(["class", "class", "id"])}="{"-".join(words)}"'

    def _opaque_name(self) -> str:
        class_name = self._either(
            self._dice.choice(NEUTRAL_CLASS_NAMES), self._opaque_word()
        )
        return self._either(f' class="{class_name}"', "")

    def _opaque_word(self) -> str:
        return "".join(self._dice.choices(ascii_lowercase, k=6))

    def _remark(self, max_words: int = 30) -> str:
        return self._phrase(2, max_words).rstrip(".,") + "." * self._happens(0.8)

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._dice.choices(self._words, k=self._dice.randint(min_words, max_words))
        )

    def _either(self, first: str, second: str) -> str:
        return first if self._happens(0.5) else second

    def _happens(self, probability: float) -> bool:
        return self._dice.random() < probability
