"""Invented web pages with known main text, to learn what page parts look like.

Kept text starts with MARK, so that its nodes can be told after parsing.
"""

from __future__ import annotations

import random

MARK = "\x02"
SYLLABLES = "an be con der en for ge hin is jo ka lor mi nu os per qui ra ste to un ver wa".split()

WRAPPERS = [
    ("article", ""), ("main", ""), ("article", "post"), ("div", "content"), ("div", "article-body"), ("section", "story"),
    ("div", "entry-content"), ("td", "text"), ("div", ""), ("div", "main"), ("article", "post hentry"), ("div", "artikel"), ("div", "contenido"), ("div", "contenu"),
]
MENUS = [
    ("nav", ""), ("ul", "menu"), ("div", "navigation"), ("div", "breadcrumbs"), ("header", ""), ("div", "topbar"), ("div", "related"), ("div", "tags"),
    ("ul", "nav"), ("div", "navbar"), ("div", "share"), ("div", "social"), ("div", "pagination"), ("div", "navigazione"), ("div", "menue"),
]
NOTES = [
    ("div", "ad"), ("div", "advert"), ("div", "banner"), ("aside", ""), ("div", "sidebar"), ("div", "cookie-notice"), ("div", "promo"),
    ("div", "newsletter"), ("aside", "widget"), ("div", "sponsored"), ("header", "site-header"), ("div", "notice"), ("p", "disclaimer"),
    ("div", "ads"), ("div", "advertisement"), ("div", "cookie"), ("div", "consent"), ("div", "login"), ("div", "search"), ("div", "subscribe"),
    ("div", "werbung"), ("div", "anzeige"), ("div", "publicite"), ("div", "publicidad"), ("div", "cookie-hinweis"), ("div", "aviso"),
]
ENDS = [*[("footer", "")] * 5, ("div", "footer"), ("div", "copyright"), ("footer", "site-footer"), ("div", "impressum"), ("div", "fusszeile"), ("div", "pie")]
#: Sections of reader comments, with their names in English, German, French and Spanish.
COMMENTS = [
    ("section", "comments"), ("div", "comment-list"), ("ol", "responses"), ("div", "discussion"), ("section", "kommentare"),
    ("section", "commentaires"), ("section", "comentarios"), ("div", "respond"), ("div", "reactions"), ("section", "disqus_thread"),
]
#: Names that describe a whole page or post, and so stand around or on main text although they mention other parts.
STATES = ["has", "no", "with", "without", "hide", "show"]
PARTS = ["sidebar", "menu", "ads", "comments", "footer", "login", "banner", "nav"]
PLAIN = ["wrap", "wrapper", "container", "page", "site", "layout", "row", "content-area", "hfeed", "login-off", "category-news", "tag-news", "single"]


def made_page(rng: random.Random) -> str:
    """One page: an article among menus, adverts, notices, forms, comments and a footer."""

    def sentence(least: int = 2, most: int = 16) -> str:
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize() + rng.choice([".", ".", ".", "!", "?", ", " + words[0] + "."])

    def text(most: int) -> str:
        return " ".join(sentence() for _ in range(rng.randint(1, most)))

    def element(kind: tuple[str, str], inside: str) -> str:
        tag, name = kind
        if name and rng.random() < 0.08:  # names that nobody has met before
            name = "".join(rng.choices(SYLLABLES, k=3))
        said = f' {rng.choice(["class", "id"])}="{name}"' if name else ""
        return f"<{tag}{said}>{inside}</{tag}>"

    def around() -> str:
        """Class names of an element with main text in it."""
        return " ".join(rng.choice([rng.choice(PLAIN), f"{rng.choice(STATES)}-{rng.choice(PARTS)}"]) for _ in range(rng.randint(1, 3)))

    def menu() -> str:
        links = [f'<a href="/{sentence(1, 1)}">{sentence(1, 3)}</a>' for _ in range(rng.randint(2, 9))]
        return element(rng.choice(MENUS), rng.choice(["<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>", " | ".join(links)]))

    def note() -> str:
        return element(rng.choice(NOTES), rng.choice([text(3), f"<p>{text(4)}</p>", f'<h3>{sentence(1, 4)}</h3><p>{text(2)} <a href="#">{sentence(1, 3)}</a></p>']))

    def form() -> str:
        return f"<form><label>{sentence(1, 4)}</label><input><select><option>{sentence(1, 2)}</option></select><button>{sentence(1, 2)}</button></form>"

    def comments() -> str:
        each = [f'<div class="{rng.choice(["comment", "reply", ""])}"><b>{sentence(1, 2)}</b><p>{text(4)}</p></div>' for _ in range(rng.randint(1, 6))]
        return element(rng.choice(COMMENTS), f"<h3>{sentence(1, 2)}</h3>" + "".join(each))

    def paragraph() -> str:
        kept = MARK + (text(6) if rng.random() < 0.9 else sentence(5, 80).rstrip(".,!?"))
        return rng.choices(
            [
                f"<p>{kept}</p>", f"<p>{kept}", f"<p><b>{kept}<br>", f'<p>{kept} <a href="/x">{sentence(1, 3)}</a> {sentence()}</p>', f"<h2>{MARK}{sentence(1, 6)}</h2>",
                "<ul>" + "".join(f"<li>{MARK}{sentence()}</li>" for _ in range(3)) + "</ul>", f"<blockquote><p>{kept}</p></blockquote>", f"<pre>{kept}</pre>",
                f"<table><tr><td>{MARK}{sentence(1, 3)}</td><td>{MARK}{sentence(1, 3)}</td></tr></table>", f"<div>{kept}</div>",
            ],
            [10, 3, 2, 3, 1, 1, 1, 0.3, 0.5, 1],
        )[0]

    body = [paragraph() for _ in range(rng.choice([1, 2, 4, 8, 16]))]
    for extra in (note, menu, form):
        if rng.random() < 0.2:
            body.insert(rng.randint(1, len(body)), extra())
    headline = f"<h1>{MARK}{sentence(1, 9)}</h1>"
    article = element(rng.choice(WRAPPERS), rng.choice([headline, headline, f"<header>{headline}</header>", ""]) + "".join(body))
    if rng.random() < 0.3:
        article = element(rng.choice([("div", "wrapper"), ("main", ""), ("div", "container")]), article + rng.choice([note, comments, menu])())
    if rng.random() < 0.2:
        article = article.replace('class="', f'class="{around()} ', 1) if article.split(">")[0].count('class="') else f'<div class="{around()}">{article}</div>'
    before = [x() for x in (menu, note, note, form) if rng.random() < 0.5]
    after = [x() for x in (comments, note, menu, form) if rng.random() < 0.4]
    if rng.random() < 0.8:
        after.append(element(rng.choice(ENDS), f"&copy; {text(rng.choice([1, 2, 6]))}"))
    inside = "".join([*before, article, *after])
    for _ in range(rng.choice([0, 0, 1, 2])):
        inside = f'<div class="{around()}">{inside}</div>'
    return f"<html><head><title>{sentence()}</title></head><body>{inside}</body></html>"
