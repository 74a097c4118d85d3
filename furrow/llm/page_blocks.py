"""Cutting web pages into blocks of text, and making up labelled pages to learn from."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from html import unescape

_BLOCK_TAGS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe label legend li main menu nav ol option p pre "
    "section select summary table tbody td textarea tfoot th thead title tr ul".split())
_VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
# An opening tag ends an open element of these kinds, up to the given surrounding element.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}
_INSIDE_P = set("button label select option iframe".split())
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")


@dataclass
class Block:
    """Text without a block-level tag inside, the names of the elements around it, and its linked share."""

    text: str
    path: tuple[str, ...]
    linked: float


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    own = [tag]
    if "=" in attributes:
        for m in _NAMES.finditer(attributes):
            own += ["." + part.lower() for part in _PARTS.findall(m[1] or m[2] or m[3] or "")]
    return tuple(own)


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with white space made single and character references decoded.

    Scripts, styles and comments hold no text. Missing closing tags and cut pages are allowed.
    """
    out: list[Block] = []
    around: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links = linked = at = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(unescape(text) if "&" in text else text)
            linked += len(parts[-1]) if links else 0

    def close() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            if text := " ".join(raw.split()):
                out.append(Block(text, tuple(n for _, names in around for n in names), linked / len(raw)))
            parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _ in around[depth:])
        del around[depth:]

    while m := _MARKUP.search(page, at):
        add(page[at:m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if tag in ("script", "style") and not m[1]:
            end = re.compile(f"</{tag}[^>]*(?:>|\\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            parts.append(" ")
        elif tag:
            if tag in _BLOCK_TAGS:
                close()
            if m[1]:
                for depth in range(len(around) - 1, -1, -1):
                    if around[depth][0] == tag:
                        leave(depth)
                        break
                continue
            ended, border = _ENDS.get(tag, (set(), set()))
            if tag in _BLOCK_TAGS and tag not in _INSIDE_P:
                ended, border = ended | {"p"}, border | {"table"}
            for depth in range(len(around) - 1, -1, -1):
                if around[depth][0] in border:
                    break
                if around[depth][0] in ended:
                    leave(depth)
            if tag not in _VOID_TAGS:
                around.append((tag, _names(tag, m[3])))
                links += tag == "a"
    add(page[at:])
    close()
    return out


# Class names that sites commonly give to the parts of a page, and phrases that stand there.
_CONTENT = ["content", "post", "entry-content", "article-body", "story", "text", "post-content", "main-content", "page-body"]
_OTHER = {
    "menu": ["nav", "menu", "navbar", "navigation", "breadcrumbs", "main-nav", "links", "topics"],
    "header": ["header", "masthead", "top", "site-header", "branding", "site-title"],
    "footer": ["footer", "copyright", "bottom", "site-footer", "legal", "imprint"],
    "sidebar": ["sidebar", "widget", "related", "recommended", "popular", "more-stories", "side"],
    "notice": ["cookie", "notice", "consent", "alert", "gdpr", "popup", "message", "cookie-banner"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner"],
    "form": ["search", "login", "newsletter", "subscribe", "signup", "contact-form"],
    "comments": ["comments", "comment", "discussion", "responses", "replies", "comment-list", "reader-comments"],
}
_TAGS = {"menu": ["nav", "div", "ul", "nav"], "header": ["header", "div"], "footer": ["footer", "div", "footer"],
         "sidebar": ["aside", "div", "section"], "notice": ["div", "section", "p"], "advert": ["div", "aside", "section"],
         "form": ["form", "form", "div"], "comments": ["section", "div", "ol"]}
_PHRASES = {
    "menu": ["Home", "About us", "Contact", "Politics", "Sport", "Startseite", "Accueil", "Inicio", "Archive"],
    "header": ["Welcome", "Today's news", "The daily page", "Log in", "Willkommen"],
    "footer": ["© 2024 All rights reserved.", "Terms of use · Privacy", "Impressum", "Mentions légales", "Aviso legal"],
    "sidebar": ["Most read", "Related stories", "Read more", "You may also like", "Mehr zum Thema"],
    "notice": ["We use cookies to improve this site.", "Accept all cookies", "Please enable JavaScript.",
               "Diese Seite verwendet Cookies.", "Ce site utilise des cookies.", "Este sitio usa cookies."],
    "advert": ["Advertisement", "Sponsored", "Buy now and save!", "Anzeige", "Publicité", "Publicidad"],
    "form": ["Search", "Your e-mail address", "Subscribe to our newsletter", "Send", "Password"],
    "comments": ["Reply", "3 comments", "Leave a comment", "Great article, thanks!", "Antworten"],
}


def made_up_page(rng: random.Random, sentences: list[str]) -> tuple[str, list[int]]:
    """A page of random layout filled with ``sentences``, and for each of its blocks whether it is main text."""
    page, labels = ["<!DOCTYPE html><html>"], []

    def some(most: int) -> str:
        return " ".join(rng.choice(sentences) for _ in range(rng.randint(1, most)))

    def few(most: int) -> str:
        return " ".join(rng.choice(sentences).split()[-rng.randint(1, most):])

    def leaf(tag: str, text: str, label: int, link: bool = False) -> None:
        text = text.replace("&", "&amp;").replace("<", "&lt;")
        end = "" if tag in ("p", "li") and rng.random() < 0.1 else f"</{tag}>"
        page.append(f'<{tag}><a href="#">{text}</a>{end}' if link else f"<{tag}>{text}{end}")
        labels.append(label)

    def named(tag: str, names: list[str], sure: bool) -> str:
        if not sure and rng.random() < 0.2:
            return f"<{tag}>"
        return f'<{tag} {rng.choice(["class", "class", "id"])}="{rng.choice(names)}">'

    def other(kind: str) -> None:
        tag = rng.choice(_TAGS[kind])
        page.append(named(tag, _OTHER[kind], tag in ("div", "p", "section", "ul", "ol")))
        wordy = kind in ("advert", "comments", "notice", "footer", "sidebar")
        if tag == "p" or rng.random() < 0.3 and tag not in ("ul", "ol"):
            page.append((some(3) if wordy and rng.random() < 0.7 else rng.choice(_PHRASES[kind])).replace("&", "&amp;").replace("<", "&lt;"))
            labels.append(0)
        else:
            inner = "li" if tag in ("ul", "ol", "nav") else rng.choice(["p", "div", "li", "h3"])
            for _ in range(rng.randint(1, 8)):
                short = rng.choice(_PHRASES[kind]) if rng.random() < 0.4 else few(4)
                leaf(inner, some(3) if wordy and rng.random() < 0.6 else short, 0,
                     kind == "menu" or kind == "sidebar" and rng.random() < 0.7)
        page.append(f"</{tag}>")

    if rng.random() < 0.9:
        page.append("<head>")
        leaf("title", some(1), 0)
        page.append("<style>p{margin:0}</style></head>")
    page.append("<body>")
    wrapped = rng.random() < 0.5
    page.append('<div class="%s">' % rng.choice(["page", "wrapper", "container"]) if wrapped else "")
    for kind in rng.sample(["notice", "header", "menu", "advert", "form", "sidebar"], rng.randint(1, 5)):
        other(kind)
    outer = rng.random() < 0.3
    page.append("<main>" if outer else "")
    tag = rng.choice(["article", "article", "main", "div", "div", "section"])
    page.append(named(tag, _CONTENT, tag in ("div", "section")))
    if rng.random() < 0.8:
        leaf("h1", some(1), 1)
    for _ in range(int(rng.paretovariate(0.8)) % 25 + rng.randint(0, 3)):
        kind = rng.random()
        if kind < 0.08:
            other(rng.choice(["advert", "sidebar", "form", "notice"]))
        elif kind < 0.16:
            page.append("<ul>")
            for _ in range(rng.randint(1, 5)):
                leaf("li", some(1), 1, rng.random() < 0.1)
            page.append("</ul>")
        else:
            leaf(rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "div", "pre", "figcaption"]),
                 some(6) if rng.random() < 0.8 else few(4), 1)
    if rng.random() < 0.15:
        other("comments")
    page.append(f"</{tag}>" + ("</main>" if outer else ""))
    for kind in rng.sample(["comments", "sidebar", "form", "advert", "footer", "menu"], rng.randint(1, 4)):
        other(kind)
    page.append("</div>" if wrapped else "")
    return "".join(page), labels
