"""Text blocks of an HTML page with the elements around them, and made-up pages to learn from."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from html import unescape

# A quote opens a value only after an equals sign; anywhere else it is a character like any other.
ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))?+)*+"""
# A self-closed svg has no closing tag, so it comes before the elements that are skipped up to theirs.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])""" + ATTRIBUTES + r"""(?<=/)>"""
    r"""|<(script|style|noscript|template|textarea|select|svg|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)(""" + ATTRIBUTES + r""")>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements that run within a line of text; all others end the block before them.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(["head", "title"])
# Only these can stand in a page's head; anything else begins its body, even without a tag that says so.
HEAD_PARTS = frozenset("html head title meta link base".split())
TAG_START = re.compile(r"<[a-z/!?]", re.IGNORECASE)


@dataclass
class Block:
    """A stretch of text, the names of the elements around it and how many of its characters are links."""

    text: str
    path: tuple[str, ...]
    linked: int


def read_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, with references decoded and white space joined. Broken markup is read on."""
    blocks: list[Block] = []
    pieces: list[str] = []
    opened: list[tuple[str, tuple[str, ...]]] = []
    links, linked, at = 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text and not any(tag in HIDDEN for tag, _ in opened):
            blocks.append(Block(text, tuple(name for _, names in opened for name in names), linked))
        pieces.clear()
        linked = 0

    for mark in MARKUP.finditer(html):
        text, at = html[at : mark.start()], mark.end()
        tag = (mark[3] or "").lower()
        if opened and opened[-1][0] == "head" and (text.strip() or (tag and not mark[2] and tag not in HEAD_PARTS)):
            opened.pop()
        pieces.append(text)
        linked += len(text) if links else 0
        if tag in INLINE:
            if tag == "a":
                links = 0 if mark[2] else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        if not tag:
            continue
        close()
        links = 0
        if mark[2]:
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag), None)
            if depth is not None:
                del opened[depth:]
        elif tag not in VOID:
            if opened and opened[-1][0] in ("p", "li", "dt", "dd", "td", "th", "tr") and (opened[-1][0] in ("p", tag)):
                opened.pop()
            if tag == "body":
                opened.clear()
            found = [v for m in NAMES.findall(mark[4]) for v in re.split(r"[\s_-]+", "".join(m).lower()) if v]
            opened.append((tag, (tag, *("." + v for v in found))))
    cut = TAG_START.search(html, at)  # a tag that the page's end cuts off
    pieces.append(html[at : cut.start()] if cut else html[at:])
    close()
    return blocks


# Names and phrases that pages commonly use for what surrounds an article.
AROUND = {
    "nav": ("nav", "menu navbar navigation topnav breadcrumb links", "Home About Contact Login News Archive Search Shop"),
    "header": ("header", "header masthead banner top site-header logo", "Welcome Site Daily Blog Magazine Online"),
    "footer": ("footer", "footer copyright bottom site-footer legal info", "© Copyright Rights Reserved Privacy Terms Imprint Edited Page"),
    "aside": ("aside", "sidebar related widget aside recommended popular", "Related Popular Recent Posts More Tags"),
    "notice": ("div", "cookie notice consent banner alert popup gdpr", "We use cookies Accept Privacy Subscribe now"),
    "ad": ("div", "ad ads advert sponsored promo advertisement sponsor", "Sponsored Advertisement Buy Offer Sale"),
    "form": ("form", "search newsletter signup login subscribe form", "Email Name Send Submit Subscribe Password"),
    "comments": ("section", "comments comment replies discussion respond reader-comments", "Reply says Comment wrote ago Anonymous"),
    "share": ("div", "share social tools buttons follow", "Share Tweet Print Follow Email"),
}
BODIES = (
    "article", "main", "div.content", "div.post", "div#content", "section.article", "div.entry-content", "div.story", "article.post",
    "div.post-content", "div.article-body", "div#bodyContent", "div.text", "div.entry", "section", "div", "",
)
LAYOUT = "wrapper container row col page site inner grid layout group block section primary wrap body column area"
PARTS = ("content", "body", "text", "area", "list", "title", "entry", "main")
OUTER = ("main", "div.content", "div#main", "div#content", "div.post", "section")
ARTICLE_MARK = "\ue000"


def made_up_page(rng: random.Random) -> str:
    """A page of random words in which every block of the article carries a mark."""
    letters = rng.choice(["aeioulnrst", "abcdefghilmnoprstu", "aeiouéèçlmnt", "äöüßeinrstch"])

    def words(least: int, most: int) -> str:
        made = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(least, most))]
        return " ".join(made).capitalize() + rng.choice(["", ".", ".", "."])

    def around(kind: str) -> str:
        tag, names, phrases = AROUND[kind]
        plain = rng.random() < 0.4
        tag, name = (tag, "") if plain and tag != "div" else (rng.choice(["div", "div", "section", tag]), rng.choice(names.split()))
        says = rng.choice(phrases.split())
        if kind in ("nav", "share") or (kind in ("aside", "footer") and rng.random() < 0.4):
            items = [f'<a href="/x">{rng.choice([says, words(1, 2)])}</a>' for _ in range(rng.randint(2, 8))]
            inner = "<ul><li>" + "</li><li>".join(items) + "</li></ul>" if rng.random() < 0.7 else " | ".join(items)
        else:
            texts = [rng.choice([f"{says} {words(2, 12)}", words(3, 40)]) for _ in range(rng.randint(1, 4))]
            inner = texts[0] if len(texts) == 1 or rng.random() < 0.3 else "".join(f"<p>{t}</p>" for t in texts)
            if rng.random() < 0.4:  # names such as comment-content, which half belong to articles
                inner = "".join(f'<div class="{rng.choice(names.split())}-{rng.choice(PARTS)}"><p>{t}</p></div>' for t in texts)
        if rng.random() < 0.3:
            inner = f"<h{level}>{rng.choice([says, words(1, 4)])}</h{level}>" + inner
        attribute = rng.choice(["class", "id"])
        return f'<{tag} {attribute}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def said(least: int, most: int) -> str:
        text = words(least, most)
        if rng.random() < linking:
            text = " ".join(f'<a href="/x">{w}</a>' if rng.random() < 0.2 else w for w in text.split())
        return ARTICLE_MARK + text

    def wrapped(inner: str, chance: float) -> str:
        """The same within elements that only serve the layout."""
        while rng.random() < chance:
            name = rng.choice([*LAYOUT.split(), words(1, 1).strip(".")])
            inner = f'<div class="{name}">{inner}</div>'
        return inner

    def part() -> str:
        kind = rng.random()
        if kind < 0.7:
            return f"<p{styled}>{said(1, rng.choice([3, 20, 90]))}" + rng.choice(["</p>", "</p>", ""])
        if kind < 0.78:
            return f"<h2{styled}>{said(1, 6)}</h2>"
        if kind < 0.86:
            return "<ul>" + "".join(f"<li>{said(1, 12)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
        if kind < 0.93:
            return f"<p><b>{said(1, 40)}<br>"
        return rng.choice([f"<blockquote>{said(4, 30)}</blockquote>", f"<table><tr><td>{said(1, 4)}<td>{said(1, 4)}</table>", f"<div>{said(5, 50)}</div>"])

    level = rng.randint(2, 4)
    linking = rng.choice([0, 0, 0.3, 0.9])
    styled = rng.choice(["", "", f' class="{words(1, 1).strip(".")}"', f' class="{rng.choice(LAYOUT.split())}"'])
    nested = rng.choice([0, 0, 0.3, 0.6])
    body = rng.choice(BODIES)
    tag, _, name = body.replace("#", ".").partition(".")
    name = words(1, 1).strip(".") if tag and rng.random() < 0.3 else name
    inside = [wrapped(part(), nested / 4) for _ in range(rng.choice([0, 1, 3, 8, 20]))]
    for kind in ("ad", "share", "aside", "form"):
        if rng.random() < 0.12:
            inside.insert(rng.randint(0, len(inside)), around(kind))
    opening = f'<{tag} {"id" if "#" in body else "class"}="{name}">' if name else f"<{tag}>"
    title = f"<h1>{said(1, 10)}</h1>"
    title = f'<header class="entry-header">{title}</header>' if rng.random() < 0.1 else title
    article = wrapped(f"{opening}{title}{''.join(inside)}</{tag}>" if tag else title + "".join(inside), nested)
    before = [around(k) for k in ("header", "nav", "notice", "ad", "form") if rng.random() < 0.5]
    after = [around(k) for k in ("comments", "aside", "share", "ad", "nav", "footer", "notice") if rng.random() < 0.45]
    rng.shuffle(before)
    alone = rng.random()
    before, after = before if alone > 0.1 else [], after if alone > 0.15 or alone < 0.05 else []
    if rng.random() < 0.35:  # what follows the article shares an element with it that often holds articles alone
        outer, _, name = rng.choice(OUTER).replace("#", ".").partition(".")
        inside_too = rng.randint(0, len(after))
        article = f'<{outer} id="{name}">{article}{"".join(after[:inside_too])}</{outer}>'
        after = after[inside_too:]
    return "<html><head><title>x</title></head><body>" + wrapped("".join([*before, article, *after]), nested) + rng.choice(["</body></html>", ""])
