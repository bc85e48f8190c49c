"""Make practice pages whose main text is known, to train the page-text classifier.

Pages come in many layouts: with or without semantic elements, with telling or
meaningless class names, with the usual surroundings before, inside and after the
article. The attribute ``data-part`` says which elements begin main text (``text``) and
which begin something else (``rest``); the classifier never sees it.
"""

from __future__ import annotations

from random import Random

#: Common names of the parts around an article: semantic elements, then class names.
SURROUNDINGS = {
    "menu": (("nav",), ("menu", "nav", "navbar", "main-menu", "breadcrumbs", "tabs")),
    "header": (("header",), ("header", "masthead", "site-header", "top-bar", "logo")),
    "footer": (("footer",), ("footer", "site-footer", "bottom", "copyright", "legal")),
    "sidebar": (("aside",), ("sidebar", "related", "widget", "right-column", "recommended")),
    "notice": ((), ("cookie-notice", "consent", "banner", "alert", "notice", "popup")),
    "advert": ((), ("ad", "ads", "advert", "sponsored", "promo", "adbox")),
    "form": (("form",), ("newsletter", "subscribe", "login", "search", "signup")),
    "share": ((), ("share", "social", "tags", "pagination", "byline-links")),
    "comments": ((), ("comments", "comment-list", "replies", "discussion", "responses")),
}
ARTICLES = (("article", "main"), ("content", "article-body", "post", "entry-content", "story", "main-text"))


def _words(r: Random, n: int, stops: bool = True) -> str:
    out = []
    for _ in range(n):
        word = "".join(r.choice("aeioulnrst") for _ in range(r.randint(1, 9)))
        out.append(word + (r.choice(".,") if stops and r.random() < 0.12 else ""))
    return " ".join(out).capitalize() + ("." if stops else "")


def _links(r: Random, n: int) -> str:
    return "".join(f'<li><a href="/{i}">{_words(r, r.randint(1, 3), False)}</a></li>' for i in range(n))


def _open(r: Random, names: tuple[tuple[str, ...], tuple[str, ...]], part: str) -> tuple[str, str]:
    """The start and end tag of a part; one in eight has neither a telling element nor name."""
    elements, classes = names
    tag = r.choice(elements) if elements and r.random() < 0.5 else r.choice(("div", "div", "section"))
    plain = r.random() < 0.12 or (tag in elements and r.random() < 0.6)
    name = "" if plain else f' {r.choice(("class", "class", "id"))}="{r.choice(classes)}"'
    return f'<{tag}{name} data-part="{part}">', f"</{tag}>"


def _surrounding(r: Random, kind: str) -> str:
    start, end = _open(r, SURROUNDINGS[kind], "rest")
    if kind in ("menu", "share"):
        body = f"<ul>{_links(r, r.randint(2, 12))}</ul>"
    elif kind == "comments":
        body = "".join(f"<div><b>{_words(r, 2, False)}</b><p>{_words(r, r.randint(2, 60))}</p></div>" for _ in range(r.randint(1, 9)))
    elif kind == "sidebar":
        body = f"<h3>{_words(r, 2, False)}</h3><ul>{_links(r, r.randint(2, 8))}</ul><p>{_words(r, r.randint(3, 25))}</p>"
    elif kind == "form":
        body = f"<label>{_words(r, 3, False)}</label><input name=q><button>{_words(r, 1, False)}</button>"
    else:
        body = _words(r, r.randint(2, 30))
        body = f"<p>{body}</p>" if r.random() < 0.4 else body
    return start + body + end


def _article(r: Random) -> str:
    start, end = _open(r, ARTICLES, "text")
    blocks = [f"<h1>{_words(r, r.randint(2, 10), False)}</h1>"] if r.random() < 0.8 else []
    for _ in range(r.choice((1, 2, 4, 8, 16))):
        kind, text = r.random(), _words(r, r.choice((1, 2, 4, 15, 40, 90, 200)))
        if kind < 0.8:
            blocks.append(f"<p>{text}</p>" if kind < 0.7 else f"<p><b>{text}<br>")
        elif kind < 0.86:
            blocks.append(f"<h2>{_words(r, 4, False)}</h2>")
        elif kind < 0.92:
            blocks.append("<ul>" + "".join(f"<li>{_words(r, r.randint(2, 20))}</li>" for _ in range(4)) + "</ul>")
        elif kind < 0.96:
            blocks.append(f"<blockquote>{text}</blockquote>")
        else:
            blocks.append(f"<table><tr><td>{_words(r, 2)}</td><td>{_words(r, 3)}</td></tr></table>")
    for kind in ("advert", "share", "sidebar", "form", "comments", "notice"):
        if r.random() < 0.12:
            blocks.insert(r.randint(1, len(blocks)), _surrounding(r, kind))
    return start + "".join(blocks) + end


def practice_page(seed: int) -> str:
    """One page with labelled parts; equal seeds give equal pages."""
    r = Random(seed)
    crowded = r.choice((0.15, 0.3, 0.6))
    before = [_surrounding(r, k) for k in ("notice", "header", "menu", "advert", "form") if r.random() < crowded]
    after = [_surrounding(r, k) for k in ("share", "comments", "sidebar", "advert", "form", "footer") if r.random() < crowded]
    r.shuffle(before)
    body = "".join([*before, _article(r), *after])
    for _ in range(r.choice((0, 0, 1, 2))):
        body = f"<div{r.choice(('', ' class=page', ' id=wrapper'))}>{body}</div>"
    return f"<html><head><title>x</title></head><body>{body}</body></html>"
