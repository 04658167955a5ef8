"""Labelled web pages to train the main-text model on.

Pages are put together by a seeded rule from parts that real sites use in many
combinations: an article in one of several wrappers, and menus, notices,
adverts, forms, comments and the like around and inside it. The words are
invented, so a model can learn from structure and shape only.
"""

from __future__ import annotations

from random import Random

ARTICLE_WRAPPERS = (
    ("<article>", "</article>"),
    ("<main><article>", "</article></main>"),
    ("<main>", "</main>"),
    ('<div id="content"><div class="post-body">', "</div></div>"),
    ('<div class="article-text">', "</div>"),
    ('<div class="entry-content">', "</div>"),
    ('<table><tr><td class="story">', "</td></tr></table>"),
    ("<article><section>", "</section></article>"),
    ("<main><section>", "</section></main>"),
    ("<section>", "</section>"),
)
#: Elements around all parts of a page, named for what the page has.
PAGE_WRAPPERS = (
    ("", ""),
    ("", ""),
    ('<div class="page has-sidebar">', "</div>"),
    ('<div id="wrap" class="menu-open">', "</div>"),
    ('<div class="layout with-ads">', "</div>"),
    ('<div class="cookie-bar-shown">', "</div>"),
)
ARTICLE_PARTS = (
    ("<p>{long}</p>", 8),
    ("<p>{short}</p>", 3),
    ("<p>{long} <a href=x>{word}</a> {short}", 2),
    ("<h2>{short}</h2>", 2),
    ("<ul><li>{short}</li><li>{short}</li></ul>", 1),
    ("<blockquote>{long}</blockquote>", 1),
    ("<pre>{short}</pre>", 1),
    ("<table><tr><td>{word}</td><td>{word}</td></tr></table>", 1),
    ("<figure><figcaption>{short}</figcaption></figure>", 1),
    ("<section><h2>{short}</h2><p>{long}</p></section>", 2),
)
INSIDE_ARTICLE = (
    '<div class="ad">{short}</div>',
    '<div class="share-buttons"><a href=x>{word}</a><a href=x>{word}</a></div>',
    '<aside class="related"><a href=x>{short}</a></aside>',
    "<aside><h3>{short}</h3><p>{long}</p></aside>",
    "<aside>{long}</aside>",
    '<section class="comments"><p>{long}</p><p>{short}</p></section>',
    '<form class="newsletter"><label>{short}</label><button>{word}</button></form>',
)
BEFORE_ARTICLE = (
    "<nav><ul><li><a href=x>{word}</a></li><li><a href=x>{word}</a></li><li><a href=x>{word}</a></li></ul></nav>",
    '<ul class="menu"><li><a href=x>{word}</a></li><li><a href=x>{word} {word}</a></li></ul>',
    "<header><h1>{word}</h1><p>{short}</p></header>",
    '<div class="header"><a href=x>{word}</a> {short}</div>',
    '<div class="cookie-notice"><p>{long}</p><button>{word}</button></div>',
    '<div class="ad">{short}</div>',
    '<div id="banner"><p>{long}</p></div>',
    '<form action=x><label>{word}</label><select><option>{word}</option></select></form>',
    '<div class="breadcrumb"><a href=x>{word}</a> &gt; <a href=x>{word}</a></div>',
    '<aside><h3>{short}</h3><p>{long}</p></aside>',
)
AFTER_ARTICLE = (
    "<footer>&copy; {word}.example &middot; {short}</footer>",
    '<div class="footer"><p>&copy; {short}</p><a href=x>{word}</a></div>',
    '<div id="sidebar"><h3>{word}</h3><ul><li><a href=x>{short}</a></li></ul><p>{long}</p></div>',
    '<div id="comments"><h3>{word}</h3><div class="comment"><p>{long}</p></div><div class="comment"><p>{short}</p></div></div>',
    '<section class="comments"><article><p>{long}</p></article><article><p>{short}</p></article></section>',
    '<div id="comments"><div class="comment"><div class="comment-body"><p>{long}</p></div></div></div>',
    '<div class="comment"><div class="text"><p>{long}</p><p>{short}</p></div></div>',
    '<div class="sidebar"><p>{long}</p></div>',
    '<div class="sponsored"><p>{long}</p></div>',
    '<form class="login"><p>{short}</p></form>',
    '<div class="related-posts"><p>{short}</p><p>{short}</p></div>',
)


def labelled_pages(count: int, seed: int = 5) -> list[tuple[str, set[str]]]:
    """Pages as HTML, each with the texts of its main blocks."""
    rng = Random(seed)

    def word() -> str:
        return "".join(rng.choice("aeioubdfgklmnprstv") for _ in range(rng.randint(4, 11)))

    def filled(part: str) -> str:
        for slot, low, high in (("{word}", 1, 2), ("{short}", 2, 9), ("{long}", 10, 70)):
            while slot in part:
                words = " ".join(word() for _ in range(rng.randint(low, high)))
                stop = "." if slot == "{long}" or slot == "{short}" and rng.random() < 0.6 else ""
                part = part.replace(slot, words.capitalize() + stop, 1)
        return part

    pages = []
    for _ in range(count):
        opening, closing = rng.choice(ARTICLE_WRAPPERS)
        parts, weights = zip(*ARTICLE_PARTS)
        own = ["<h1>{short}</h1>"] if rng.random() < 0.8 else []
        own += rng.choices(parts, weights, k=rng.choice((0, 1, 2, 4, 8, 12)))
        main = [filled(part) for part in own]
        inside = list(main)
        for part in rng.sample(INSIDE_ARTICLE, rng.choice((0, 1, 2, 3))):
            inside.insert(rng.randint(0, len(inside)), "\n" + filled(part))
        before = [filled(p) for p in rng.sample(BEFORE_ARTICLE, rng.randint(0, 4))]
        after = [filled(p) for p in rng.sample(AFTER_ARTICLE, rng.randint(0, 4))]
        start, end = rng.choice(PAGE_WRAPPERS)
        html = "".join(["<html><body>", start, *before, opening, *inside, closing, *after, end, "</body></html>"])
        pages.append((html, main))
    return pages
