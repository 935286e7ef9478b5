"""Small web pages made up to train the main-text model.

The attribute `data-main` marks the element that holds the article, `data-other` an element inside it that
does not belong.  On a body, `data-main` marks the text that stands right in it.  Everything else on a page is menus, notices and the like.
"""

import re

_PROSE = ("The river rose in the night, and by morning the lower road was closed to all traffic.",
          "Nobody in the village could remember a spring as wet as this one, though many tried.",
          "Engineers expect the bridge to open again within a week if the rain holds off.",
          "It works. Most of the time, at least.", "See <a href='/map'>the map</a> for the roads that stay open this week.")
_LINKS = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in ("Home", "News", "Sport", "Weather", "About us"))
_P = "".join(f"<p>{s}</p>" for s in _PROSE)

#: Parts that never belong to an article, each with marks that sites commonly give them.
_OTHER = (
    *(f"<{tag}><ul>{_LINKS}</ul></{tag}>" for tag in ("nav", "header", "footer", "aside", "menu")),
    *(f"<div class='{c}'><ul>{_LINKS}</ul></div>" for c in (
        "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "toc", "tags", "related", "share", "social")),
    *(f"<{tag}><p>Open every day from nine to five, all year round.</p></{tag}>" for tag in ("header", "footer", "aside", "dialog")),
    *(f"<footer>&copy; The Valley Post. {s}</footer><header>The Valley Post. {s}</header><aside>{s}</aside>" for s in _PROSE),
    *(f"<div class='{c}'>{_PROSE[2]}</div><div id='{c}'><p>{_PROSE[1]}</p></div>" for c in (
        "ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "banner", "cookie", "consent", "notice", "alert", "popup",
        "modal", "overlay", "newsletter", "subscribe", "signup", "sidebar", "widget", "header", "footer", "masthead", "copyright", "legal",
        "disclaimer", "login", "search", "form", "toolbar", "gdpr", "teaser", "recommended", "paywall")),
    *(f"<{tag} class='{c}'><h3>Comments</h3><div class='comment'><p>{_PROSE[3]}</p></div><div class='comment reply'><p>{_PROSE[1]}</p></div></{tag}>"
      for tag in ("section", "div") for c in ("comments", "discussion", "responses", "reactions")),
    *(f"<header class='{c}'><h1>The Valley Post</h1><p>{_PROSE[3]}</p></header>" for c in ("site", "top", "page")),
    f"<section class='comments'><h2>Comments</h2><article class='comment'><p>{_PROSE[0]}</p></article></section>",
    f"<section id='comments'><h3>What readers say</h3><ol><li><p>{_PROSE[0]}</p></li><li><p>{_PROSE[1]}</p></li></ol></section>",
    f"<form><label>Your name</label><p>{_PROSE[0]}</p><button>Send</button></form>",
    f"<div><ul>{_LINKS}</ul></div>", "<div><a href='/'>The Valley Post</a></div>", "<div>&copy; The Valley Post</div>",
    "<form action='/search'><label>Search this site</label><select><option>All</option><option>News</option></select></form>",
)

#: Ways to mark an article.
_MAIN = (
    *("<article data-main><h1>Road closed</h1>{}</article>",) * 6,
    *("<main><article data-main><h1>Road closed</h1><h2>Rain goes on</h2>{}</article></main>",) * 6,
    "<main data-main><h1>Road closed</h1>{}<ul><li>Take the upper road.</li><li>Leave early, and expect delays.</li></ul></main>",
    "<article data-main><section><h2>The flood</h2>{}</section><blockquote>We have seen worse, said the miller.</blockquote></article>",
    *(f"<div class='{c}' data-main><h1>Road closed</h1>{{}}<pre>Level: 3.2 m</pre></div>" for c in (
        "content", "article", "post", "entry", "story", "main", "text", "body")),
    "<div><div data-main><h1>Road closed</h1>{}<table><tr><td>Upper road</td><td>open</td></tr></table></div></div>",
    "<article data-main><h1>Road closed</h1><div>{}</div><figure><figcaption>The bridge in the morning</figcaption></figure></article>",
)


def labelled_pages() -> list[str]:
    """Pages that combine every way to mark an article with other parts around and inside it."""
    pages = []
    for k, part in enumerate(_OTHER):
        main = _MAIN[k % len(_MAIN)]
        after = _OTHER[(7 * k + 3) % len(_OTHER)]
        inside = re.sub(r"<(\w+)", r"<\1 data-other", _OTHER[(5 * k + 1) % len(_OTHER)]) if k % 2 else ""
        pages.append(f"<html><head><title>Road closed</title></head><body>{part}{main.format(_P + inside)}{after}</body></html>")
    plain = [f"<h1 data-main>Road closed</h1><p data-main>{s}</p><p data-main>{t}</p><footer>The Valley Post</footer>" for s in _PROSE for t in _PROSE]
    bare = [f"<body data-main>{_OTHER[k]}{gap.join(_PROSE[:n])}</body>" for k in range(5) for n in range(1, 6) for gap in ("<br><br>", " ")]
    links = [f"<a href='/{w}'>{w}</a>" for w in ("Home", "News", "Sport", "Weather", "About us", "Letters", "Archive", "Jobs", "Contact", "Imprint")]
    scraps = [gap.join(links[k:k + n]) for gap in (" | ", " ") for k in (0, 3) for n in range(1, 8)]
    scraps += ["&copy; The Valley Post", "Menu", "|", "Share: <a href='/s'>by mail</a>", "Skip to <a href='#text'>the text</a>"] * 4
    scraps = [f"<body>{s}<article data-main><h1>Road closed</h1>{_P}</article>{s}</body>" for s in scraps]
    return pages + plain + bare + scraps + _plain_containers()


def _plain_containers() -> list[str]:
    """Articles in elements whose tag and names say nothing: their text and its surroundings have to."""
    parts = [_P, "".join(f"<div>{s}</div>" for s in _PROSE), "".join(f"<div><p>{s}</p></div>" for s in _PROSE), *(f"<p>{s}</p>" for s in _PROSE)]
    shapes = ("<div data-main><h1>Road closed</h1>{}</div>", "<div data-main><div><h2>Road closed</h2>{}</div></div>",
              "<div><div data-main><h1>Road closed</h1>{}</div></div>", "<section data-main><div><h1>Road closed</h1><div>{}</div></div></section>",
              *(f"<div class='{c}' data-main><h1>Road closed</h1>{{}}</div>" for c in ("page", "site", "top")))
    return [f"<body>{_OTHER[k % len(_OTHER)]}{shape.format(part)}{_OTHER[(5 * k + 2) % len(_OTHER)]}</body>"
            for k, (shape, part) in enumerate((shape, part) for shape in shapes for part in parts for _ in range(4))]
