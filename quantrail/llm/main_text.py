"""The main text of web pages by line-block distribution.

A page is cut into lines, one per block element, and its markup is dropped.
Lines in menus, forms, adverts and the like have no length, nor have lines made of
links outside a marked-up article.  The lengths are summed over sliding windows of
lines.  The sum surges where the article begins and dives to zero where it ends; the
text between such points is the main text.  An article interrupted by longer
boilerplate has several.  Where a page marks up an article, lines around it count only
if their text outweighs it by far, and so does text inside forms.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quantrail.llm.columns import text_or_empty

#: Lines summed in one window.
WINDOW = 3

#: Characters in a window that mark a surge, unless the page has no such window.
SURGE = 80

#: How many times longer the text around an article, or inside a form, must be to count
#: as the main text: the article is then a teaser, or the form wraps the whole page.
OUTWEIGHS = 3

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)"
    r"(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.S,
)
NAMING = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Attributes that make an anchor a link; quoted values are passed over whole.
HREF = re.compile(r"""(?:[^"']|"[^"]*"|'[^']*')*?(?<=[\s"'/])href\s*=""", re.I)
ANCHOR = re.compile(r"<(/?)a(?=[\s/>])", re.I)

#: Elements whose content is not text, or is never part of an article.
NO_TEXT = {"script", "style", "noscript", "template", "iframe", "title", "textarea", "svg", "math", "object", "canvas", "audio", "video"}
BOILERPLATE = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
BLOCKS = set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody tfoot thead tr ul".split()
) | BOILERPLATE
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"br", "hr", "img", "input", "link", "meta", "wbr", "source", "area", "base", "col", "embed", "track", "param"}
#: Elements that end where the next one of the same kind begins.
UNCLOSED = {"p", "li", "dt", "dd", "tr"}

#: Words in a class, id or role that mark boilerplate.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr"
    r"|notice|alert|popup|modal|overlay|newsletter|subscribe|sidebar|menu|nav|navbar|navigation|breadcrumbs?|masthead"
    r"|header|footer|contentinfo|complementary|comments?|commentlist|disqus|replies|respond|share|sharing|social"
    r"|related(?!-work)|recommended|widget|login|signup|search)(?=$|[\s_-])",
    re.I,
)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|reply)(?=$|[\s_-])", re.I)


def is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name or attributes mark it as boilerplate."""
    if name in BOILERPLATE and not (name == "header" and in_article):
        return True
    if not attributes or name in ("html", "body"):
        return False
    named = []
    for m in NAMING.finditer(attributes):
        key, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true":
            return True
        if key == "style":
            if re.search(r"display\s*:\s*none", value, re.I):
                return True
        else:
            named.append(value)
    marks = COMMENTS if name in ("article", "main") else MARKS
    return any(marks.search(value) for value in named)


def lines_of(page: str, forms: bool = False) -> list[tuple[str, int, bool]]:
    """The lines of a page with their lengths, and whether each is in an article.

    A line's length is 0 if it cannot belong to the main text.  ``forms`` says
    whether text inside forms can.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    #: Open elements: name, whether inside boilerplate, inside an article.
    opened: list[tuple[str, bool, bool]] = [("", False, False)]
    linked = 0
    #: Whether inside a link, and whether that link is closed anywhere.
    in_link = closed = False

    def end_line() -> None:
        nonlocal linked, in_link
        text = " ".join("".join(parts).split())
        name, skipped, article = opened[-1]
        menu = 2 * linked > len(text) and not article and name != "h1"
        lines.append((text, 0 if skipped or menu else len(text), article))
        parts.clear()
        linked = 0
        # A link that is never closed ends with its line.
        in_link = in_link and closed

    def add(text: str) -> None:
        nonlocal linked
        if not text or opened[-1][1]:
            return
        text = html.unescape(text)
        parts.append(text)
        if in_link:
            linked += len(text.strip())

    at = 0
    while m := MARKUP.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            end_line()
        elif name in ("br", "td", "th"):
            parts.append(" ")
        if m["close"]:
            if name == "a":
                in_link = False
            for i in range(len(opened) - 1, 0, -1):
                if opened[i][0] == name:
                    del opened[i:]
                    break
            continue
        if name in NO_TEXT:
            if not m["attributes"].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        if name == "a":
            in_link = HREF.match(m["attributes"]) is not None
            closed = in_link and (end := ANCHOR.search(page, at)) is not None and end[1] == "/"
        if name in UNCLOSED and opened[-1][0] == name or name in BLOCKS and opened[-1][0] == "p":
            opened.pop()
        _, skipped, article = opened[-1]
        marked = not (forms and name == "form") and is_boilerplate(name, m["attributes"], article)
        if opened[-1][0] == "header" and name not in HEADINGS and article:
            marked = True
        if name in BLOCKS or marked:
            article = article or name in ("article", "main") and not skipped and not marked
            opened.append((name, skipped or marked, article))
    # A page cut off inside a tag has no text there.
    rest = page[at:]
    add(rest[: cut.start()] if (cut := re.search(r"<[/!?a-zA-Z]", rest)) else rest)
    end_line()
    return [x for x in lines if x[0]]


def dense_text(lines: list[tuple[str, int]], surge: int) -> str:
    """The lines between surge and dive points, joined by line feeds."""
    lengths = [n for _, n in lines]
    sums = [sum(lengths[max(0, i - WINDOW + 1) : i + 1]) for i in range(len(lines))]
    surge = min(surge, max(sums, default=0))
    kept: list[str] = []
    begin = 0
    for i in range(len(lines) + 1):
        # The sum is zero once a whole window holds no text: a dive point.
        if i == len(lines) or sums[i] == 0:
            if max(sums[begin:i], default=0) >= max(1, surge):
                kept += [text for text, n in lines[begin:i] if n]
            begin = i + 1
    return "\n".join(kept)


def text_of(lines: list[tuple[str, int, bool]]) -> str:
    """The text of the marked-up articles, or of the whole page if that outweighs them."""
    whole = dense_text([(text, n) for text, n, _ in lines], SURGE)
    if not any(article for *_, article in lines):
        return whole
    articles = dense_text([(text, n if article else 0) for text, n, article in lines], 1)
    return whole if len(whole) > OUTWEIGHS * len(articles) else articles


def main_text(page: str) -> str:
    """The main text of one page, its blocks joined by line feeds."""
    text = text_of(lines_of(page))
    if re.search(r"<form\b", page, re.I):
        with_forms = text_of(lines_of(page, forms=True))
        if len(with_forms) > OUTWEIGHS * len(text):
            return with_forms
    return text


def extract(page: str | Column) -> Column:
    """The main text of each html page; empty for a null page or one without.

    Character references are decoded and white space inside a block becomes one
    space.  Nothing inside the article is dropped for being short.
    """

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return texts(text_or_empty(page))
