"""Text blocks of an HTML page with the containers they stand in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Elements without readable text; annotations repeat a formula in another notation.
RAW = "script|style|noscript|template|textarea|title|svg|annotation|annotation-xml|iframe|object|select|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|annotation)(?=[\s/])[^>]*+(?<=/)>|"
    rf"<(?P<raw>{RAW})(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)|"
    r"<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.I)

#: Elements that hold a passage of their own.
PASSAGES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th address summary".split())
CONTAINERS = frozenset("html body div article section main header footer nav aside form ul ol dl table tbody thead tfoot "
                       "tr figure details fieldset center hr dialog menu".split())
VOID = frozenset(["hr"])
#: Elements that hold no part of an article. A header inside the article is part of it.
FURNITURE = frozenset("nav footer aside form head menu dialog".split())
#: Words in class, id or role that mark furniture.
FURNITURE_NAMES = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar footer header masthead topbar comment comments respond disqus cookie cookies "
    "consent notice notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social "
    "related recommended recommendations widget toolbar pagination pager search complementary contentinfo".split())
#: Names that say what a page has or lacks, or that a page builder gives to every part.
_NEUTRAL = re.compile(r"\b(?:(?:has|no|with|without)[-_][\w-]+|elementor-widget(?![a-z]))")
#: Names of containers with articles of their own, and of others with text of their own.
LISTS = frozenset("comment comments respond disqus related recommended".split())
OWN_TEXT = LISTS | frozenset("ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored cookie cookies consent".split())
#: A container named like furniture, but without an article element, is none if it has so many
#: characters outside links, and so many times those outside furniture. A shorter one is none
#: if it has so many times the characters of all the rest of the page.
LEAST_TEXT, LEAST_TIMES = 250, 4
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}


@dataclass
class Block:
    text: str
    #: Characters inside links.
    linked: int
    #: Paths of the containers around it, outermost first. A path generalises tag and class names.
    paths: tuple[str, ...]


@dataclass(eq=False)
class _Named:
    """A container that its names mark as furniture, and what it holds."""

    names: set[str]
    around: _Named | None
    text: int = 0
    article: bool = False
    main: bool = False
    kept: bool = False

    def is_content(self, outside: int, everything: int, article_outside: bool) -> bool:
        """Whether what it holds says more than its names."""
        if self.main or article_outside:
            return self.main
        if self.article and not self.names & LISTS:
            return self.text > outside
        if self.names & OWN_TEXT:
            return False
        return self.text >= max(LEAST_TEXT, LEAST_TIMES * outside) or (
            not self.names & FURNITURE and self.text > LEAST_TIMES * (everything - self.text))


def _label(tag: str, attributes: str, inside_article: bool) -> tuple[str, bool, set[str]]:
    """Tag and classes without digits, whether the tag is furniture, and names that mark furniture."""
    named = {k.lower(): v.strip("\"'").lower() for k, v in _NAMES.findall(attributes)} if "=" in attributes else {}
    words = {x for v in named.values() for x in re.split(r"[^a-z]+", _NEUTRAL.sub("", v))}
    furniture = tag in FURNITURE or tag == "header" and not inside_article
    classes = sorted({re.sub(r"\d+", "", c) for c in named.get("class", "").split()})
    return ".".join([tag, *classes]), furniture, words & FURNITURE_NAMES


def _without_furniture(found: list[tuple[Block, _Named | None]], named: list[_Named], article_outside: bool) -> list[Block]:
    """Blocks that stand in no container named like furniture, unless it holds the page's content."""
    outside = everything = 0
    for block, around in found:
        unlinked = len(block.text) - block.linked
        everything += unlinked
        outside += unlinked * (around is None)
        while around:
            around.text += unlinked
            around = None if around.names & OWN_TEXT else around.around
    for x in named:
        x.kept = (x.around is None or x.around.kept) and x.is_content(outside, everything, article_outside)
    return [block for block, around in found if around is None or around.kept]


def blocks(page: str) -> list[Block]:
    """Passages in page order, references decoded, white space inside each made single."""
    found: list[tuple[Block, _Named | None]] = []
    named: list[_Named] = []
    article_outside = False
    #: Tag, path, whether it or anything around it is furniture by its tag, and the nearest that is by its names.
    stack: list[tuple[str, str, bool, _Named | None]] = []
    text: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split()) if text else ""
        if joined and not (stack and stack[-1][2]):
            paths = tuple(p for t, p, *_ in stack if t in CONTAINERS) or ("",)
            found.append((Block(joined, min(linked, len(joined)), paths), stack[-1][3] if stack else None))
        text.clear()
        linked = 0

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            text.append(" ")
        if tag not in PASSAGES and tag not in CONTAINERS and tag != "head":
            continue
        flush()
        if m["end"]:
            places = [i for i, s in enumerate(stack) if s[0] == tag]
            if places:
                del stack[places[-1]:]
            continue
        # A new block ends an open paragraph, and an item ends the item before it.
        if stack and (stack[-1][0] == "p" or stack[-1][0] in _CLOSES.get(tag, ())
                      or re.match(r"h\d", stack[-1][0]) and tag in PASSAGES):
            stack.pop()
        if tag in VOID:
            continue
        label, furniture, names = _label(tag, m["attributes"], any(s[0] in ("article", "main") for s in stack))
        path = f"{stack[-1][1]}>{label}" if stack else label
        furniture = furniture or bool(stack) and stack[-1][2]
        around = stack[-1][3] if stack else None
        if tag in ("article", "main") and not furniture and (tag == "main" or not names):
            article_outside |= around is None
            holder = around
            while holder and not getattr(holder, tag):
                setattr(holder, tag, True)
                holder = holder.around
        elif names and tag not in ("html", "body", "article", "main"):
            around = _Named(names, around)
            named.append(around)
        stack.append((tag, path, furniture, around))
    text.append(page[at:])
    flush()
    return _without_furniture(found, named, article_outside)
