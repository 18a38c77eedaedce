"""Text blocks of HTML pages: what stands between two block-level tags, with the
elements around it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

_TOKEN = re.compile(
    r"""<(?: !--.*?(?:--!?>|\Z)                                        # comment
      | (?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      | /?[a-z!?][^>]*+(?:>|\Z) )                                      # declaration, or a tag with a stray quote
    """, re.S | re.X | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
# Elements whose content is not markup, and those of which nothing is shown.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("script style title template iframe noembed noframes noscript head svg math object".split())
IN_HEAD = frozenset("title style script noscript template base link meta".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter nobr
    output picture progress q ruby rb rt rp s samp small source span strike strong sub sup time track tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an opening tag ends, and those that it does not look beyond.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"}}
BOUNDARY = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}}


def _ended(stack: list[tuple[str, str]], tag: str) -> int:
    """How many open elements stay open when a block-level tag begins."""
    kept = len(stack)
    if stack and stack[-1][0] == "head" and tag not in IN_HEAD:
        return kept - 1
    for depth in range(kept - 1, -1, -1):
        name = stack[depth][0]
        if name in BOUNDARY.get(tag, ("table",)):
            break
        if name == "p" or name in SIBLINGS.get(tag, ()):
            kept = depth
    return kept


@dataclass
class Block:
    """Text with white space folded, how much of it is linked, the elements it
    lies in (tag and attributes, outermost first)."""
    text: str
    linked: int
    within: tuple[tuple[str, str], ...]


def attributes(written: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(written)}


def blocks(html: str) -> Iterator[Block]:
    """Every block with text, in page order. Unclosed and stray tags are taken
    as browsers take them: a new paragraph or list item ends the one before."""
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = at = links = hidden = 0

    def block() -> Iterator[Block]:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            yield Block(text, min(linked, len(text)), tuple(stack))
        parts.clear()
        linked = 0

    while at < len(html):
        token = _TOKEN.search(html, at)
        start = token.start() if token else len(html)
        if start > at and not hidden:
            parts.append(html[at:start])
            if links:
                linked += start - at
        if not token:
            break
        at = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag, closing = tag.lower(), bool(token["close"])
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br" or tag == "img":
                parts.append(" ")
            continue
        if closing:
            if any(tag == name for name, _ in stack):
                yield from block()
                while stack.pop()[0] != tag:
                    pass
                hidden = sum(name in HIDDEN for name, _ in stack)
                links = 0
            continue
        yield from block()
        del stack[_ended(stack, tag):]
        hidden = sum(name in HIDDEN for name, _ in stack)
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(html, at)
            if tag == "textarea":
                stack.append((tag, token["attrs"]))
                parts.append(html[at:end.start() if end else len(html)])
                yield from block()
                stack.pop()
            at = html.find(">", end.start()) + 1 if end else len(html)
            at = at or len(html)
            continue
        stack.append((tag, token["attrs"]))
        hidden += tag in HIDDEN
    yield from block()
