"""Split web pages into blocks of text with the elements around each."""

from __future__ import annotations

import html
import re
from functools import lru_cache

# Elements whose content is not text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "head"}
RAW = HIDDEN - {"head"} | {"textarea"}
# Elements that leave an open head open.
IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
# An open element that a new one of these kinds ends, unless one of the others lies between.
ENDED_BY_ITS_LIKE = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"},
                     "th": {"table", "tr"}, "option": {"select"}}

TAG = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
                     | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)
                       (?P<rest>(?>[^>"']+|"[^"]*"|'[^']*')*+(?=>|\Z)|[^>]*)(?:>|\Z)""", re.S | re.X)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@lru_cache(maxsize=20_000)
def element_words(name: str, rest: str) -> tuple[str, ...]:
    """The element's name and the words of its class, id and role."""
    marks = " ".join("".join(m) for m in _MARKS.findall(rest))
    return (name, *re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", marks).lower()))


def page_blocks(page: str) -> list[tuple[str, tuple[tuple[str, ...], ...], int, int]]:
    """(text, elements from the outermost in, characters inside links, elements shared with the block before), in page order.

    Character references are decoded, white space becomes one space, and empty blocks are
    left out.  Missing end tags are implied as browsers do; a tag cut off by the end of
    the page is none.
    """
    out, stack, parts = [], [], []
    linked = at = shared = 0

    def flush() -> None:
        nonlocal linked, shared
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((text, tuple(words for _, words in stack), linked, shared))
            shared = len(stack)
        parts.clear()
        linked = 0

    def close(kind: str, stop: set[str] = frozenset()) -> None:
        nonlocal shared
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == kind:
                if any(name not in INLINE for name, _ in stack[i:]):
                    flush()
                del stack[i:]
                shared = min(shared, i)
                return
            if stack[i][0] in stop:
                return

    def add(text: str) -> None:
        nonlocal linked
        if stack and stack[-1][0] == "head" and text.strip():
            close("head")
        if text and not any(name == "head" for name, _ in stack):
            parts.append(text)
            if any(name == "a" for name, _ in stack):
                linked += len(text)

    while tag := TAG.search(page, at):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            close(name)
            continue
        if name not in IN_HEAD:
            close("head")
        elif name == "head" and any(kind == "head" for kind, _ in stack):
            continue
        if name not in INLINE and name not in RAW:
            flush()
            if name not in VOID:
                close("p", {"button", "td", "th", "table"})
        if name in ENDED_BY_ITS_LIKE:
            close(name, ENDED_BY_ITS_LIKE[name])
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}[^>]*(?:>|\\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "br":
            add("\n")
        elif name not in VOID and not tag["rest"].endswith("/"):
            stack.append((name, element_words(name, tag["rest"])))
    add(page[at:])
    flush()
    return out
