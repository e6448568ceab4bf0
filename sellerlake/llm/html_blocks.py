"""Web pages as the text blocks at the leaves of their document tree.

A block is the text between two block-level tags, with the elements that it stands in.  Tags
may be unclosed or crossed: paragraphs, list items and table cells end where the next one
starts, an end tag closes what was left open inside its element, and one without a start is
ignored.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements that start a line of their own.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split())
#: Elements whose content is no text of the page.
HIDDEN_TAGS = frozenset("script style title noscript template textarea select button svg math iframe object audio video canvas".split())
#: Open elements that end where one of the named kinds starts; a paragraph ends at every block.
ENDS = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"},
        "tr": {"p", "td", "th", "tr"}}

_MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>|<[!?/][^>]*>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A leaf block: its text, the share of it in links, and its elements from the root, each as ``tag word word``."""

    text: str
    linked: float
    path: tuple[str, ...]


def _element(tag: str, attributes: str) -> str:
    """The tag with the words of its class, id and role."""
    if "=" not in attributes:
        return tag
    names = " ".join(map("".join, _NAMES.findall(attributes)))
    return " ".join([tag, *(w.lower() for w in _WORD.findall(names))])


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in page order.

    Character references are decoded, and white space inside a block is one space.  An empty
    page has no blocks, and text without any tag is one block.
    """
    out: list[Block] = []
    path: list[str] = []
    text: list[str] = []
    links = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        whole = " ".join("".join(text).split())
        if whole:
            out.append(Block(whole, min(1.0, linked / len(whole)), tuple(path)))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        if part:
            part = html.unescape(part) if "&" in part else part
            text.append(part)
            linked += len(part) if links else 0

    while found := _MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else len(path) + 1  # a link left open ends with its block's element
        elif tag in HIDDEN_TAGS:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
                at = end.start() if end else len(page)
        elif tag not in BLOCK_TAGS:
            if tag == "br":
                text.append(" ")
        else:
            end_block()
            if closing:
                for depth in range(len(path) - 1, -1, -1):
                    if path[depth].split(" ", 1)[0] == tag:
                        del path[depth:]
                        break
            else:
                while path and path[-1].split(" ", 1)[0] in ENDS.get(tag, {"p"}):
                    path.pop()
                if tag != "hr":
                    path.append(_element(tag, attributes))
            if links > len(path) + 1:
                links = 0
    add(page[at:])
    end_block()
    return out
