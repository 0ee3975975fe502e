"""A forgiving HTML tree and CSS selector matching for page extraction.

Built on the standard library's ``html.parser``: script and style bodies are
raw text (a ``</p>`` inside a script does not close anything), void elements
never take children, a new ``<p>`` (or block element) closes an open ``<p>``,
and stray end tags are ignored. Selectors support tag, ``.class``, ``#id``,
``[a=v]``, ``[a*=v]``, descendant and ``>`` child combinators and comma lists.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Start tags that close an open paragraph (HTML's implied </p>).
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2",
            "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}


class Node:
    __slots__ = ("tag", "attrs", "parent", "children", "classes")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list["Node | str"] = []
        self.classes = set((attrs.get("class") or "").split())

    def text(self) -> str:
        """Descendant text with whitespace runs collapsed and trimmed."""
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            elif item.tag not in ("script", "style"):
                stack.extend(reversed(item.children))
        return " ".join("".join(parts).split())

    def iter(self):
        """Element descendants in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.open: list[Node] = [self.root]

    def _close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P and any(n.tag == "p" for n in self.open[1:]):
            self._close("p")
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


_COMPOUND = re.compile(r"([a-zA-Z][\w-]*|\*)?((?:[.#][\w-]+|\[[^\]]+\])*)")
_PART = re.compile(r"([.#])([\w-]+)|\[\s*([\w-]+)\s*(\*?=)\s*['\"]?([^'\"\]]*)['\"]?\s*\]")


def _compile_compound(text: str):
    m = _COMPOUND.fullmatch(text)
    if not m:
        raise ValueError(f"unsupported selector part: {text!r}")
    tag = m.group(1) if m.group(1) and m.group(1) != "*" else None
    classes, ids, attrs = [], [], []
    for part in _PART.finditer(m.group(2) or ""):
        if part.group(1) == ".":
            classes.append(part.group(2))
        elif part.group(1) == "#":
            ids.append(part.group(2))
        else:
            attrs.append((part.group(3), part.group(4), part.group(5)))
    return tag, classes, ids, attrs


def _matches(node: Node, compound) -> bool:
    tag, classes, ids, attrs = compound
    if tag and node.tag != tag:
        return False
    if any(c not in node.classes for c in classes):
        return False
    if any(node.attrs.get("id") != i for i in ids):
        return False
    for name, op, value in attrs:
        have = node.attrs.get(name)
        if have is None or (op == "=" and have != value) or (op == "*=" and value not in have):
            return False
    return True


def compile_selector(selector: str):
    """A list of alternatives; each is a list of (combinator, compound) from left to right."""
    alternatives = []
    for alt in selector.split(","):
        tokens = re.sub(r"\s*>\s*", " > ", alt.strip()).split()
        steps, comb = [], " "
        for tok in tokens:
            if tok == ">":
                comb = ">"
                continue
            steps.append((comb, _compile_compound(tok)))
            comb = " "
        alternatives.append(steps)
    return alternatives


def _match_steps(node: Node, steps) -> bool:
    comb, compound = steps[-1]
    if not _matches(node, compound):
        return False
    if len(steps) == 1:
        return True
    rest = steps[:-1]
    parent = node.parent
    if comb == ">":
        return parent is not None and parent.tag != "#root" and _match_steps(parent, rest)
    while parent is not None and parent.tag != "#root":
        if _match_steps(parent, rest):
            return True
        parent = parent.parent
    return False


def select(root: Node, selector: str) -> list[Node]:
    """Elements matching ``selector`` in document order."""
    alternatives = compile_selector(selector)
    return [n for n in root.iter() if any(_match_steps(n, steps) for steps in alternatives)]


def meta_content(root: Node, key: str) -> str | None:
    """``content`` of the first meta tag whose ``property`` or ``name`` is ``key``."""
    for node in root.iter():
        if node.tag == "meta" and (node.attrs.get("property") == key or node.attrs.get("name") == key):
            return node.attrs.get("content")
    return None
