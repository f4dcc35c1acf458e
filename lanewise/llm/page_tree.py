"""Web pages as trees of block elements, and the alignment of such trees by simple tree matching."""

from __future__ import annotations

import re
from html import unescape

#: Elements that start a block of text; all others run on in the line.
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav noscript object ol
optgroup option p pre section select summary svg table tbody td template textarea tfoot th thead tr ul""".split())
#: Elements whose content is not markup, so a tag inside it is text.
RAW = {"script", "style", "title", "textarea", "iframe", "xmp"}
VOID = {"hr"}
#: An element in the first column ends open ones in the second; every block also ends an open paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"}}
#: Elements that come as often as the text needs them.
REPEATED = {"p", "li", "tr", "td", "dt", "dd", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure", "ul", "ol", "table"}
#: Deeper elements count as part of the one at this depth.
DEPTH = 100

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW_END = {name: re.compile(f"</{name}(?=[\\s/>]|\\Z)", re.I) for name in RAW}


class Page:
    """A page's block elements in page order, and its text."""

    def __init__(self, html: str | None):
        #: Label and parent of every element; a label is the tag with the words of its class, id and role.
        self.labels, self.parents = ["page"], [-1]
        #: (element, text, characters of it in links) of every block of text.
        self.blocks: list[tuple[int, str, int]] = []
        self._read(html or "")

    def _read(self, html: str) -> None:
        labels, parents, open_, skipped = self.labels, self.parents, [0], 0
        pieces: list[str] = []
        linked, link = 0, False

        def flush() -> None:
            nonlocal linked
            if pieces:
                if text := " ".join("".join(pieces).split()):
                    self.blocks.append((open_[-1], text, min(linked, len(text))))
                pieces.clear()
                linked = 0

        at = 0
        while at < len(html):
            tag = TAG.search(html, at)
            if (end := tag.start() if tag else len(html)) > at:
                text = html[at:end]
                pieces.append(unescape(text) if "&" in text else text)
                linked += len(text) if link else 0
            if not tag:
                break
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                if name == "a":
                    link = False
                elif name in BLOCKS:
                    flush()
                    if skipped:
                        skipped -= 1
                    elif any(labels[i].partition(".")[0] == name for i in open_[1:]):
                        while labels[open_.pop()].partition(".")[0] != name:
                            pass
                continue
            if name in BLOCKS:
                flush()
                while labels[open_[-1]].partition(".")[0] in ENDS.get(name, ()) or labels[open_[-1]].partition(".")[0] == "p":
                    open_.pop()
                if len(open_) >= DEPTH:
                    skipped += name not in VOID
                elif name not in VOID:
                    words = re.findall("[a-z]+", " ".join(map("".join, NAMED.findall(tag[3]))).lower()) if tag[3] else ()
                    labels.append(".".join([name, *dict.fromkeys(words)]))
                    parents.append(open_[-1])
                    open_.append(len(labels) - 1)
            elif name == "a":
                link = True
            elif name == "br":
                pieces.append(" ")
            if name in RAW:
                stop = RAW_END[name].search(html, at)
                at = stop.start() if stop else len(html)
        flush()

    def skeleton(self) -> tuple[str, list[int]]:
        """(tree as text, place of each element in it); repeated elements that look alike share a place."""
        children: list[list[int]] = [[] for _ in self.labels]
        for i, parent in enumerate(self.parents[1:], 1):
            children[parent].append(i)
        keys, inside = [""] * len(self.labels), [[]] * len(self.labels)
        for i in range(len(self.labels) - 1, -1, -1):
            seen: dict[str, int] = {}
            parts, places, size, last, run = [], [(i, 0)], 1, "", 0
            for child in children[i]:
                key = keys[child]
                run = run + 1 if key == last else 1
                last = key
                if key in seen and (run > 3 or key.partition("(")[0].partition(".")[0] in REPEATED):
                    first = seen[key]
                else:
                    first = seen[key] = size
                    parts.append(key)
                    size += key.count("(")
                places += [(node, first + place) for node, place in inside[child]]
            keys[i] = f"{self.labels[i]}({''.join(parts)})"
            inside[i] = places
        return keys[0], [place for _, place in sorted(inside[0])]


class Tree:
    __slots__ = ("label", "kind", "children", "place")

    def __init__(self, label: str, place: int = 0):
        self.label, self.place, self.children = label, place, []
        self.kind = tuple(label.split(".")[:2])

    def __str__(self) -> str:
        return f"{self.label}({''.join(map(str, self.children))})"


def parse(skeleton: str) -> Tree:
    """The tree of a skeleton; places count its elements in order."""
    top = Tree("")
    open_ = [top]
    for place, (label, ends) in enumerate(re.findall(r"([^()]+)\((\)*)", skeleton)):
        tree = Tree(label, place)
        open_[-1].children.append(tree)
        open_.append(tree)
        if ends:
            del open_[-len(ends):]
    return top.children[0]


class Alignment:
    """Simple tree matching: the most pairs of equal elements that keep order and descent."""

    def __init__(self):
        self._scores: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def match(self, a: Tree, b: Tree) -> tuple[int, list[tuple[int, int]]]:
        """(matched elements, matched pairs of children) of two trees whose roots are alike."""
        if (found := self._scores.get((id(a), id(b)))) is not None:
            return found
        rows = [[0] * (len(b.children) + 1)]
        for x in a.children:
            row, above = [0], rows[-1]
            for j, y in enumerate(b.children):
                both = above[j] + self.match(x, y)[0] if x.kind == y.kind else 0
                row.append(max(both, above[j + 1], row[-1]))
            rows.append(row)
        pairs, i, j = [], len(a.children), len(b.children)
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((i, j))
        self._scores[id(a), id(b)] = found = (rows[-1][-1] + 1, pairs[::-1])
        return found

    def merged(self, a: Tree, b: Tree) -> Tree:
        """A tree with the elements of both; matched ones come once."""
        out, i, j = Tree(a.label), 0, 0
        for x, y in [*self.match(a, b)[1], (len(a.children), len(b.children))]:
            out.children += a.children[i:x] + b.children[j:y]
            if x < len(a.children):
                out.children.append(self.merged(a.children[x], b.children[y]))
            i, j = x + 1, y + 1
        return out

    def places(self, a: Tree, b: Tree, out: dict[int, int]) -> dict[int, int]:
        """The place in ``a`` of every place of ``b``; unmatched elements take that of the nearest matched one around them."""
        out[b.place] = a.place
        matched = {j: i for i, j in self.match(a, b)[1]}
        for j, y in enumerate(b.children):
            if j in matched:
                self.places(a.children[matched[j]], y, out)
            else:
                rest = [y]
                while rest:
                    tree = rest.pop()
                    out[tree.place] = a.place
                    rest += tree.children
        return out


def merge_all(skeletons: list[str]) -> str:
    """One tree that all the given trees were aligned with."""
    first, *rest = sorted(skeletons, key=lambda s: (-len(s), s))
    tree = parse(first)
    for skeleton in rest:
        tree = Alignment().merged(tree, parse(skeleton))
    return str(tree)


def places_in(wrapper: str, skeleton: str) -> list[int]:
    """For each place of ``skeleton`` its place in ``wrapper``."""
    found = Alignment().places(parse(wrapper), parse(skeleton), {})
    return [found[i] for i in range(len(found))]
