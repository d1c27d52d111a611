"""Main text of web pages by boosted trees over the features of DOM nodes.

The trees learn from pages whose mark-up names its parts (an `article`, a `nav`, a block of
class `comments`) and from made-up layouts, with some of the names taken away, so that density, depth
and siblings decide where names are missing.  A page is then decoded as a whole: a node stays only if
its parent stays, and the choice with the largest total evidence wins.
"""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnedflow.llm.boosting import Trees, boosted
from earnedflow.llm.tables import read

#: Pages of the table that are used for training, at most.
MOST_PAGES = 1000

#: Elements that start a block of text, by kind.
KINDS = {
    "root": 0, "html": 1, "body": 1, "main": 2, "article": 2, "nav": 3, "header": 4, "footer": 5, "aside": 6, "form": 7,
    "fieldset": 7, "head": 8, "div": 9, "section": 9, "center": 9, "ul": 10, "ol": 10, "dl": 10, "menu": 10, "li": 11, "dt": 11,
    "dd": 11, "p": 12, "blockquote": 12, "pre": 12, "address": 12, "h1": 16, "h2": 13, "h3": 13, "h4": 13, "h5": 13, "h6": 13,
    "table": 14, "tbody": 14, "thead": 14, "tfoot": 14, "tr": 14, "td": 14, "th": 14, "caption": 14, "figure": 15,
    "figcaption": 15, "details": 9, "summary": 12, "dialog": 6, "hgroup": 13, "button": 7, "select": 7, "option": 7, "label": 7,
}
HIDDEN = ("script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object")
#: A new element of the first group ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
#: Words in class, id and role attributes that name a part of a page.
MAIN_WORDS = frozenset("article main content post entry story body text prose".split())
OTHER_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    dialog disqus footer form header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
OTHER_KINDS = frozenset((3, 4, 5, 6, 7, 8))

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[^<]++|<""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


class Page:
    """The block elements of a page in order of appearance, and its blocks of text."""

    def __init__(self, source: str):
        self.parent, self.kind, self.main, self.other = [-1], [0], [0], [0]
        self.blocks: list[tuple[int, str, int]] = []  # node, text, characters in links
        stack, names, parts, links, in_link, at = [0], ["root"], [], 0, False, 0

        def end_block():
            nonlocal links
            if parts:
                text = " ".join(html.unescape("".join(parts)).split())
                if text:
                    self.blocks.append((stack[-1], text, min(links, len(text))))
                parts.clear()
                links = 0

        while m := _TOKEN.match(source, at):
            at = m.end()
            tag = m[2]
            if tag is None:
                if m[0][0] != "<" or m[0] == "<":
                    parts.append(m[0])
                    links += len(m[0]) * in_link
                continue
            tag, closing = tag.lower(), m[1]
            if tag in KINDS:
                end_block()
                if closing:
                    if tag in names:
                        keep = len(names) - 1 - names[::-1].index(tag)
                        del stack[keep:], names[keep:]
                    continue
                if names[-1] == "p" and tag not in ("button", "label", "select", "option"):
                    stack.pop(), names.pop()
                while names[-1] in ENDS.get(tag, ()):
                    stack.pop(), names.pop()
                words = set()
                if m[3]:
                    words = {w for x in _NAMES.findall(m[3]) for w in re.split(r"[^a-z]+", x.lower())}
                self.parent.append(stack[-1])
                self.kind.append(KINDS[tag])
                self.main.append(len(words & MAIN_WORDS))
                self.other.append(len(words & OTHER_WORDS))
                stack.append(len(self.parent) - 1)
                names.append(tag)
            elif tag == "a":
                in_link = not closing
            elif tag == "br" or tag == "hr":
                parts.append(" ")
            elif tag in HIDDEN and not closing and not m[3].endswith("/"):
                close = re.compile(f"</{tag}\\b[^>]*>", re.IGNORECASE).search(source, at)
                at = close.end() if close else len(source)
        end_block()

    def features(self) -> np.ndarray:
        """One row of small numbers for each node: kind and names of the node and its parent, depth, how much text its
        subtree has and how dense it is, and what its siblings are like."""
        n = len(self.parent)
        chars, links, blocks, nodes, stops = ([0] * n for _ in range(5))
        for node, text, linked in self.blocks:
            chars[node] += len(text)
            links[node] += linked
            blocks[node] += 1
            stops[node] += text.count(".") + text.count(",")
        depth, children, alike = [0] * n, [0] * n, {}
        for i in range(1, n):
            depth[i] = depth[self.parent[i]] + 1
            children[self.parent[i]] += 1
            key = self.parent[i], self.kind[i]
            alike[key] = alike.get(key, 0) + 1
        place, seen = [0] * n, [0] * n
        for i in range(1, n):
            place[i] = seen[self.parent[i]]
            seen[self.parent[i]] += 1
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            chars[p] += chars[i]
            links[p] += links[i]
            blocks[p] += blocks[i]
            stops[p] += stops[i]
            nodes[p] += nodes[i] + 1
        parent = np.maximum(self.parent, 0)
        kind, main, other, size = (np.array(x) for x in (self.kind, self.main, self.other, chars))
        share = lambda a, b: np.minimum(15, 15 * np.array(a) // np.maximum(1, b))
        log = lambda x: np.minimum(15, np.log2(np.asarray(x) + 1).astype(np.int64))
        return np.stack([
            kind, kind[parent], np.minimum(main, 3), np.minimum(other, 3), np.minimum(main[parent], 3), np.minimum(other[parent], 3),
            np.minimum(depth, 15), log(size), share(links, size), log(size // np.maximum(1, blocks)), log(nodes),
            np.minimum(15, 300 * np.array(stops) // np.maximum(1, size)), share(size, size[0]), share(size, size[parent]),
            log([alike.get((p, k), 0) for p, k in zip(self.parent, self.kind)]),
            share(np.array(place), np.array(children)[parent]),
        ], axis=1)

    def named_parts(self) -> np.ndarray | None:
        """For each node whether it holds main text, as far as names tell; None if no part is named as main."""
        inside, out = [False] * len(self.parent), [False] * len(self.parent)
        for i in range(1, len(self.parent)):
            out[i] = out[self.parent[i]] or self.kind[i] in OTHER_KINDS or self.other[i] > 0
            inside[i] = inside[self.parent[i]] or self.kind[i] == 2 or self.main[i] > 0
        holds = [False] * len(self.parent)
        for node, _, _ in self.blocks:
            holds[node] = holds[node] or inside[node] and not out[node]
        for i in range(len(self.parent) - 1, 0, -1):
            holds[self.parent[i]] = holds[self.parent[i]] or holds[i]
        return np.array(holds) if holds[0] else None

    def decoded(self, evidence: np.ndarray) -> str:
        """The text of the nodes that stay: the choice of most evidence in which every node's parent stays too."""
        gain = evidence.tolist()
        for i in range(len(gain) - 1, 0, -1):
            if gain[i] > 0:
                gain[self.parent[i]] += gain[i]
        stays = [True] * len(gain)
        for i in range(1, len(gain)):
            stays[i] = stays[self.parent[i]] and gain[i] > 0
        return "\n\n".join(text for node, text, _ in self.blocks if stays[node])


def made_up_layouts(n: int = 300, seed: int = 0) -> list[str]:
    """Pages of random words in common layouts, with every part named."""
    draw = random.Random(seed)
    words = lambda a, b: " ".join("".join(draw.choices("aeinorst", k=draw.randint(1, 9))) for _ in range(draw.randint(a, b)))
    prose = lambda: ", ".join(words(3, 12) for _ in range(draw.randint(1, 12))) + "."
    links = lambda: "".join(f"<li><a href='#'>{words(1, 3)}</a></li>" for _ in range(draw.randint(2, 9)))
    part = lambda tag, names, body: draw.choice(
        [f"<{tag}>{body}</{tag}>"] * (tag != "div") + [f"<div class='{draw.choice(names)}'>{body}</div>"])
    some = lambda chance, x: x() if draw.random() < chance else ""

    def page():
        ad = lambda: part("div", ["ad", "advert", "promo", "sponsored"], draw.choice([prose, lambda: words(2, 15)])())
        side = lambda: part("aside", ["sidebar", "related", "widget"], f"<h3>{words(1, 3)}</h3><ul>{links()}</ul>" + some(.5, lambda: f"<p>{prose()}</p>"))
        notice = lambda: part("div", ["cookie", "notice", "newsletter", "banner"], f"<p>{prose()}</p>")
        form = lambda: f"<form><label>{words(1, 3)}</label><p>{words(2, 9)}</p><button>{words(1, 2)}</button></form>"
        talk = lambda: part("div", ["comments", "replies"], "".join(f"<div class='comment'><p>{prose()}</p></div>" for _ in range(draw.randint(1, 6))))
        cells = lambda tag, n: "<tr>" + "".join(f"<{tag}>{draw.choice([words(1, 4), draw.randint(1, 9999)])}</{tag}>" for _ in range(n)) + "</tr>"

        def table():
            width, rows = draw.randint(2, 5), draw.randint(1, 8)
            head, lines = some(.7, lambda: cells("th", width)), "".join(cells("td", width) for _ in range(rows))
            return "<table>" + draw.choice([head + lines, f"<thead>{head}</thead><tbody>{lines}</tbody>"]) + "</table>"

        body = f"<h1>{words(2, 9)}</h1>" + "".join(
            draw.choice([f"<p>{prose()}</p>"] * 8 + [f"<h2>{words(1, 6)}</h2>", f"<ul><li>{prose()}</li><li>{words(2, 9)}</li></ul>",
                         f"<blockquote>{prose()}</blockquote>", table()]) + some(.05, ad) for _ in range(draw.randint(1, 15)))
        main = part(draw.choice(["article", "main"]), ["content", "post", "article", "entry"], body + some(.2, talk) + some(.1, form))
        middle = some(.3, side) + main + some(.3, side) + some(.3, talk)
        if draw.random() < .5:
            middle = f"<div>{middle}</div>"
        top = some(.5, lambda: part("header", ["header", "masthead"], f"<p>{words(1, 6)}</p>"))
        menu = some(.8, lambda: part("nav", ["menu", "navbar"], f"<ul>{links()}</ul>"))
        foot = some(.8, lambda: part("footer", ["footer"], draw.choice([prose, lambda: f"<p>{words(2, 9)}</p>"])()))
        return f"<html><body>{top}{menu}{some(.3, notice)}{some(.4, ad)}{middle}{some(.2, form)}{foot}</body></html>"

    return [page() for _ in range(n)]


def trained(sources: list[str], seed: int = 0) -> Trees:
    """Trees learned from those of the pages that name their main part."""
    draw, rows, labels = random.Random(seed), [], []
    for source in sources:
        page = Page(source)
        named = page.named_parts()
        if named is None:
            continue
        for forget in (0.0, 0.5, 1.0):
            for i in range(1, len(page.parent)):
                if draw.random() < forget:  # as if the part were a plain block without a name
                    page.main[i] = page.other[i] = 0
                    page.kind[i] = 9 if page.kind[i] in (2, 3, 4, 5, 6) else page.kind[i]
            rows.append(page.features())
            labels.append(named)
    return boosted(np.concatenate(rows), np.concatenate(labels).astype(float))


def main_texts(pages: DataFrame, model: Trees) -> DataFrame:
    """One row per page: page_id, url, text and n_chars; a null or blank page has an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(source: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(source), 200):
            parsed = [Page(x) for x in source.iloc[start:start + 200]]
            evidence = shared.value.evidence(np.concatenate([p.features() for p in parsed]))
            cuts = np.cumsum([len(p.parent) for p in parsed])[:-1]
            out += [p.decoded(e) for p, e in zip(parsed, np.split(evidence, cuts))]
        return pd.Series(out, dtype=object)

    text = extract(F.coalesce("html", F.lit("")))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """`main_texts` of the whole `pages` table; the trees learn from some of its pages and the made-up layouts."""
    pages = read(spark, folder, "pages")
    draw = F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) / float(1 << 40)
    sample = pages.filter(draw < MOST_PAGES / max(1, pages.count())).select("html").filter("html is not null").limit(2 * MOST_PAGES)
    return main_texts(pages, trained([r.html for r in sample.toLocalIterator()] + made_up_layouts()))
