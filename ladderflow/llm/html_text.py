"""Extracts the main text of web pages with a recurrent block labeller.

A page is cut into blocks, the texts between tags that start a new line. Each block
becomes a vector: its path of open tags with their class and id words, its hashed
words, and how long and how linked it is. A bidirectional LSTM reads the blocks of
the whole page in order and labels each as main text or not.

The network is small and runs in numpy. It is trained on the Spark driver, on pages
laid out at random from known parts: articles, menus, notices, adverts, forms,
comments and so on, in the many ways that pages mark them up. Their texts come
from a sample of the pages at hand, so no labelled pages are needed.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_PAGES, LAYOUTS, STEPS, HIDDEN = 100, 800, 400, 16
PATH_SIZE, WORD_SIZE = 384, 24
BATCH_BLOCKS = 20_000
TAG = re.compile(r"""<!--|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+)>|<[!?][^<>]*>""")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements without readable text, those that end no line, and those that never hold anything.
SILENT = {"script", "style", "title", "noscript", "template", "textarea", "iframe", "svg"}
SILENT_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I | re.A) for tag in SILENT}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())

# Elements that end an open paragraph, and those that hold content of their own.
PARTING = set("""address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
                 header hgroup hr li listing main menu nav ol p plaintext pre search section summary table ul xmp""".split())
HOLDING = set("button caption object table td th".split())
ROWS = set("caption colgroup td th tr".split())
GROUPS = set("tbody tfoot thead".split())
# End tags may be left out: an opening tag ends those open elements (first set) that are not outside of an element of the second set.
ENDS = {tag: ({"p"}, HOLDING) for tag in PARTING}
ENDS |= {tag: (same, (PARTING | HOLDING | GROUPS | {"tr", "select"}) - {"address", "div", "p"} - same)
         for same in ({"li"}, {"dt", "dd"}) for tag in same}
ENDS |= {"td": (ROWS - {"tr"}, {"table"}), "th": (ROWS - {"tr"}, {"table"}), "tr": (ROWS, {"table"})}
ENDS |= {tag: (ROWS | GROUPS, {"table"}) for tag in GROUPS}
ENDS |= {"option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"})}

# Ways to mark up the main text, and everything else a page holds.
MAIN = ["<article>", "<main>", '<div class="content">', '<div id="main-content">', '<div class="post">', '<div class="article-body">',
        '<section class="entry">', '<div class="story">', "<main><article>"]
OTHER = ["<nav>", '<ul class="menu">', "<header>", '<div class="header">', '<div id="navigation">', "<footer>", '<div class="footer">', "<aside>",
         '<div class="sidebar">', '<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">',
         '<div class="sponsored">', '<div class="promo">', '<div class="cookie-notice">', '<div class="notice">', '<div class="banner">',
         '<div class="popup">', "<form>", '<div class="newsletter">', '<section class="comments">', '<div id="comments">', '<ol class="comment-list">',
         '<div class="comment">', '<div class="related">', '<div class="share">', '<div class="breadcrumb">']


class Place(NamedTuple):
    """An open element. Those around it are shared, so that deep pages don't copy long paths."""

    tag: str
    names: tuple[str, ...]
    outer: Place | None
    hashed: int  # a bit for each word of the path


def place(tag: str, names: tuple[str, ...], outer: Place | None) -> Place:
    hashed = outer.hashed if outer else 0
    for word in () if tag in INLINE else (tag, *names):
        hashed |= 1 << zlib.crc32(word.encode()) % PATH_SIZE
    return Place(tag, names, outer, hashed)


def path_words(inner: Place | None) -> list[str]:
    """Tags, classes and ids of the elements around a block, from the outermost on."""
    out: list[str] = []
    while inner:
        out += [] if inner.tag in INLINE else [*inner.names[::-1], inner.tag]
        inner = inner.outer
    return out[::-1]


def blocks(page: str | None) -> list[tuple[Place | None, str, float]]:
    """(innermost element, text, share of it in links) of every block with text, in page order."""
    page = page or ""
    path: list[Place] = []
    places: defaultdict[str, list[int]] = defaultdict(list)  # where in the path each tag is open
    out, parts, linked, at = [], [], 0, 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(raw)
            linked += len(raw) * bool(places["a"])

    def end() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((path[-1] if path else None, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def leave(tags: set[str], within: set[str] | frozenset = frozenset()) -> None:
        """Close the innermost open element of each tag inside the innermost of ``within``, and all that is open in them."""
        inner = [places[tag][-1] for tag in tags if places[tag]]
        if inner and within:
            edge = max((places[tag][-1] for tag in within if places[tag]), default=-1)
            inner = [at for at in inner if at > edge]
        if inner:
            for left in path[min(inner) :]:
                places[left.tag].pop()
            del path[min(inner) :]

    while found := TAG.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if found[0] == "<!--":
            close = page.find("-->", at)
            at = len(page) if close < 0 else close + 3
        elif tag in SILENT and not found[1] and not (tag == "svg" and found[3].endswith("/")):
            close = SILENT_END[tag].search(page, at)
            at = close.start() if close else len(page)
        elif tag:
            if tag not in INLINE:
                end()
            elif tag == "br":
                add(" ")
            if found[1]:
                leave({tag})
            elif tag in ENDS:
                if tag in ("li", "dt", "dd"):
                    leave({"p"}, HOLDING)
                leave(*ENDS[tag])
            if not found[1] and tag not in EMPTY and not found[3].endswith("/"):
                names = " ".join("".join(m) for m in NAMES.findall(found[3])).lower()
                places[tag].append(len(path))
                path.append(place(tag, tuple(re.findall(r"[a-z]+", names)), path[-1] if path else None))
    add(page[at:])
    end()
    return out


def _vectors(found: list[tuple[Place | None, str, float]]) -> np.ndarray:
    out = np.zeros((len(found), PATH_SIZE + WORD_SIZE + 4))
    for row, (inner, text, linked) in zip(out, found, strict=True):
        words = text.encode("utf-8", "surrogatepass").split()
        hashed = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_SIZE
        if inner:
            row[:PATH_SIZE] = np.unpackbits(np.frombuffer(inner.hashed.to_bytes(PATH_SIZE // 8, "little"), np.uint8), bitorder="little")
        row[PATH_SIZE:-4] = np.bincount(hashed, minlength=WORD_SIZE) / max(1, len(words))
        row[-4:] = np.log1p(len(words)) / 4, linked, text[-1] in ".!?", 1
    return out


class Labeller:
    """Bidirectional LSTM over padded pages (time, page, feature), with its gradients."""

    def __init__(self, seed: int = 0) -> None:
        rng, width = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + 4
        self.weights = [rng.normal(size=s) * 0.1 for s in ((2, width, 4 * HIDDEN), (2, HIDDEN, 4 * HIDDEN), (2 * HIDDEN + 1,))]

    def _read(self, x: np.ndarray, inside: np.ndarray, side: int) -> tuple[np.ndarray, list]:
        """Hidden states of one direction; padding leaves the state as it is."""
        gates_in = x @ self.weights[0][side]
        h = c = np.zeros((x.shape[1], HIDDEN))
        out, kept = np.zeros((*x.shape[:2], HIDDEN)), []
        for t in range(len(x))[:: 1 - 2 * side]:
            z = gates_in[t] + h @ self.weights[1][side]
            i, f, o = (1 / (1 + np.exp(-z[:, k * HIDDEN : (k + 1) * HIDDEN])) for k in range(3))
            g, m = np.tanh(z[:, 3 * HIDDEN :]), inside[t][:, None]
            new = f * c + i * g
            tanh = np.tanh(new)
            kept.append((t, i, f, o, g, m, c, h, tanh))
            c, h = np.where(m, new, c), np.where(m, o * tanh, h)
            out[t] = h
        return out, kept

    def run(self, x: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probability that each block is main text."""
        (ahead, a), (back, b) = (self._read(x, inside, side) for side in (0, 1))
        both = np.concatenate([ahead, back, np.ones((*x.shape[:2], 1))], axis=2)
        return 1 / (1 + np.exp(-np.clip(both @ self.weights[2], -30, 30))), (both, a, b)

    def gradients(self, x: np.ndarray, inside: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        p, (both, *kept) = self.run(x, inside)
        error = (p - wanted) * inside / inside.sum()
        out = [np.zeros_like(w) for w in self.weights]
        out[2] = np.einsum("tb,tbh->h", error, both)
        for side in (0, 1):
            from_label = error[..., None] * self.weights[2][side * HIDDEN : (side + 1) * HIDDEN]
            dh = dc = np.zeros((x.shape[1], HIDDEN))
            for t, i, f, o, g, m, c, h, tanh in reversed(kept[side]):
                dh = dh + from_label[t]
                inner = dc + dh * o * (1 - tanh**2)
                dz = m * np.hstack([inner * g * i * (1 - i), inner * c * f * (1 - f), dh * tanh * o * (1 - o), inner * i * (1 - g**2)])
                out[0][side] += x[t].T @ dz
                out[1][side] += h.T @ dz
                dh, dc = np.where(m, dz @ self.weights[1][side].T, dh), np.where(m, inner * f, dc)
        return out

    def label(self, pages: list[list]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text. Pages of like length are read together."""
        out = [np.zeros(0, bool)] * len(pages)
        order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if pages[i]]
        while order:
            take = max(1, min(len(order), BATCH_BLOCKS // len(pages[order[-1]])))
            group, order = order[-take:], order[:-take]
            p, _ = self.run(*_padded([_vectors(pages[i]) for i in group]))
            for k, i in enumerate(group):
                out[i] = p[: len(pages[i]), k] >= 0.5
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.stack([np.pad(p, ((0, longest - len(p)), (0, 0))) for p in pages], axis=1)
    return x, np.arange(longest)[:, None] < np.array([len(p) for p in pages])


def layout(rng: np.random.Generator, texts: list[str]) -> tuple[str, list[bool]]:
    """A page of random parts, and for each of its blocks whether it is main text."""
    wanted: list[bool] = []

    def text(most: int) -> str:
        words = texts[rng.integers(len(texts))].split()
        begin = rng.integers(len(words))
        return html.escape(" ".join(words[begin : begin + rng.integers(1, most + 1)]))

    def part(opening: str, main: bool) -> str:
        out = opening
        for k in range(rng.integers(1, 12 if main else 7)):
            if main and k and rng.random() < 0.2:
                out += part(OTHER[rng.integers(len(OTHER))], False)
            if main and k and rng.random() < 0.08:
                items = rng.integers(2, 8)
                out += f"<ul>{''.join(f'<li><a href=x>{text(12)}</a></li>' for _ in range(items))}</ul>"
                wanted.extend([True] * items)
            kind = rng.choice(["p", "p", "p", "h2", "li", "blockquote"]) if main and k else "h1" if main else rng.choice(["li", "p", "a", "", "div"])
            said = text(150 if main and kind == "p" and rng.random() < 0.8 else 60 if "comment" in opening or rng.random() < 0.1 else 12)
            said = f'<a href="#">{said}</a>' if not main and rng.random() < 0.5 else f"<b>{said}" if main and rng.random() < 0.1 else said
            out += f"<{kind}>{said}</{kind}>" if kind not in ("", "a") else f"<div>{said}</div>" if k else said + "<hr>"
            wanted.append(main)
        return out + "".join(f"</{tag}>" for tag in re.findall(r"<(\w+)", opening)[::-1])

    def others(most: int) -> str:
        return "".join(part(OTHER[rng.integers(len(OTHER))], False) for _ in range(rng.integers(most + 1)))

    page = others(4) + (part(MAIN[rng.integers(len(MAIN))], True) if rng.random() < 0.97 else "") + others(4)
    page = f'<div class="page">{page}</div>' if rng.random() < 0.3 else page
    return (f"<html><body>{page}</body></html>" if rng.random() < 0.8 else page), wanted


def train(pages: list[str], seed: int = 0) -> Labeller:
    """Train on layouts filled with texts of ``pages`` (plain words where they have none)."""
    rng, model = np.random.default_rng(seed), Labeller(seed)
    texts = [text for page in pages for _, text, _ in blocks(page)] or ["some words of text."]
    made = []
    while len(made) < LAYOUTS:
        page, wanted = layout(rng, texts)
        found = blocks(page)
        if found and len(found) == len(wanted):
            made.append((_vectors(found), np.array(wanted, float)))
    mean, square = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        some = [made[i] for i in rng.integers(len(made), size=32)]
        x, inside = _padded([v for v, _ in some])
        wanted = _padded([y[:, None] for _, y in some])[0][..., 0]
        for w, g, m, s in zip(model.weights, model.gradients(x, inside, wanted), mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def extract(pages: DataFrame, model: Labeller, source: str = "html") -> DataFrame:
    """``pages`` with a column text: the main text's blocks, a line each; empty if there is none.

    A null page is an empty one. Rows that repeat get equal texts. An existing
    column text is replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def main_text(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            found = [blocks(page) for page in part]
            yield pd.Series(["\n".join(b[1] for b, keep in zip(page, kept, strict=True) if keep)
                             for page, kept in zip(found, sent.value.label(found), strict=True)], dtype=object)

    return pages.withColumn("text", main_text(F.col(source)))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page; the model takes its words from ``SAMPLE_PAGES`` pages."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    held = pages.where("html IS NOT NULL AND page_id IS NOT NULL")
    # The ids are chosen first, so that only the chosen pages travel.
    ids = [r.page_id for r in held.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES).collect()]
    some = held.where(F.col("page_id").isin(ids)).groupBy("page_id").agg(F.min("html").alias("html")).orderBy("page_id").collect()
    return extract(pages, train([r.html for r in some])).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
