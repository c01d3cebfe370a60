"""Main text of web pages, by a recurrent labeller of text blocks.

A page is a sequence of leaf blocks.  Each block is read as a vector: its tag path and its words,
both hashed, and its length and share of links.  A bidirectional LSTM runs over all blocks of the
page, so each is judged with the whole page in view, and says whether it belongs to the article.

The labeller is trained on a bounded sample of pages whose markup names the article.  To carry over
to other markup, it also sees the same texts laid out in page skeletons of many kinds, and tag
names are hidden now and then.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import table
from orderlake.llm.words import SPACED, chunks, hashed_words

TRAINING_PAGES = 800
PATH, WORDS, HIDDEN = 96, 32, 24
EPOCHS, BATCH, STEP = 6, 32, 0.01

MARKUP = re.compile(r"<(?:(?P<comment>!--)|[!?]|(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*))")
STOP = re.compile(r">|=\s*([\"'])")  # ends a tag, or begins a quoted value
# Tags whose content is no text of the page.
RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in "script style template noscript iframe svg math textarea select title".split()}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Tags that don't end a block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# How page parts are named, for training: the article and everything else.
ARTICLE = re.compile(r"^(?:article|main|article[-_]?body|post[-_]?(?:body|content)|entry[-_]?content)$")
OTHER = re.compile(r"^(?:nav|aside|footer|header|form|button|menu|dialog)$|comment|sidebar|advert|^ads?$|banner|cookie|notice|promo|related|share|breadcrumb|newsletter|subscri|widget|popup|disclaimer|toolbar")
ARTICLE_PARTS = ["article", "main", "div article-body", "div post-content", "section entry-content", "div content", "div story", "div text", "div"]
OTHER_BEFORE = ["nav", "header", "ul menu", "div navbar", "div breadcrumbs", "div ad", "div banner", "div cookie-notice", "div notice", "div header", "div topbar", "form search"]
OTHER_AFTER = ["footer", "aside", "div sidebar", "div comments", "section comments", "ol comment-list", "div comment", "div related", "div share", "div ad", "form newsletter", "div footer", "div promo", "div disclaimer"]


def markup(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Every piece of markup in order: where it begins and ends, its tag ("" for comments and the like),
    whether it closes the tag, and the tag's attributes.

    The page is read forward once, however broken it is.  A quote that is never closed ends with its
    tag, and a tag without an end takes the rest of the page."""
    last = {quote: page.rfind(quote) for quote in "\"'"}
    at, size = 0, len(page)
    while m := MARKUP.search(page, at):
        if m["comment"]:
            end = page.find("-->", m.end())
            at = end + 3 if end >= 0 else size
            yield m.start(), at, "", False, ""
            continue
        end = m.end()
        while (stop := STOP.search(page, end)) and stop[1] and last[stop[1]] >= stop.end():
            end = page.find(stop[1], stop.end()) + 1
        end = page.find(">", stop.start()) if stop else -1
        at = end + 1 if end >= 0 else size
        tag = (m["tag"] or "").lower()
        rest = page[m.end() : end] if end >= 0 else ""
        if tag in RAW and not m["close"]:
            closed = RAW[tag].search(page, at)
            at, tag = closed.end() if closed else size, ""
        yield m.start(), at, tag, bool(m["close"]), rest


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """Tag path (tags and their class, id and role names), text and share of linked text of every
    block of text in page order."""
    out, path, text, linked, links, at = [], [], [], 0, 0, 0

    def close() -> None:
        nonlocal text, linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append((tuple(name for tag in path for name in tag), joined, min(1.0, linked / len(joined))))
        text, linked = [], 0

    def read(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        linked += len(piece) if links else 0

    for begin, end, tag, closes, rest in markup(page):
        read(page[at:begin])
        at = end
        if tag == "a":
            links = 0 if closes else 1
        if tag == "br":
            text.append(" ")
        if not tag or tag in INLINE:
            continue
        close()
        if closes:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == tag:
                    del path[i:]
                    break
        elif tag not in VOID and not rest.endswith("/"):
            if tag in ("p", "li") and path and path[-1][0] == tag:
                path.pop()
            named = " ".join("".join(x) for x in NAMES.findall(rest)).lower() if "=" in rest else ""
            path.append((tag, *named.split()))
    read(page[at:])
    close()
    return out


@functools.lru_cache(100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH, np.float32)
    for name in path:
        for part in {name, *re.split(r"[-_]", name)}:
            out[zlib.crc32(part.encode("utf-8", "replace")) % PATH] = 1
    return out


def vectors(found: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """What the labeller reads of each block."""
    words, first = hashed_words(pa.array([text for _, text, _ in found], pa.string()), SPACED)
    sizes = np.maximum(np.diff(first), 1)
    slots = np.repeat(np.arange(len(found)), np.diff(first)) * WORDS + (words % np.uint64(WORDS)).astype(np.int64)
    counts = np.bincount(slots, minlength=len(found) * WORDS).reshape(-1, WORDS)
    share = np.array([linked for _, _, linked in found])
    numbers = np.stack([np.log1p(sizes) / 5, share, np.ones(len(found))], 1)
    return np.concatenate([np.array([_path_vector(path) for path, _, _ in found]), counts / sizes[:, None], numbers], 1, dtype=np.float32)


class Labeller:
    """A bidirectional LSTM with one logistic output for each step."""

    def __init__(self, inputs: int = PATH + WORDS + 3, hidden: int = HIDDEN, seed: int = 3):
        draw = np.random.default_rng(seed)
        shape = (2, inputs + hidden, 4 * hidden)
        self.gates = (draw.standard_normal(shape) / np.sqrt(inputs + hidden)).astype(np.float32)
        self.bias = np.zeros((2, 4 * hidden), np.float32)
        self.bias[:, hidden : 2 * hidden] = 1  # remember at first
        self.out = (draw.standard_normal(2 * hidden + 1) / np.sqrt(2 * hidden)).astype(np.float32)
        self.hidden = hidden

    def _run(self, x: np.ndarray, mask: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States of one direction over (page, step, input); masked steps change nothing."""
        pages, steps, _ = x.shape
        n = self.hidden
        h = c = np.zeros((pages, n), np.float32)
        states, kept = np.zeros((pages, steps, n), np.float32), []
        read = x @ self.gates[way][: x.shape[2]] + self.bias[way]
        for t in range(steps) if way == 0 else reversed(range(steps)):
            z = read[:, t] + h @ self.gates[way][x.shape[2] :]
            gate = 1 / (1 + np.exp(-np.clip(z[:, : 3 * n], -30, 30)))
            new = np.tanh(z[:, 3 * n :])
            on = mask[:, t, None]
            after = gate[:, n : 2 * n] * c + gate[:, :n] * new
            bent = np.tanh(after)
            kept.append((t, h, c, gate, new, bent, on))
            c = np.where(on, after, c)
            h = np.where(on, gate[:, 2 * n :] * bent, h)
            states[:, t] = h
        return states, kept

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Chance of each block to belong to the article."""
        both = np.concatenate([self._run(x, mask, way)[0] for way in (0, 1)], 2)
        return 1 / (1 + np.exp(-np.clip(both @ self.out[:-1] + self.out[-1], -30, 30)))

    def slopes(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss for gates, bias and out."""
        n, inputs = self.hidden, x.shape[2]
        runs = [self._run(x, mask, way) for way in (0, 1)]
        both = np.concatenate([states for states, _ in runs], 2)
        chance = 1 / (1 + np.exp(-np.clip(both @ self.out[:-1] + self.out[-1], -30, 30)))
        error = (chance - label) * mask / mask.sum()
        gates, bias = np.zeros_like(self.gates), np.zeros_like(self.bias)
        out = np.r_[np.einsum("pt,ptn->n", error, both), error.sum()]
        for way, (_, kept) in enumerate(runs):
            above = error[:, :, None] * self.out[way * n : way * n + n]
            dh = dc = np.zeros((len(x), n), np.float32)
            for t, h, c, gate, new, bent, on in reversed(kept):
                dh = dh + above[:, t]
                carry = gate[:, 2 * n :] * (1 - bent**2) * dh + dc
                dz = np.concatenate([carry * new, carry * c, dh * bent], 1) * gate * (1 - gate)
                dz = np.concatenate([dz, carry * gate[:, :n] * (1 - new**2)], 1) * on
                gates[way][:inputs] += x[:, t].T @ dz
                gates[way][inputs:] += h.T @ dz
                bias[way] += dz.sum(0)
                dh = np.where(on, dz @ self.gates[way][inputs:].T, dh)
                dc = np.where(on, carry * gate[:, n : 2 * n], dc)
        return [gates, bias, out]

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]]) -> Labeller:
        """Adam over batches of (vectors, labels) of whole pages."""
        draw, weights = np.random.default_rng(4), [self.gates, self.bias, self.out]
        mean, square, n = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(EPOCHS):
            order = draw.permutation(len(pages))
            for rows in np.array_split(order, max(1, len(pages) // BATCH)):
                n += 1
                x, mask = padded([pages[i][0] for i in rows])
                label = np.zeros(mask.shape, np.float32)
                for row, i in enumerate(rows):
                    label[row, : len(pages[i][1])] = pages[i][1]
                for w, m, v, slope in zip(weights, mean, square, self.slopes(x, mask, label)):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope**2 - v)
                    w -= STEP * m / (1 - 0.9**n) / (np.sqrt(v / (1 - 0.999**n)) + 1e-8)
        return self


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different lengths as one array, and which of its steps are real."""
    steps = max(len(page) for page in pages)
    x, mask = np.zeros((len(pages), steps, pages[0].shape[1]), np.float32), np.zeros((len(pages), steps), bool)
    for row, page in enumerate(pages):
        x[row, : len(page)], mask[row, : len(page)] = page, True
    return x, mask


def in_article(path: tuple[str, ...]) -> bool:
    """Whether the markup says that a block belongs to the article."""
    named = [i for i, name in enumerate(path) if ARTICLE.search(name)]
    return bool(named) and not any(OTHER.search(name) for name in path[named[0] :])


def examples(pages: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Vectors and labels of the pages, as they are, with names hidden, and laid out anew."""
    draw, out = np.random.default_rng(6), []
    found = [b for b in (blocks(page) for page in pages) if any(in_article(path) for path, _, _ in b)]
    other_texts = [text for page in found for path, text, _ in page if not in_article(path)] or ["Home"]
    add = lambda page, labels: out.append((vectors(page), np.array(labels, np.float32)))
    pick = lambda names: names[draw.integers(len(names))]
    for page in found:
        labels = [in_article(path) for path, _, _ in page]
        add(page, labels)
        hidden = {name for path, _, _ in page for name in path if draw.random() < 0.3}
        add([(tuple("div" if name in hidden else name for name in path), text, linked) for path, text, linked in page], labels)
        article = [(path, text, linked) for (path, text, linked), label in zip(page, labels) if label]
        part, new = tuple(pick(ARTICLE_PARTS).split()), []
        sides = []
        for names in (OTHER_BEFORE, OTHER_AFTER):
            side = []
            for _ in range(draw.integers(1, 4)):
                name, long = tuple(pick(names).split()), draw.random() < 0.4
                for _ in range(draw.integers(1, 7)):
                    text = pick(article)[1] if long else pick(other_texts)
                    side.append((("html", "body", *name, pick(["p", "li", "div", "span"])), text, float(not long and draw.random() < 0.6)))
            sides.append(side)
        new = [(("html", "body", *part, path[-1] if path else "p"), text, linked) for path, text, linked in article]
        add(sides[0] + new + sides[1], [0] * len(sides[0]) + [1] * len(new) + [0] * len(sides[1]))
    return out


def trained(pages: DataFrame) -> Labeller:
    """A labeller fitted on TRAINING_PAGES different pages at most, chosen by hash."""
    drawn = pages.where("html is not null").select("html", F.xxhash64("html").alias("draw"))
    chosen = [row.draw for row in drawn.select("draw").distinct().orderBy("draw").limit(TRAINING_PAGES).collect()]
    # only the chosen pages are gathered, each once
    sample = drawn.where(F.col("draw") <= max(chosen, default=0)).groupBy("draw").agg(F.first("html").alias("html"))
    found = examples([row.html for row in sorted(sample.collect(), key=lambda row: row.draw)])
    return Labeller().fit(found) if found else Labeller()


def main_texts(pages: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """One row per row of `pages` (page_id, url, html): page_id, url, the article's text and its
    length n_chars.

    A block's character references are decoded and its white space becomes single spaces; blocks
    are joined by line ends in page order.  An empty or null page has an empty text, and so has one
    without any article.  Repeated rows get a row each; other columns are ignored.  Without a given
    labeller one is trained on these pages; if their markup names no article, nothing is learnt and
    the labels are of no use.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller or trained(pages))

    def extract(batches):
        for batch in chunks(batches, "html", 2 << 20):
            found = [blocks(page or "") for page in batch.column("html").to_pylist()]
            texts = [""] * len(found)
            ends = np.cumsum([len(page) for page in found])
            read = vectors([block for page in found for block in page]) if ends[-1] else None
            # pages of like length share a step
            order = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i]))
            while order:
                rows = order[-max(1, min(256, 20_000 // len(found[order[-1]]))) :]
                del order[-len(rows) :]
                chances = shared.value.chances(*padded([read[ends[i] - len(found[i]) : ends[i]] for i in rows]))
                for i, chance in zip(rows, chances):
                    texts[i] = "\n".join(text for (_, text, _), p in zip(found[i], chance) if p >= 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(table(spark, folder, "pages"))
