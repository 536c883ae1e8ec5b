"""Extract the main text of web pages with a recurrent network that labels their blocks.

The network reads a page's blocks in both directions, so it judges each by the whole
page.  A block is given by its tag path and its words, hashed to vectors, and by a few
proportions.  It learns from pages that say by their elements what is article and what
is not.  Those hints are labels only: most pages are learned from with the hints taken
away or exchanged, so that it also reads pages that name things otherwise or not at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.html_blocks import page_blocks
from snapline.llm.lstm import SequenceLabeller
from snapline.llm.words import words
from snapline.sources.tables import read_table

MAIN = ("article", "main", "content", "post", "story", "entry")
BESIDE = ("nav", "menu", "header", "footer", "aside", "sidebar", "notice", "cookie", "banner", "ad", "ads", "advert", "promo",
          "form", "comment", "comments", "related", "share", "subscribe", "breadcrumb", "select", "button", "dialog")
PATH_WIDTH, WORD_WIDTH, NUMBERS = 192, 48, 6
HIDDEN_HINTS = 0.6     # share of the disguised pages that show no hint at all
# Training reads at most this many pages, chosen by a hash of their id.
MOST_PAGES = 400
STEPS, BATCH, RATE = 240, 32, 0.02
LONGEST_TRAINED = 200  # blocks; longer pages are read whole, but not learned from
STRETCHED = 60         # blocks that a page with repeated main blocks has at most
ROUND = 20_000         # blocks labelled together

Block = tuple[str, tuple[tuple[str, ...], ...], int, int]


def _path_words(path: tuple[tuple[str, ...], ...]) -> set[str]:
    """Words of the elements around a block, without those that hold the whole page."""
    return {w for element in path if element[0] not in ("html", "body") for w in element}


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    out = np.zeros(PATH_WIDTH, np.float32)
    for word in _path_words(path):
        out[zlib.crc32(word.encode()) % PATH_WIDTH] = 1
    return out


def _features(blocks: Sequence[Block]) -> np.ndarray:
    if not blocks:
        return np.zeros((0, PATH_WIDTH + WORD_WIDTH + NUMBERS), np.float32)
    found = words(pa.array([b[0] for b in blocks]))
    count = np.diff(found.offsets)
    slot = found.of() * WORD_WIDTH + (found.hashes % np.uint64(WORD_WIDTH)).astype(np.int64)
    sign = np.where(found.hashes >> np.uint64(63), 1.0, -1.0)
    bags = np.bincount(slot, sign, len(blocks) * WORD_WIDTH).reshape(-1, WORD_WIDTH)
    length = np.array([len(b[0]) for b in blocks])
    depth, shared = np.array([(len(b[1]), b[3]) for b in blocks]).T
    numbers = [(depth - shared) / 3, (np.r_[0, depth[:-1]] - shared) / 3, np.log1p(length) / 5, np.log1p(count) / 5, np.array([b[2] for b in blocks]) / length,
               np.array([b[0][-1] in ".!?" for b in blocks])]
    return np.concatenate([np.stack([_path_vector(b[1]) for b in blocks]), bags / np.maximum(np.linalg.norm(bags, axis=1), 1)[:, None],
                           np.stack(numbers, axis=1)], axis=1).astype(np.float32)


@lru_cache(maxsize=50_000)
def _hint(path: tuple[tuple[str, ...], ...]) -> float:
    """1 in an article, 0 beside it, 0.5 where the elements say neither."""
    marks = _path_words(path)
    return 0.0 if marks.intersection(BESIDE) else 1.0 if marks.intersection(MAIN) else 0.5


def _recut(page: list[Block], rng: np.random.Generator) -> list[Block]:
    """The page from some block on, its main blocks repeated, so that neither place nor number tells them."""
    start = rng.integers(len(page) // 2 + 1) * rng.integers(2)
    times = rng.integers(1, max(STRETCHED // len(page), 1) + 1)
    return [b for b in page[start:] for _ in range(times if _hint(b[1]) == 1 else 1)]


def _disguised(page: list[Block], rng: np.random.Generator) -> list[Block]:
    """The page with its hints exchanged for others of their kind, or without them."""
    hidden = rng.random() < HIDDEN_HINTS
    swap = {w: "div" if hidden else str(rng.choice(kind)) for kind in (MAIN, BESIDE) for w in kind}
    return [(text, tuple(tuple(swap.get(w, w) for w in element) for element in path), *numbers) for text, path, *numbers in page]


def _padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = np.array([len(p) for p in pages])
    out = np.zeros((len(pages), length.max(), pages[0].shape[1]), np.float32)
    for row, page in zip(out, pages):
        row[:len(page)] = page
    return out, np.arange(length.max()) < length[:, None]


def train(pages: Sequence[str], steps: int = STEPS, seed: int = 23) -> SequenceLabeller:
    """Learn from the pages that hold both kinds of hints; untrained, it takes every block for main text."""
    rng = np.random.default_rng(seed)
    model = SequenceLabeller(PATH_WIDTH + WORD_WIDTH + NUMBERS)
    known = [(p, np.array([_hint(b[1]) for b in p])) for p in map(page_blocks, pages) if 0 < len(p) <= LONGEST_TRAINED]
    known = [(p, hints) for p, hints in known if 0 in hints and 1 in hints]
    examples = [(_features(p), hints) for p, hints in known]
    for p, _ in known:
        for cut in (p, _recut(p, rng), _recut(p, rng)):
            examples.append((_features(_disguised(cut, rng)), np.array([_hint(b[1]) for b in cut])))
    memory: dict = {}
    for count in range(1, steps + 1 if examples else 1):
        chosen = [examples[i] for i in rng.integers(len(examples), size=BATCH)]
        x, mask = _padded([e[0] for e in chosen])
        hints = _padded([e[1][:, None] for e in chosen])[0][:, :, 0]
        model.step(model.gradients(x, mask, hints, mask & (hints != 0.5)), memory, count, RATE * (1 - count / (steps + 1)))
    return model


def main_texts(model: SequenceLabeller, pages: Sequence[str]) -> list[str]:
    """The main text of each page: its blocks labelled so, joined by line ends."""
    blocks = [page_blocks(page) for page in pages]
    out = [""] * len(pages)
    order = [i for i in sorted(range(len(pages)), key=lambda i: len(blocks[i])) if blocks[i]]
    while order:
        # Pages of like length share a batch; the longest of it bounds its memory.
        size = 1
        while size < len(order) and (size + 1) * len(blocks[order[size]]) <= ROUND:
            size += 1
        batch, order = order[:size], order[size:]
        x, mask = _padded([_features(blocks[i]) for i in batch])
        for i, chances in zip(batch, model.chances(x, mask)):
            out[i] = "\n".join(b[0] for b, chance in zip(blocks[i], chances) if chance >= 0.5)
    return out


def extract_text(pages: DataFrame, most_pages: int = MOST_PAGES, steps: int = STEPS) -> DataFrame:
    """Each row as ``page`` (the input row) with text, the main text of its html.

    ``pages`` holds page_id and html.  A null or empty html has an empty text.  Pages of
    any length are read whole.  Repeated rows give one text each; other columns stay in
    ``page``.
    """
    filled = pages.filter("length(html) > 0").select("page_id", "html")
    chosen = filled.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(most_pages)
    # Only ids are sorted, so the driver gets no more pages than it learns from.
    sample = (filled.join(F.broadcast(chosen), "page_id").groupBy("page_id").agg(F.min("html").alias("html"))
              .orderBy("page_id").collect())
    model = train([row.html for row in sample], steps)

    def read(column: pa.Array) -> pa.Array:
        rows = [html or "" for html in column.to_pylist()]
        return pa.array([text for i in range(0, len(rows), 500) for text in main_texts(model, rows[i:i + 500])], pa.string())

    return pages.select(F.struct("*").alias("page"), F.arrow_udf(read, "string")("html").alias("text"))


def run_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    out = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return out.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
