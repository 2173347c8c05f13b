"""Finding benchmark items inside documents, with small edits allowed.

An item may differ by a budget of edits. Cut into one piece more than that, at least
one piece must be intact wherever the item occurs. So exact piece hits, found for all
pieces at once by one automaton, name every place to verify, and Myers' bit-parallel
distance decides.

The benchmark is the stated query set: it is read in blocks of bounded size, each
sent to all tasks and run against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcast.llm.batches import row_slices

CHARS_PER_EDIT = 16
SHORT_ITEM_CHARS = 24      # below this an item must occur unchanged and as whole words
BLOCK_CHARS = 500_000

_BLANKS = re.compile(r"\s")


def plain(text: str) -> str:
    """Small letters and plain blanks, one character for each of ``text``."""
    text = _BLANKS.sub(" ", text)
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(
        c.lower() if len(c.lower()) == 1 else c for c in text)


def best_end(pattern: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """Smallest edit distance of ``pattern`` to a part of ``text``, and where that ends.

    All of a column's differences are bits of two integers. ``anchored`` makes the part
    begin at the start of ``text``. Of equal distances the first end counts.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    plus, minus, distance = full, 0, size
    best, end = size, 0
    for i, c in enumerate(text, 1):
        equal = places.get(c, 0)
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        right, left = minus | ~(across | plus) & full, plus & across
        distance += bool(right & top) - bool(left & top)
        right = (right << 1 | anchored) & full
        left = left << 1 & full
        plus, minus = left | ~(down | right) & full, right & down
        if distance < best:
            best, end = distance, i
    return best, end


class LeakFinder:
    """Finds a block of items, given as (id, text), in texts."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int = CHARS_PER_EDIT):
        pieces: dict[str, list[tuple[int, int]]] = {}
        self.items = items
        self.budgets = [len(text) // chars_per_edit if len(text) >= SHORT_ITEM_CHARS else 0 for _, text in items]
        for n, ((_, text), budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, start))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of each occurrence, in order of the text."""
        if not self.items:
            return []
        text = plain(text)
        found, verified = set(), {}
        for last, (length, places) in self._pieces.iter(text):
            for n, offset in places:
                start = last + 1 - length - offset
                budget = self.budgets[n]
                if length < SHORT_ITEM_CHARS and length == len(self.items[n][1]) and (
                        text[max(start - 1, 0):start].isalnum() or text[last + 1:last + 2].isalnum()):
                    continue
                # hits on one diagonal, give or take the budget, are one place
                slot = start // (budget + 1)
                if (n, slot) in verified:
                    continue
                verified[n, slot] = True
                pattern = self.items[n][1]
                low = max(0, start - 2 * budget)
                window = text[low:start + len(pattern) + 2 * budget + 1]
                edits, end = best_end(pattern, window)
                if edits > budget:
                    continue
                _, size = best_end(pattern[::-1], window[:end][::-1], anchored=True)
                found.add((self.items[n][0], low + end - size, low + end, edits))
        return sorted(found, key=lambda x: (x[1], x[2], x[0]))


@lru_cache(maxsize=2)
def finder_of(items: tuple[tuple[int, str], ...], chars_per_edit: int) -> LeakFinder:
    """One finder per worker process and block."""
    return LeakFinder(list(items), chars_per_edit)


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str,
                block_chars: int = BLOCK_CHARS) -> Iterator[tuple[tuple[int, str], ...]]:
    """Plain texts of the items, in blocks of about ``block_chars`` characters."""
    block, size = [], 0
    for item, text in benchmark.select(item_col, text_col).na.drop().distinct().toLocalIterator():
        text = plain(text).strip()
        if not text:
            continue
        if block and size + len(text) > block_chars:
            yield tuple(block)
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield tuple(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               chars_per_edit: int = CHARS_PER_EDIT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(``id_col``, ``item_col``, start, end, edits) of each benchmark item in each text.

    One edit is allowed for every ``chars_per_edit`` characters of an item. Case and
    the kind of blank don't matter. Null texts hold nothing; null and blank items are
    found nowhere. Items under ``SHORT_ITEM_CHARS`` characters count where they occur unchanged,
    as whole words.
    Positions count code points. Repeated documents each report their own leaks.
    """
    context = docs.sparkSession.sparkContext
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("item", benchmark.schema[item_col].dataType),
                           *(T.StructField(c, T.LongType()) for c in ("start", "end", "edits"))])

    def search(block) -> DataFrame:
        items = context.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = finder_of(items.value, chars_per_edit)
            for whole in batches:
                for batch in row_slices(whole, "text"):
                    rows = [(i, *leak) for i, text in enumerate(batch["text"].to_pylist())
                            for leak in finder.find(text)]
                    if rows:
                        at, *columns = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [batch["id"].take(pa.array(at)), *map(pa.array, columns)],
                            ["id", "item", "start", "end", "edits"])

        return source.mapInArrow(find, schema)

    found = reduce(DataFrame.unionByName, map(search, item_blocks(benchmark, item_col, item_text_col, block_chars)))
    return found.withColumnRenamed("id", id_col).withColumnRenamed("item", item_col)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in the whole documents table."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
