"""Token counts of whole texts by a finite-state transducer.

The transducer reads one symbol at a time and each transition says how many tokens
it adds. Blanks bring it back to its start state. So what a chunk of text does to
any state is told by the open text before its first blank, the tokens of the words
between its blanks and the open text after its last one; chunks compose
associatively, in a scan that halves their number at each level.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcast.llm.batches import row_slices
from starcast.llm.byte_tokens import read_definition, tokenizer_path
from starcast.llm.merge_automaton import MergeAutomaton, load_definition

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
CHUNK_CHARS = 1 << 16

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
CONTROLS = regex.compile(r"[\x1c-\x1f]")
FIRST_BLANK = regex.compile(r"\p{White_Space}")
LAST_BLANK = regex.compile(r"(?r)\p{White_Space}")


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does: ``head`` joins the word left open before the chunk.

    A chunk without a blank has only a head (``tail`` is None).
    """

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter:
    """Counts the tokens of lower-cased words with one tokenizer definition."""

    def __init__(self, definition: str):
        parts = load_definition(definition)
        names = sorted(parts["added"], key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self._ends_word = parts["word_end"] is not None
        self.transducer = MergeAutomaton(parts["vocab"], parts["merges"], parts["word_end"],
                                         count_arcs=True)

    def count_closed(self, text: str) -> int:
        """Tokens of a text that begins and ends at a word boundary."""
        if not text:
            return 0
        total, pieces = 0, [text]
        if self._special:
            pieces = self._special.split(text)
            total = len(pieces) - 1
        known = self.transducer._words
        for piece in pieces:
            # one capital letter has two small forms; the plain one is meant
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            # str.split also cuts at four control characters that are no blanks here
            runs = [piece] if CONTROLS.search(piece) else piece.split()
            for run in runs:
                found = known.get(run)
                if found is None:
                    found = self._count_run(run)
                total += found
        return total

    def _count_run(self, run: str) -> int:
        found = self.transducer.recall(run)
        if found is None:
            found = sum(self.transducer.count_word(word.encode(), self._ends_word)
                        for word in WORDS.findall(run))
        if len(run) <= 64:
            self.transducer.remember(run, found)
        return found

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = FIRST_BLANK.search(chunk)
        if first is None:
            return ChunkMap(chunk)
        last = LAST_BLANK.search(chunk)
        return ChunkMap(chunk[:first.start()], self.count_closed(chunk[first.start():last.end()]),
                        chunk[last.end():])

    def compose(self, one: ChunkMap, two: ChunkMap) -> ChunkMap:
        """The map of two chunks in a row."""
        if one.tail is None:
            return ChunkMap(one.head + two.head, two.count, two.tail)
        if two.tail is None:
            return ChunkMap(one.head, one.count, one.tail + two.head)
        return ChunkMap(one.head, one.count + self.count_closed(one.tail + two.head) + two.count,
                        two.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if len(text) <= chunk_chars:
            return self.count_closed(text)
        maps = [self.chunk_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self.count_closed(whole.head) + whole.count + self.count_closed(whole.tail or "")


@lru_cache(maxsize=2)
def counter_of(definition: str) -> TokenCounter:
    """One counter per worker process, kept between tasks."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text", token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """(``id_col``, n_bytes, n_tokens, over_limit) for every row, in one pass.

    A null text counts as empty. Repeated rows and null ids pass through; other
    columns are left out.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_file))
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(definition.value)
        for whole in batches:
            for batch in row_slices(whole, "text"):
                sizes = pc.binary_length(batch["text"]).cast(pa.int64())
                counts = pa.array(map(counter.count, batch["text"].to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([batch["id"], sizes, counts],
                                                 ["id", "n_bytes", "n_tokens"])

    schema = T.StructType([source.schema["id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return (source.mapInArrow(count, schema).withColumnRenamed("id", id_col)
            .withColumn("over_limit", F.col("n_tokens") > token_limit))


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of the whole documents table."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        tokenizer_path(TOKENIZER_FILE))
