"""Byte-level BPE encoding and decoding of whole texts.

``encode_texts`` adds token ids, ``decode_tokens`` turns ids back into text. Both
are row-wise: nothing is shuffled, and a lost task is simply run again. The
tokenizer file's text travels to the tasks as a broadcast; its size is that of the
file, whatever the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcast.llm.batches import row_slices
from starcast.llm.merge_automaton import MergeAutomaton, byte_characters, load_definition

TOKENIZER_FILE = "byte_bpe_50k.json"
SLICE_BYTES = 2 << 20  # of text encoded at a time

# Contractions, then letters, digits or other signs with one leading space, then
# white space that leaves the last space to the next word.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Text between blanks, cut where WORDS always cuts: such a run is looked up as a whole.
RUNS = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")


class ByteTokenizer:
    """Encodes with one byte-level tokenizer definition."""

    def __init__(self, definition: str):
        parts = load_definition(definition)
        self.added = parts["added"]
        self.automaton = MergeAutomaton(parts["vocab"], parts["merges"])
        names = sorted(self.added, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def encode(self, text: str) -> list[int]:
        """Ids of a text; special strings inside it become their own tokens."""
        ids: list[int] = []
        pieces = self._special.split(text) if self._special else [text]
        known = self.automaton._words
        for i, piece in enumerate(pieces):
            if i % 2:
                ids.append(self.added[piece])
                continue
            for run in RUNS.findall(piece):
                found = known.get(run)
                if found is None:
                    found = self._encode_run(run)
                ids += found
        return ids

    def _encode_run(self, run: str) -> tuple[int, ...]:
        automaton = self.automaton
        found = automaton.recall(run)
        if found is None:
            # Letters with at most one space before them are one word.
            words = (run,) if run.isalpha() or run[0] == " " and run[1:].isalpha() else WORDS.findall(run)
            if len(words) == 1:
                found = automaton.encode_word(run.encode())
            else:
                # A word before a comma is mostly known from elsewhere.
                found = ()
                for word in words:
                    known = automaton._words.get(word) or automaton.recall(word)
                    found += automaton.encode_word(word.encode()) if known is None else known
        if len(run) <= 64:
            automaton.remember(run, found)
        return found


class ByteDecoder:
    """Turns ids back into text; holds the labels of the arcs only."""

    def __init__(self, definition: str):
        parts, to_byte = load_definition(definition), byte_characters()
        self.labels = {i: bytes(map(to_byte.__getitem__, token)) for token, i in parts["vocab"].items()
                       if all(c in to_byte for c in token)}
        self.labels |= {i: token.encode() for token, i in parts["added"].items()}

    def decode(self, ids: list[int]) -> str:
        """The text whose bytes the ids' arcs are labelled with."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer_of(definition: str) -> ByteTokenizer:
    """One tokenizer per worker process, kept between tasks."""
    return ByteTokenizer(definition)


@lru_cache(maxsize=2)
def decoder_of(definition: str) -> ByteDecoder:
    """One decoder per worker process, kept between tasks."""
    return ByteDecoder(definition)


def read_definition(spark: SparkSession, path: str) -> str:
    """Text of a tokenizer file, by any path that Spark or the driver can open."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in the tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text", also: tuple[Column, ...] = (),
                 decoded_col: str | None = None) -> DataFrame:
    """Token ids of every text: (``id_col``, ids array<int>, *also).

    With ``decoded_col`` the ids are decoded at once, by the same worker, and the text
    they give is a last column of that name.

    A null text counts as empty and gets no ids. Rows, repeated or not, and null ids
    pass through one to one; columns not named in ``also`` are left out, so none can
    clash.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_file))
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *also)
    others = source.columns[2:]
    names = ["id", "ids", *others, *([decoded_col] if decoded_col else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition.value)
        decoder = decoder_of(definition.value) if decoded_col else None
        for whole in batches:
            for batch in row_slices(whole, "text", SLICE_BYTES):
                ids = [tokenizer.encode(text) for text in batch["text"].to_pylist()]
                columns = [batch["id"], pa.array(ids, pa.list_(pa.int32())), *(batch[c] for c in others)]
                if decoder:
                    columns.append(pa.array(map(decoder.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([source.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           *(source.schema[c] for c in others),
                           *([T.StructField(decoded_col, T.StringType())] if decoded_col else [])])
    return source.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_tokens(tokens: DataFrame, tokenizer_file: str, ids_col: str = "ids",
                  text_col: str = "decoded") -> DataFrame:
    """The rows with one more column: the text of ``ids_col`` (null ids: null)."""
    spark = tokens.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decoder_of(definition.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [None if ids is None else decoder.decode(ids)
                         for ids in batch[ids_col].to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 [*batch.schema.names, text_col])

    schema = T.StructType([*tokens.schema.fields, T.StructField(text_col, T.StringType())])
    return tokens.mapInArrow(decode, schema)


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every document; digests of both results."""
    decoded = encode_texts(docs, tokenizer_file, decoded_col="decoded")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round trip of the whole documents table: counts and digests by document."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         tokenizer_path(TOKENIZER_FILE))
