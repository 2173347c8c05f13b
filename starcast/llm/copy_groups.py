"""Groups of documents that are copies of each other, with DataFrame functions only.

Sixteen min-hashes over a text's runs of three words stand for it: the share that two
texts have in common estimates how much of their wording is the same. Texts meet where
three min-hashes agree, and link if at least half of all agree.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.components import connected_components, stored

MARKS = 16
MEETING_MARKS = 3
MIN_EQUAL = 8


def _packed(marks: list[Column]) -> Column:
    """The lowest bytes of eight marks in one number."""
    return reduce(lambda a, b: a.bitwiseOR(b), (F.shiftleft(m.bitwiseAND(F.lit(255)), 8 * i) for i, m in enumerate(marks)))


def _equal_bytes(one: Column, two: Column) -> Column:
    differ = one.bitwiseXOR(two)
    return reduce(add, ((F.shiftright(differ, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int")
                        for i in range(8)))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, copy_group) for every id with a text; copies share their group.

    Case and the kind of blank don't matter.
    """
    words = F.split(F.translate(F.lower(F.col(text_col)), "\n\r\t", "   "), " ")
    runs = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    marks = [F.col(f"mark_{i}") for i in range(MARKS)]
    meetings = [F.xxhash64(F.lit(i), *marks[i:i + MEETING_MARKS]) for i in range(0, MARKS - MEETING_MARKS + 1, MEETING_MARKS)]
    sketches = stored(
        docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(id_col).alias("id"), words.alias("words")).select("id", F.explode(runs).alias("run"))
        .groupBy("id").agg(*(F.min(F.xxhash64("run", F.lit(i))).alias(f"mark_{i}") for i in range(MARKS)))
        .select("id", F.xxhash64(*marks).alias("sketch"), _packed(marks[:8]).alias("low"), _packed(marks[8:]).alias("high"),
                F.array(*meetings).alias("meetings")), "copy-sketches")
    # exact copies have one sketch, which meets others once
    met = stored(sketches.dropDuplicates(["sketch"]).select("sketch", "low", "high", F.explode("meetings").alias("meeting")),
                 "copy-meetings")
    firsts = stored(met.groupBy("meeting").agg(F.min(F.struct("sketch", "low", "high")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("meeting", "first"), "copy-firsts")
    equal = _equal_bytes(F.col("low"), F.col("first.low")) + _equal_bytes(F.col("high"), F.col("first.high"))
    links = (met.join(firsts, "meeting").where((F.col("sketch") != F.col("first.sketch")) & (equal >= MIN_EQUAL))
             .select(F.col("sketch").alias("a"), F.col("first.sketch").alias("b")))
    components = connected_components(links).withColumnRenamed("node", "sketch")
    return (sketches.select("id", "sketch").join(components, "sketch", "left")
            .select("id", F.coalesce("component", "sketch").alias("copy_group")))
