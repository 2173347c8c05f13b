"""Quality selection on held-out texts; personal data against the plain patterns."""

import random
import re

import pytest
from pyspark.sql import functions as F

from starcast.llm.personal_data import (
    KINDS, SEED, base_spans, find_personal_data, lowest_threshold, matches, select_candidates, span_text)
from starcast.llm.quality_selection import fit_importance_model, kth_largest, select_by_importance

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> str:
    found = []
    for kind, pattern in enumerate(PLAIN):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == 1 and max(map(int, match[0].split("."))) > 255
                    or kind == 2 and not (12 <= len(digits) <= 19 and passes_luhn(digits))
                    or kind == 3 and not 9 <= len(digits) <= 15):
                continue
            found.append((match.start(), kind, match.end()))
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(found))


def test_exact_kinds_equal_the_plain_patterns(spark):
    draw = random.Random(7)
    # Made-up addresses and numbers.
    parts = ["a", "b.", "@", "@x.y", "1", "255", ".", "-", " ", "+1", "(", ")", "_", "\n", "é", "😀", "\x01",
             "4111 1111 1111 1111", "1.2.3.4", "+49 (30) 1234-567", "x@y.z"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(1500)]
    texts += ["1" * 30000, "a" * 30000, "a@b" + ".c" * 20000]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for row in frame.select("i", span_text(base_spans(F.col("text"))).alias("spans")).collect():
        assert row.spans == plain_spans(texts[row.i])


def test_trees_add_tokens_and_keep_base_spans(spark):
    draw = random.Random(8)
    # Made-up keys and mail addresses.
    rows = [(i, f"word {i} token = \"{draw.getrandbits(128):032x}\" mail a{i}@b.example" if i % 2
             else f"room {i}-{draw.randint(10, 99)}-2021 level{draw.randint(100, 999)}") for i in range(400)]
    rows += [(None, None), (1000, "")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i in range(1, 400, 2):
        kinds = [s.split(":")[0] for s in plain_spans(rows[i][1]).split(",")]
        assert [KINDS[s.kind] for s in by_id[i].base] == kinds
        # a key may by chance hold a valid card number, which then is a base span instead
        assert by_id[i].extra or kinds != ["email"]
    assert not any(by_id[i].extra or by_id[i].base for i in (*range(0, 400, 2), None, 1000))


def test_a_very_common_candidate_leaves_room_for_others(spark):
    draw = random.Random(14)
    # Made-up keys and room numbers.
    rows = [(f"{draw.getrandbits(128):032x}", "token = ", False) for _ in range(300)]
    rows += [(f"room{i}-{draw.randint(10, 99)}", "see ", False) for i in range(1000, 1300)]
    frame = spark.createDataFrame(rows, "match string, before string, in_base boolean")
    first = frame.where("before = 'see '").orderBy(F.xxhash64("match", "before", F.lit(SEED))).limit(1)
    common = first.crossJoin(spark.range(2000)).drop("id")
    found = select_candidates(frame.union(common), sample_rows=600).collect()
    assert {r.match for r in found} == {r[0] for r in rows[:300]}


def test_rare_examples_count_among_very_many_candidates(spark):
    # Made-up keys and room numbers; the keys come last in the order of their hashes.
    draw = F.xxhash64("match", "before", F.lit(SEED))
    keys = (spark.range(400).select(F.md5(F.col("id").cast("string")).alias("match"), F.lit("token = ").alias("before"))
            .where(draw > 7 * 10 ** 18))
    rooms = spark.range(24000).selectExpr("concat('room', id, '-', id % 90) AS match", "'see ' AS before")
    found = select_candidates(keys.union(rooms).withColumn("in_base", F.lit(False))).collect()
    assert len(found) > 20 and {r.match for r in found} == {r.match for r in keys.collect()}


def test_threshold_passes_over_a_poor_top_level():
    assert lowest_threshold([(99, 0, 1), (90, 60, 60), (50, 0, 30)], 0.95) == 0.9
    assert lowest_threshold([(99, 1, 2)], 0.95) > 1


def test_selection_keeps_good_texts(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(300)]

    def text(i: int) -> str:
        chosen = draw.choices(words, k=60)
        if i % 4 == 1:
            chosen = [w + draw.choice(["***", "&&&"]) for w in chosen]
        elif i % 4 == 2:
            chosen[::20] = ["vile", "rotten", "vile"]
        return " ".join(chosen)

    rows = [(i, text(i)) for i in range(1600)]
    docs = spark.createDataFrame([*rows, (5000, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 in (0, 3))) for i in range(800)], "doc_id long, good int")
    model = fit_importance_model(docs, labels, F.col("good") == 1)
    kept = {r.doc_id: r.kept for r in select_by_importance(docs, model).collect()}
    unseen = range(800, 1600)  # no label of these was used
    assert sum(kept[i] == (i % 4 in (0, 3)) for i in unseen) >= 0.98 * len(unseen)
    assert len(kept) == 1602


@pytest.mark.parametrize("n_labels", [60, 400])
def test_few_labels_reject_rare_insults(spark, n_labels):
    draw = random.Random(13)
    words, insults = [f"w{i}" for i in range(2000)], ["vile", "rotten", "filthy", "nasty"]

    def text(i: int) -> str:  # made-up insults in every sixth text
        return " ".join(draw.choices(words, k=60) + draw.sample(insults, 3) * (i % 6 == 0))

    docs = spark.createDataFrame([(i, text(i)) for i in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 6 != 0) for i in range(n_labels)], "doc_id long, good boolean")
    model = fit_importance_model(docs, labels, F.col("good"))
    kept = {r.doc_id: r.kept for r in select_by_importance(docs, model).collect()}
    unseen = range(n_labels, 1000)
    assert not any(kept[i] for i in unseen if i % 6 == 0)
    assert sum(kept[i] for i in unseen if i % 6) >= 0.95 * sum(i % 6 != 0 for i in unseen)


def test_kth_largest(spark):
    values = [random.Random(10).gauss(0, 5) for _ in range(3000)] + [1.5] * 50
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 1000, len(values)):
        assert kth_largest(frame, k) == sorted(values, reverse=True)[k - 1]


def test_a_log_with_very_many_matches(spark):
    text = " ".join(f"10.0.{i % 256}.{i % 200}" for i in range(20000))      # made up for the test
    frame = spark.createDataFrame([(text,), ("é 1.2.3.4",), ("",)], "text string")
    pattern = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    got = [[tuple(m) for m in r.m] for r in frame.select(matches(F.col("text"), pattern).alias("m")).collect()]
    assert got == [[(m.start(), m.end(), m[0]) for m in re.finditer(pattern, t)] for t in (text, "é 1.2.3.4", "")]
