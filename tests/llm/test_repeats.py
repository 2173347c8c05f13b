"""Repeated strings, passages, lines and benchmark items against plain versions."""

import random

import numpy as np

from starcast.llm import repeated_bytes
from starcast.llm.benchmark_leaks import find_leaks
from starcast.llm.line_templates import drop_recurring_lines


def plain_removal(docs: dict, length: int) -> dict:
    seen, found = set(), {}
    for key in sorted(docs):
        text = (docs[key] or "").encode()
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            gone[i:i + length] |= text[i:i + length] in seen
            seen.add(text[i:i + length])
        spans = int((gone[:-1] & ~np.r_[False, gone[:-1]][:-1]).sum()) if text else 0
        found[key] = (len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g))
    return found


def test_suffix_order_finds_every_repeat():
    draw = random.Random(4)
    for length in (3, 20):
        for _ in range(200):
            pieces = ["".join(draw.choices("ab c"[:draw.randint(1, 4)], k=draw.randint(length, 60))).encode()
                      for _ in range(draw.randint(1, 8))]
            seen, expected = set(), []
            for piece in pieces:
                for i in range(len(piece) - length + 1):
                    expected.append(piece[i:i + length] in seen)
                    seen.add(piece[i:i + length])
            assert repeated_bytes.repeated_windows(pieces, length).tolist() == expected


def test_removal_equals_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SPREAD_WINDOWS", 40)  # the way for frequent keys, too
    draw = random.Random(5)
    parts = ["abcab" * 9, "x" * 40, "the quick brown fox jumps over", "é" * 30, "ab", " ", "c"]
    docs = {i: "".join(draw.choices(parts, k=draw.randint(0, 6))) for i in range(150)} | {500: None}
    frame = spark.createDataFrame([*docs.items(), (None, "x" * 90)], "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in repeated_bytes.remove_repeats(frame, 12).collect()}
    assert found.pop(None) == (90, 0, 0, b"x" * 90)
    assert found == plain_removal(docs, 12)
    repeated = repeated_bytes.remove_repeats(frame.union(frame), 12).where("doc_id is not null").collect()
    assert len(repeated) == 2 * len(docs)
    assert all((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == found[r.doc_id] for r in repeated)
    assert repeated_bytes.remove_repeats(frame.limit(0), 12).count() == 0


def test_boilerplate_goes_and_copies_stay(spark):
    rows = [(i, f"Unique start {'abcdefghijklmnopqrst'[i]}\nPage {i} of 99 printed\nown end {'abcdefghijklmnopqrst'[i]}")
            for i in range(20)]
    rows += [(100 + i, "One text\nin several\ncopies") for i in range(30)] + [(900, None), (901, ""), (None, "Page 1 of 99 printed")]
    found = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    assert found[0].text == rows[0][1]
    assert all(found[i].text == rows[i][1].replace(f"Page {i} of 99 printed\n", "") for i in range(1, 20))
    assert all(found[100 + i].n_dropped_lines == 0 for i in range(30))
    assert found[900].text is None and found[901].text == ""


def test_blocks_of_boilerplate_go_and_edited_copies_stay(spark):
    draw = random.Random(12)

    def words(n: int) -> list[str]:
        return [f"w{draw.randrange(5000)}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(n)]

    block = "Follow us for more\nAll rights reserved\n\nBack to top\n"
    rows = [(i, f"{' '.join(words(40))}\n{block}\n{' '.join(words(40))}") for i in range(40)]
    original = [words(12) for _ in range(10)]
    for i in range(40):  # copies of one text, each with two lines changed in a word
        lines = [list(line) for line in original]
        for line in draw.sample(lines, 2):
            line[draw.randrange(12)] = words(1)[0]
        rows.append((100 + i, "\n".join(map(" ".join, lines))))
    found = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].n_dropped_lines == 0
    assert all(found[i].n_dropped_lines == 3 for i in range(1, 40))
    assert all(found[100 + i].text == rows[40 + i][1] for i in range(40))


def test_lines_that_differ_in_a_name_have_one_template(spark):
    draw = random.Random(13)

    def word() -> str:
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7))

    rows, own = [], {}
    for i in range(60):
        # made-up bylines; the sentences begin alike, too, but have little else in common
        own[i] = f"{' '.join(word() for _ in range(30))}\nPosted by {{}}It was the {word()} {word()} {word()} {word()}"
        rows.append((i, own[i].format(f"{word()} in News\n")))
    rows += [(100, "Posted by nobody"), (101, ""), (102, None), (103, " ".join(word() for _ in range(50_000)))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in drop_recurring_lines(frame).collect()}
    assert all(found[i].text == own[i].replace("Posted by {}", "") for i in range(1, 60))
    assert all(found[i].text == text for i, text in rows if i == 0 or i >= 100)
    assert drop_recurring_lines(frame.limit(0)).count() == 0


def test_leaks_with_edits(spark):
    item = "What is the capital city of the country that lies north of the sea?"
    docs = [(1, f"noise {item} noise"), (2, item.upper().replace("CAPITAL", "CAPTAL")), (3, "What is the capital?"),
            (4, None), (5, f"{item[:30]} something else {item[30:]}"), (None, item)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r for r in find_leaks(frame, benchmark).collect()}
    assert set(found) == {1, 2, None}
    assert (found[1].start, found[1].end, found[1].edits, found[2].edits) == (6, 6 + len(item), 0, 1)
    assert find_leaks(frame, benchmark.limit(0)).count() == 0


def test_short_items_count_as_whole_words(spark):
    texts = ["Q: What is the capital? A: Rome", "what\nis the CAPITAL?", "Somewhat is the capital?", "What is a capital?",
             "What is the capital?What", None, "What is the capital? What is the capital?"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is the capital?"), (2, " "), (3, None)], "item_id long, text string")
    found = sorted((r.doc_id, r.start, r.end, r.edits) for r in find_leaks(frame, items).collect())
    assert found == [(0, 3, 23, 0), (1, 0, 20, 0), (6, 0, 20, 0), (6, 21, 41, 0)]
