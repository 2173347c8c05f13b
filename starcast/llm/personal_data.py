"""Finding personal data in texts with patterns and boosted trees.

Four kinds have exact rules: e-mail and IP addresses, card numbers and phone numbers.
Their spans always stay. For what the rules miss (keys, tokens, numbers in other
forms), generators with high recall propose spans that may overlap; boosted trees
judge their format and context, and a threshold calibrated on held-out candidates
selects the ones to redact. The trees learn from candidates that the exact rules or a
telling assignment confirm.

Only DataFrame functions and Spark's own tree learner are used.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.components import stored

KINDS = ("email", "ip", "card", "phone")
MIN_PRECISION = 0.95
SEED = 5

# Same matches as the plain patterns. A search may begin inside a run of characters only
# where the last match ended, and runs are never given back, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATES = {
    "code": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+",
    "number": r"(?<![0-9])[0-9][0-9 ().-]{6,}[0-9]",
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
CUE = r"(?i)(?:token|key|secret|passw|pwd|auth|card|account|phone|tel|call|ssn|passport)"
FEATURES = ["length", "digits", "capitals", "separators", "groups", "passes_luhn", "assigned", "quoted", "cue"]
CONTEXT = 24
MARK = "\u0001"


def matches(text: Column, pattern: str) -> Column:
    """Matches from left to right as array<struct<start, end, match>>, in code points."""
    marked = F.regexp_replace(F.translate(text, MARK, "\u0002"), pattern, f"{MARK}$0{MARK}")
    none = "array<struct<start:int,end:int,match:string>>"

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("match"))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    def state(at: Column, inside: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), inside.alias("inside"), found.alias("found"))

    def found_in(parts: Column) -> Column:
        # Appending copies an array, so spans are gathered in blocks of about the root of their number.
        size = F.greatest(F.ceil(F.sqrt(F.size(parts))).cast("int"), F.lit(64))

        def add_block(whole: Column, first: Column) -> Column:
            block = F.aggregate(F.slice(parts, first, size), state(whole["at"], whole["inside"], F.expr(f"cast(array() as {none})")), add)
            return F.aggregate(F.array(block), whole, lambda w, b: state(b["at"], b["inside"], F.array_append(w["found"], b["found"])))

        begin = state(F.lit(0), F.lit(False), F.expr(f"cast(array() as array<{none}>)"))
        return F.aggregate(F.sequence(F.lit(1), F.size(parts), size), begin, add_block, lambda w: F.flatten(w["found"]))

    parts = F.array(F.split(marked, MARK, -1))
    return F.when(text.rlike(pattern), F.element_at(F.transform(parts, found_in), 1)
                  ).otherwise(F.expr(f"cast(array() as {none})"))


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern passes its check."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{IP_PART}\.{IP_PART}\.{IP_PART}\.{IP_PART}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans of the four exact kinds by start, then kind: array<struct<start, kind, end>>."""
    def spans(number: int, kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: is_valid(kind, m["match"]))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"),
                                                     m["end"].alias("end")))

    return F.array_sort(F.concat(*(spans(i, kind) for i, kind in enumerate(KINDS))))


def candidates(text: Column) -> Column:
    """Proposed spans with the text before them: array<struct<start, end, match, before>>."""
    found = F.concat(*(matches(text, pattern) for pattern in CANDIDATES.values()))
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["match"].alias("match"),
        F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1,
                    F.least(m["start"], F.lit(CONTEXT))).alias("before")))


def with_features(proposed: DataFrame) -> DataFrame:
    """Format and context features of candidates (match, before)."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    return proposed.withColumns({
        "length": F.length("match"),
        "digits": F.length(digits) / F.length("match"),
        "capitals": F.length(F.regexp_replace("match", "[^A-Z]", "")) / F.length("match"),
        "separators": F.length(F.regexp_replace("match", "[A-Za-z0-9]", "")),
        "groups": F.size(F.split("match", "[^A-Za-z0-9]+")),
        "passes_luhn": (F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)).cast("int"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("int"),
        "quoted": F.col("before").rlike(r"[\"']$").cast("int"),
        "cue": F.col("before").rlike(CUE).cast("int")})


def lowest_threshold(levels: list[tuple[int, float, float]], min_precision: float = MIN_PRECISION) -> float:
    """The lowest chance from which on enough candidates are right; above 1 if there is none.

    ``levels`` has (hundredths of chance, right candidates, all candidates), highest first.
    """
    right, total, threshold = 0.0, 0, 1.01
    for level, level_right, n in levels:
        right, total = right + level_right, total + n
        if right >= min_precision * total:
            threshold = level / 100
    return threshold


def select_candidates(proposed: DataFrame, sample_rows: int | None = None,
                      min_precision: float = MIN_PRECISION) -> DataFrame:
    """The candidates that the boosted trees take for personal data.

    ``proposed`` has match, before and in_base (whether an exact rule found it). Every
    different candidate counts once, however common it is, unless ``sample_rows`` asks for
    fewer. A fifth, drawn by hash, is held out to find the lowest threshold that keeps
    ``min_precision``; the trees are fitted on all others. Candidates with equal features
    are one weighted example. Without both kinds of examples nothing is selected.
    """
    confirmed = F.col("in_base") | ((F.col("assigned") == 1) & (F.col("cue") == 1))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    different = (proposed.groupBy("match", "before").agg(F.max("in_base").alias("in_base"))
                 .withColumn("draw", F.xxhash64("match", "before", F.lit(SEED))))
    if sample_rows is not None:
        different = different.orderBy("draw", "match", "before").limit(sample_rows)
    counted = (with_features(different)
               .groupBy(*FEATURES, confirmed.cast("double").alias("label"), (F.pmod("draw", F.lit(5)) == 0).alias("held_out"))
               .agg(F.count("*").cast("double").alias("weight")))
    examples = stored(assembler.transform(counted).select("features", "label", "held_out", "weight"), "span-examples")
    train = examples.where("not held_out")
    if train.select("label").distinct().count() < 2:
        return proposed.limit(0)
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=SEED, weightCol="weight").fit(train)
    chance = vector_to_array("probability")[1]
    levels = (trees.transform(examples.where("held_out")).groupBy(F.floor(chance * 100).alias("level"))
              .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
              .orderBy(F.desc("level")).collect())
    threshold = lowest_threshold([(row["level"], row["right"], row["n"]) for row in levels], min_precision)
    data = assembler.transform(with_features(proposed))
    return trees.transform(data).where(chance >= threshold).select(proposed.columns)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, base, extra) for every row; null texts count as empty.

    ``base`` has the exact kinds' spans (start, kind, end), ``extra`` the selected
    candidates that don't overlap them. Positions count code points, ends are exclusive.
    Repeated rows and null ids keep their own results.
    """
    text = F.col("personal_text")
    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("personal_text"))
    found = stored(source.select(id_col, F.monotonically_increasing_id().alias("row"),
                                 base_spans(text).alias("base"), candidates(text).alias("proposed")), "spans")
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    proposed = (found.where(F.size("proposed") > 0).select("row", "base", F.explode("proposed").alias("span"))
                .select("row", "base", "span.*").withColumn("in_base", overlaps).drop("base"))
    extra = (select_candidates(proposed).where("not in_base").groupBy("row")
             .agg(F.array_sort(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end"))).alias("extra")))
    return (found.drop("proposed").join(extra, "row", "left").drop("row")
            .withColumn("extra", F.coalesce("extra", F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)"))))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*(F.lit(k) for k in (*KINDS, "other")))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and spans of personal data in the whole documents table."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.array_sort(F.concat("base", "extra"))).alias("spans"))
