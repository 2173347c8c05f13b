"""Dropping boilerplate lines with a log-template tree.

A line walks a tree of fixed depth: its number of tokens, then its leading tokens. Fields
with a digit (dates, numbers, addresses, keys) are generalised at once. Other fields are
generalised in the leaf: a token that few of the leaf's lines have at that place is
variable, so that "Posted by Anna in News" and "Posted by Peter in News" have one template.
A template is boilerplate if it recurs in many different documents. Copies of a document
count as one, so they don't make its text boilerplate. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.components import stored
from starcast.llm.copy_groups import copy_groups

LEADING_TOKENS = 2
MIN_DOCUMENTS = 10
MIN_FIXED = 4  # tokens that a template with variable tokens needs
MAX_VARIABLE = 1 / 3  # of a template's tokens
MIN_SHARE = 0.1  # of its leaf's lines; sentences that begin alike have no template as common

# A field begins after a blank; whether it has a digit is seen in one look ahead.
FIELD = r"(?<!\S)(?=[^\s0-9]*+[0-9])\S++"


def template_of(line: Column) -> Column:
    """The line in small letters with its variable fields generalised."""
    plain = F.trim(F.lower(line))
    return F.when(line.rlike("[0-9]"), F.regexp_replace(plain, FIELD, "<*>")).otherwise(plain)


def place_in_tree(template: Column, leading_tokens: int = LEADING_TOKENS) -> Column:
    """(leaf, template) as hashes: the leaf stands for token count and leading tokens.

    Blank lines have none (null).
    """
    tokens = F.length(template) - F.length(F.translate(template, " ", "")) + 1
    leaf = F.xxhash64(tokens, F.substring_index(template, " ", leading_tokens))
    return F.when(template != "", F.struct(leaf.alias("leaf"), F.xxhash64(template).alias("template")))


def split_once(lines: Column, use: Callable[[Column], Column]) -> Column:
    """``use(lines)`` for an array that ``use`` reads item by item.

    As an argument the array is made once a row; written into the inner function it would be
    made again for every item, which very long texts don't bear.
    """
    return F.get(F.transform(F.array(lines), use), F.lit(0))


def generalised_templates(templates: DataFrame, docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(template, form) for templates that get variable tokens; what differs only there has one form.

    ``templates`` (leaf, template, n, first) tells how many lines have each template, and
    the (id, line) of one of them, which is read from ``docs`` (id, lines). So a line counts
    by its number however often it occurs.
    """
    leaves = (templates.groupBy("leaf").agg(F.sum("n").alias("leaf_lines"), F.count("*").alias("different"))
              .where((F.col("different") > 1) & (F.col("leaf_lines") >= min_documents)).drop("different"))
    varied = stored(templates.join(leaves, "leaf").groupBy("first.id")
                    .agg(F.collect_list(F.struct("leaf", "template", "n", "leaf_lines", "first.line")).alias("found")),
                    "varied-templates")
    def read(lines: Column) -> Column:
        return F.transform("found", lambda t: F.struct(
            *(t[c].alias(c) for c in ("leaf", "template", "n", "leaf_lines")), template_of(F.get(lines, t["line"])).alias("text")))

    texts = docs.join(varied, "id").select(F.explode(split_once(F.col("lines"), read)).alias("t")).select("t.*")
    # rows that share an id may hold other lines there
    texts = texts.where(place_in_tree(F.col("text"))["template"] == F.col("template")).dropDuplicates(["template"])
    tokens = stored(texts.select("leaf", "template", "n", "leaf_lines", F.posexplode(F.split("text", " ")).alias("at", "token")),
                    "template-tokens")
    fixed = (tokens.groupBy("leaf", "at", "token").agg(F.sum("n").alias("lines")).where(F.col("lines") >= min_documents)
             .select("leaf", "at", "token", F.lit(True).alias("fixed")))
    n_fixed, size = F.count("fixed"), F.count("*")
    forms = (tokens.join(fixed, ["leaf", "at", "token"], "left").groupBy("template")
             .agg(F.first("leaf").alias("leaf"), F.first("n").alias("n"), F.first("leaf_lines").alias("leaf_lines"),
                  F.bit_xor(F.when(F.col("fixed"), F.xxhash64("at", "token"))).alias("fixed_tokens"),
                  ((n_fixed < size) & (n_fixed >= MIN_FIXED) & (size - n_fixed <= size * MAX_VARIABLE)).alias("usable"))
             .where("usable").withColumn("form", F.xxhash64("leaf", "fixed_tokens")))
    common = (forms.groupBy("form").agg(F.sum("n").alias("lines"), F.first("leaf_lines").alias("leaf_lines"))
              .where((F.col("lines") >= min_documents) & (F.col("lines") >= F.col("leaf_lines") * MIN_SHARE)).select("form"))
    return forms.join(common, "form").select("template", "form")


def recurring_templates(lines: DataFrame, docs: DataFrame, groups: DataFrame,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Templates of ``lines`` (id, line, leaf, template) that are boilerplate: (template, first_id).

    ``docs`` (id, lines) holds the texts and ``groups`` (id, copy_group) names the copies;
    at least ``min_documents`` groups must have the template or its generalised form.
    """
    templates = stored(lines.groupBy("leaf", "template")
                       .agg(F.count("*").alias("n"), F.min(F.struct("id", "line")).alias("first")), "templates")
    forms = generalised_templates(templates, docs, min_documents)
    shared = stored(templates.join(forms, "template", "left").where(F.col("form").isNotNull() | (F.col("n") >= min_documents))
                    .select("template", F.coalesce("form", "template").alias("form"), F.col("first.id").alias("first_id")),
                    "shared-templates")
    recurring = (lines.join(shared, "template").join(groups, "id").groupBy("form", "copy_group")
                 .agg(F.min("first_id").alias("first_id"))
                 .groupBy("form").agg(F.count("*").alias("documents"), F.min("first_id").alias("first_id"))
                 .where(F.col("documents") >= min_documents).select("form", "first_id"))
    return shared.select("template", "form").join(recurring, "form").select("template", "first_id")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """All columns of ``docs``, with boilerplate lines cut from the text, and
    n_lines and n_dropped_lines (which replace columns of those names).

    The document with the smallest id that has a template keeps it, so no text is
    lost altogether. A document whose lines all go stays with an empty text. Null
    texts stay null; so do texts of rows with a null id, which can't be told apart.
    Repeated rows are treated alike.
    """
    lines = F.split(F.col(text_col), "\n", -1)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), lines.alias("lines"))
    places = F.transform(F.transform("lines", lambda x: template_of(x)), lambda x: place_in_tree(x))
    # the outer form, as a filter on the other's input would make all templates twice
    at = F.posexplode_outer("places").alias("line", "place")
    placed = stored(texts.select("id", places.alias("places")).select("id", at).where("place is not null")
                    .select("id", "line", "place.*"), "line-templates")
    groups = stored(copy_groups(docs, id_col, text_col), "copy-groups")
    recurring = stored(recurring_templates(placed, texts, groups, min_documents), "recurring-templates")
    dropped = (placed.join(recurring, "template")
               .where("id != first_id").groupBy(F.col("id").alias("dropped_from"))
               .agg(F.collect_set("line").alias("dropped")))
    joined = docs.drop("n_lines", "n_dropped_lines").join(
        dropped, F.col(id_col) == F.col("dropped_from"), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    text = F.when(F.col("dropped").isNull(), F.col(text_col)).otherwise(
        split_once(lines, lambda all_lines: F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")))
    columns = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns
               if c not in ("n_lines", "n_dropped_lines")]
    n_lines = F.octet_length(text_col) - F.octet_length(F.replace(F.col(text_col), F.lit("\n"), F.lit(""))) + 1
    return joined.select(*columns, F.coalesce(n_lines, F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped_lines"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its remaining text and how many lines went."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(docs)
