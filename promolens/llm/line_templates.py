"""Dropping lines that follow templates recurring across documents.

Lines are sorted into a tree of fixed depth: first by their number of tokens,
then by their leading tokens.  Within a leaf, a place where one token recurs
is a constant and any other a variable field, which gives each line its
template.  Lines whose template stands in many documents (licence notes,
banners, log lines with changing numbers) are dropped.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.session import materialize

LEADING = 3
LEAST_TOKENS = 3
LEAST_DOCUMENTS = 5
# Lines of so many tokens are hardly alike by chance, and recur from two documents on.
LONG_TOKENS = 50
LEAST_DOCUMENTS_LONG = 2
# This makes a line of 50 tokens easier to drop than one of 49, on purpose.
# A template must keep this share of constants; lines that have little more
# than their first words in common are no copies of one another.
LEAST_CONSTANT = 0.6
ANY = "<*>"
# The bitmap that finds lines has 2 ** MARKS bits.
MARKS = 27


def tokens(line: Column | str) -> Column:
    """What stands between the white space of a line."""
    return F.array_remove(F.split(F.translate(line, "\t\r\f\x0B", "    "), " "), "")


def lines(documents: DataFrame) -> DataFrame:
    """``doc_id, nth, id, leaf, count`` of each line with enough tokens; ``id`` is
    the line's hash, ``count`` its number of tokens.  Tokens with a digit count as
    variable already on the way to the leaf."""
    split = documents.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("nth", "line")).withColumn("tokens", tokens("line"))
    masked = F.transform(F.slice("tokens", 1, LEADING), lambda t: F.when(t.rlike("[0-9]"), F.lit(ANY)).otherwise(t))
    count = F.size("tokens")
    return split.select("doc_id", "nth", F.xxhash64("line").alias("id"), F.xxhash64(count, masked).alias("leaf"),
                        count.alias("count")).where(F.col("count") >= LEAST_TOKENS)


def in_documents(rows: DataFrame, *key: str) -> DataFrame:
    """In how many ``documents`` each key stands."""
    return rows.select(*key, "doc_id").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("documents"))


def marked(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose ``id`` is in ``wanted``, and a few others.

    A bitmap of at most 16 MB goes to every task, so that the other lines are
    left where they are read.  The more ids are wanted, the more others pass:
    a join must follow."""
    place = F.shiftrightunsigned("id", 64 - MARKS) + 1
    marks = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (lines.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("bucket"))
            .where(F.getbit(byte, at.bitwiseAND(7)) == 1).select(*lines.columns))


def templates(known: DataFrame) -> DataFrame:
    """``id, least, template`` of each distinct line of ``known (leaf, id, count,
    line, documents)``, if constants make up enough of it; the template is a hash.
    Constants recur in ``least`` documents; a long line has a template for either
    number, so that a few equal fields don't part it from the lines it recurs
    with.  A field is the hash of a token, its place and its leaf, and lines of a leaf
    have equally many tokens, so a line's constant fields tell its template."""
    own = materialize(known.select("leaf", "id", "count", "documents", F.posexplode(tokens("line")).alias("at", "token"))
                      .select("id", "count", "documents", F.xxhash64("leaf", "at", "token").alias("field")), "template-tokens")
    held = own.groupBy("field").agg(F.sum("documents").alias("times")).where(F.col("times") >= LEAST_DOCUMENTS_LONG)

    def fields(least: int) -> list[Column]:
        constant = F.col("times") >= least
        return [F.count_if(constant).alias(f"constant_{least}"), F.bit_xor(F.when(constant, F.col("field"))).alias(f"template_{least}")]

    whole = own.join(held, "field").groupBy("id", "count").agg(*fields(LEAST_DOCUMENTS), *fields(LEAST_DOCUMENTS_LONG))
    own_template = lambda least, when: F.when(
        when & (F.col(f"constant_{least}") >= LEAST_CONSTANT * F.col("count")),
        F.struct(F.lit(least).alias("least"), F.col(f"template_{least}").alias("template")))
    return whole.select("id", F.inline(F.array_compact(F.array(
        own_template(LEAST_DOCUMENTS, F.lit(True)), own_template(LEAST_DOCUMENTS_LONG, F.col("count") >= LONG_TOKENS)))))


def recurring_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, nth`` of each line to drop.

    Templates are found per distinct line.  A leaf with a single one needs none:
    the line is its own template.  So only lines that differ from others in
    their leaf are taken apart, and only their texts leave their documents."""
    stood = materialize(lines(documents), "template-lines")
    known = materialize(in_documents(stood, "leaf", "id", "count"), "distinct-lines")
    least = F.when(F.col("count") >= LONG_TOKENS, LEAST_DOCUMENTS_LONG).otherwise(LEAST_DOCUMENTS)
    leaves = (in_documents(stood, "leaf", "count").where(F.col("documents") >= least).select("leaf")
              .join(known.groupBy("leaf").agg(F.count(F.lit(1)).alias("lines")), "leaf"))
    told = materialize(known.join(leaves, "leaf").select("leaf", "id", "count", "documents", "lines"), "lines-of-leaves")
    alone, several = told.where("lines = 1").select("leaf", "id"), told.where("lines > 1").drop("lines")
    texts = documents.select(F.explode(F.split("text", "\n")).alias("line")).select(F.xxhash64("line").alias("id"), "line")
    found = templates(marked(texts, several).distinct().join(several, "id"))
    found = materialize(found.join(several.select("leaf", "id"), "id"), "line-templates")
    key = ["leaf", "least", "template"]
    common = in_documents(stood.select("doc_id", "leaf", "id").join(found, ["leaf", "id"]), *key).where(F.col("documents") >= F.col("least"))
    alike = found.join(common, key, "left_semi").select("leaf", "id")
    dropped = materialize(alone.union(alike).distinct(), "recurring-lines")
    return stood.join(dropped, ["leaf", "id"], "left_semi").select("doc_id", "nth")


def drop_recurring(documents: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for every row of ``documents
    (doc_id, text)``, the text without lines of recurring templates.

    Lines with fewer than ``LEAST_TOKENS`` tokens say too little and stay.  Others
    recur from ``LEAST_DOCUMENTS`` documents on, those of ``LONG_TOKENS`` or more from
    ``LEAST_DOCUMENTS_LONG``.
    Recurring lines are dropped wherever they stand, so copies of whole
    documents lose their long lines too: join near duplicates first.
    Null stays null, with no lines; a template that recurs within one document
    only stays; other columns are ignored.
    """
    dropped = recurring_lines(documents).groupBy("doc_id").agg(F.collect_set("nth").alias("dropped"))
    own = F.split("text", "\n")
    kept: Column = F.filter(own, lambda line, i: ~F.array_contains("dropped", i))
    return documents.select("doc_id", "text").join(dropped, "doc_id", "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(own), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
