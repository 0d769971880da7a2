"""Text fingerprints that add up: homomorphic multiset hashes of a text's paragraphs.

Every paragraph (line) is hashed to a wide vector, and a text's fingerprint is
the sum of its paragraphs' vectors modulo powers of two. The order of the
paragraphs doesn't matter, and a paragraph is added or taken away by adding or
subtracting its vector (``combined``).

A vector has two parts. EXACT_LANES numbers modulo 2**32 are hashes of the whole
paragraph; they tell different texts apart. LIKENESS_LANES numbers modulo 2**32
add +1 or -1 for each run of up to three words in the paragraph; texts that share
most of their word runs have close sums, which ``likeness`` measures.

Everything is a column expression or a DataFrame aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import SharedTables

EXACT_LANES = 8
LIKENESS_LANES = 128
EXACT_RANGE, LIKENESS_RANGE = 1 << 32, 1 << 32
# Bits i and i + 32 of a hash, counted in the two halves of a long.
TWO_BITS = (1 << 32) + 1


def fingerprint_vectors(texts: DataFrame, *keys: str) -> DataFrame:
    """Fingerprint for each key of ``texts``: the keys and ``lanes``, an array of longs.

    Needs a string column ``text`` without nulls. Rows that agree in all keys
    must have equal texts; they give one row. Keys of few bytes are fastest.
    """
    paragraphs = texts.select(*keys, F.posexplode(F.split("text", "\n")).alias("_line", "_paragraph"))
    words = (paragraphs.withColumn("_words", F.split("_paragraph", " "))
             .select(*keys, "_line", "_paragraph", "_words", F.posexplode("_words").alias("_at", "_word")))
    run = F.xxhash64("_word", F.get("_words", F.col("_at") + 1), F.get("_words", F.col("_at") + 2))
    hashed = words.select(*keys, "_line", "_at", run.alias("_run"),
                          *(F.when(F.col("_at") == 0, F.xxhash64("_paragraph", F.lit(i))).otherwise(0).alias(f"_exact{i}")
                            for i in range(EXACT_LANES // 2)))
    pairs, last = LIKENESS_LANES // 2, EXACT_RANGE - 1
    # the second half of the lanes counts the bits of a second hash of the same run
    source = [F.col("_run") if i < 32 else F.col("_again") for i in range(pairs)]
    sums = hashed.withColumn("_again", F.xxhash64("_run")).groupBy(*keys).agg(
        F.sum(((F.col("_line") == 0) & (F.col("_at") == 0)).cast("long")).alias("_rows"), F.count("*").alias("_n"),
        *(F.sum(F.col(f"_exact{i}").bitwiseAND(F.lit(last))).alias(f"_low{i}") for i in range(EXACT_LANES // 2)),
        *(F.sum(F.shiftrightunsigned(f"_exact{i}", 32)).alias(f"_high{i}") for i in range(EXACT_LANES // 2)),
        *(F.sum(F.shiftrightunsigned(source[i], i % 32).bitwiseAND(F.lit(TWO_BITS))).alias(f"_bits{i}") for i in range(pairs)))
    # equal rows were summed together: take one's share
    share = lambda total: F.expr(f"{total} div _rows")
    exact = [F.pmod(share(f"_{part}{i}"), F.lit(EXACT_RANGE)) for part in ("low", "high") for i in range(EXACT_LANES // 2)]
    ones = [share(f"({half})") for i in range(pairs) for half in (f"_bits{i} & {last}L", f"shiftrightunsigned(_bits{i}, 32)")]
    return sums.select(*keys, F.array(*exact, *(wrapped(2 * count - share("_n")) for count in ones)).alias("lanes"))


def wrapped(value: Column) -> Column:
    """The number modulo LIKENESS_RANGE that is nearest to 0."""
    half = LIKENESS_RANGE // 2
    return F.pmod(value + half, F.lit(LIKENESS_RANGE)) - half


def combined(one: Column, other: Column, sign: int = 1) -> Column:
    """The vector of both texts' paragraphs together; with sign -1, of the first without the second's."""
    return F.array(*(F.pmod(one[i] + sign * other[i], F.lit(EXACT_RANGE)) if i < EXACT_LANES else wrapped(one[i] + sign * other[i])
                     for i in range(EXACT_LANES + LIKENESS_LANES)))


def as_text(lanes: Column) -> Column:
    """A fingerprint vector in hexadecimal digits, eight for each lane."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(LIKENESS_RANGE - 1))), 8, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """About the share of word runs that two texts have in common, from 0 to 1; 1 for equal fingerprints.

    Null if either is.
    """
    def product(a: Column, b: Column) -> Column:
        # as doubles: the sum of squares of large lanes doesn't fit a long
        terms = F.zip_with(F.slice(a, EXACT_LANES + 1, LIKENESS_LANES), F.slice(b, EXACT_LANES + 1, LIKENESS_LANES), lambda x, y: x.cast("double") * y)
        return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)

    share = 2.0 * product(one, other) / F.nullif(product(one, one) + product(other, other), F.lit(0.0))
    return F.when(one == other, 1.0).when(one.isNotNull() & other.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0)))))


def next_documents(documents: DataFrame, tables: SharedTables) -> DataFrame:
    """For each doc_id the next smaller one (for the smallest: the largest): (doc_id, n_chars, next_id).

    The ids are range-partitioned and stored, so that each task finds the
    neighbours in its own range, and the ranges' ends are joined to each other.
    """
    ids = (documents.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(F.length("text")).alias("n_chars"))
           .repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    ids = tables.store(ids)
    # one row per partition
    ends = ids.groupBy("part").agg(F.max("doc_id").alias("last"))
    by_end = Window.orderBy("last")
    ends = ends.select("part", F.coalesce(F.lag("last").over(by_end), F.max("last").over(Window.partitionBy())).alias("before"))
    inside = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return (ids.withColumn("inside", inside).join(F.broadcast(ends), "part")
            .select("doc_id", "n_chars", F.coalesce("inside", "before").alias("next_id")))


def edited_texts(documents: DataFrame, tables: SharedTables) -> DataFrame:
    """Each document with an edited text: (doc_id, next_id, id_key, text_key, text, edited).

    The last third of the characters (rounded down) is replaced by as many from
    the beginning of the next document, or all that it has. Null texts count as
    empty. Of documents with equal doc_ids the smallest opening is used for the
    one before them; a document without doc_id keeps its text and has no next one.
    ``id_key`` and ``text_key`` tell different documents and texts apart and are never null.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = tables.store(next_documents(texts, tables))
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before_id"), F.expr("n_chars div 3").alias("most"))
    openings = (texts.join(wanted, "doc_id")
                .groupBy("before_id").agg(F.min(F.expr("substring(text, 1, cast(most as int))")).alias("opening")))
    third = "cast(length(text) div 3 as int)"
    edited = F.expr(f"concat(substring(text, 1, length(text) - {third}), substring(opening, 1, {third}))")
    # an inner join reads the same shuffled texts as the openings do
    joined = texts.join(order.select(F.col("doc_id").alias("before_id"), "next_id").join(openings, "before_id"),
                        F.col("doc_id") == F.col("before_id")).select("doc_id", "next_id", "text", edited.alias("edited"))
    alone = texts.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("next_id"), "text", F.col("text").alias("edited"))
    return joined.unionByName(alone).withColumns(
        {"id_key": F.coalesce("doc_id", F.lit(0)), "text_key": F.xxhash64("text", F.col("doc_id").isNull())})


def compare_with_edited(documents: DataFrame, tables: SharedTables) -> DataFrame:
    """Fingerprints of every document and its edited text, and their likeness.

    Returns doc_id, n_chars, edited_sha256, the vectors ``lanes`` and
    ``edited_lanes``, ``near_edited`` and ``near_next`` (null without a next document).
    """
    keys = ("id_key", "text_key")
    rows = edited_texts(documents, tables)
    digests = rows.select(*keys, "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"),
                          F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    # two plans that read the same shuffled texts
    before = fingerprint_vectors(rows.select(*keys, "text"), *keys)
    after = fingerprint_vectors(rows.select(*keys, F.col("edited").alias("text")), *keys).withColumnRenamed("lanes", "edited_lanes")
    pairs = tables.store(digests.join(before, list(keys)).join(after, list(keys)).drop(*keys))
    tables.free_shuffles()
    following = pairs.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("lanes").alias("next_lanes"))
    return (pairs.join(following, "next_id", "left")
            .select("doc_id", "n_chars", "edited_sha256", "lanes", "edited_lanes",
                    likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
                    likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next")))
