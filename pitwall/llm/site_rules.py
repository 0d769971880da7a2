"""Text quality rules judged for a document and for the site it comes from.

Each document is measured in one pass over its whole text. A site's failure
rate is shrunk towards that of all sites with a beta prior fitted to the sites
(so that a site with few documents is not judged on them alone), and a site
that fails too often takes its other documents with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import text_arrays as ta
from pitwall.llm.tables import SharedTables

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20
# A site is rejected if its shrunk failure rate is above this.
MAX_SITE_FAILURE_RATE = 0.6

SYMBOLS = ta._table(*b"#*$%&|<>")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS_TYPE = ", ".join(f"{name} long" for name in COUNTS)


def measured(texts: pa.Array) -> pa.Array:
    """The counts of COUNTS for each text (null: an empty text).

    Words are runs without ASCII white space; ``word_chars`` counts their
    characters. ``n_dup_lines`` counts lines that hold a word and equal an
    earlier line. ``n_repeat_words`` counts words inside five-word windows that
    the text holds twice or more, the first time included.
    """
    ta.forget()
    values = ta.encoded(texts)
    parts = [_counts(ta.TextBlock(values[a:b])) for a, b in ta.blocks(values)]
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((len(COUNTS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))


def _counts(block: ta.TextBlock) -> np.ndarray:
    starts, ends, first = block.pieces(ta.SPACE)
    words = block.hashes(starts, ends)
    keys, at = ta.windows(words, first, WINDOW_WORDS)
    text_key = ta.mixed(np.arange(1, len(first), dtype=np.uint64))
    covered = np.zeros(len(words) + 1, np.int64)
    twice = at[ta.repeated(keys ^ text_key[ta.owner(first)[at]])]
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW_WORDS, -1)

    line_starts, line_ends, first_line = block.pieces(ta.LINE_FEED)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = ta.owner(first_line)[filled]
    lines = block.hashes(line_starts[filled], line_ends[filled]) ^ text_key[line_text]
    kept = np.unique(lines, return_index=True)[1]
    n_texts = len(first) - 1
    return np.stack([
        np.diff(first),
        block.count(ta.CHARACTER[block.data] & ~ta.SPACE[block.data]),
        block.count(SYMBOLS[block.data]),
        np.bincount(line_text, minlength=n_texts) - np.bincount(line_text[kept], minlength=n_texts),
        ta.per_text(first, np.cumsum(covered[:-1]) > 0),
    ])


def text_counts(text: Column) -> Column:
    """The counts of ``measured`` as a struct column."""
    return F.arrow_udf(measured, COUNTS_TYPE)(text)


def fails_rules(counts: Column) -> Column:
    """Too few words, or too large a share of them in repeated windows."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))


def site_verdicts(judged: DataFrame, max_rate: float = MAX_SITE_FAILURE_RATE) -> DataFrame:
    """Per site of ``judged`` (site, failed): documents, failures, shrunk failure rate, and whether it is rejected.

    The beta prior comes from the moments of the sites' rates. Documents
    without a site (null) form no site and are never rejected with one.
    """
    sites = (judged.where(F.col("site").isNotNull()).groupBy("site")
             .agg(F.count("*").alias("site_documents"), F.sum(F.col("failed").cast("long")).alias("site_failures")))
    rate = F.col("site_failures") / F.col("site_documents")
    found = sites.agg(F.sum("site_failures").alias("failures"), F.sum("site_documents").alias("documents"),
                      F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"),
                      F.avg(1 / F.col("site_documents")).alias("noise")).first()
    alpha, beta = beta_prior(found)
    return (sites.withColumn("site_failure_rate", (F.col("site_failures") + alpha) / (F.col("site_documents") + alpha + beta))
            .withColumn("site_rejected", F.col("site_failure_rate") > max_rate))


def beta_prior(found) -> tuple[float, float]:
    """Beta parameters with the overall mean and the spread of the true rates.

    The spread seen among sites less what chance explains. Without a spread the
    prior weighs as much as 1,000 documents; it never weighs less than 2.
    """
    if not found or not found["documents"]:
        return 1.0, 1.0
    mean = min(max(found["failures"] / found["documents"], 1e-6), 1 - 1e-6)
    spread = (found["spread"] or 0.0) - mean * (1 - mean) * found["noise"]
    weight = min(max(mean * (1 - mean) / spread - 1, 2.0), 1000.0) if spread > 0 else 1000.0
    return mean * weight, (1 - mean) * weight


def judge_documents(documents: DataFrame, tables: SharedTables, text: str = "text", site: str = "source",
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts, rule failures and final verdict of every document.

    Returns the ``keep`` columns, the counts, ``base_failed``, the site's
    ``site_failure_rate`` (null without a site) and ``kept``. One row per input
    row, repeated rows included; a null text counts as empty and so fails.
    """
    counts = tables.store(
        documents.select(*keep, F.col(site).alias("_site"), text_counts(F.col(text)).alias("_counts"))
        .withColumn("_failed", fails_rules(F.col("_counts"))))
    verdicts = site_verdicts(counts.select(F.col("_site").alias("site"), F.col("_failed").alias("failed")))
    joined = counts.join(verdicts.select(F.col("site").alias("_site"), "site_failure_rate", "site_rejected"), "_site", "left")
    return joined.select(*keep, "_counts.*", F.col("_failed").alias("base_failed"), "site_failure_rate",
                         (~F.col("_failed") & ~F.coalesce("site_rejected", F.lit(False))).alias("kept"))


def keep_good_documents(documents: DataFrame, tables: SharedTables, text: str = "text", site: str = "source") -> DataFrame:
    """The rows of ``documents``, whole and unchanged, that neither the rules nor their site's verdict reject."""
    failed = fails_rules(text_counts(F.col(text)))
    judged = tables.store(documents.select(F.col(site).alias("site"), failed.alias("failed")))
    rejected = site_verdicts(judged).where("site_rejected").select(F.col("site").alias("_rejected_site"))
    good = documents.where(~failed)
    return good.join(rejected, good[site] == F.col("_rejected_site"), "left_anti")
