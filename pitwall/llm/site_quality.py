"""Quality of documents judged with that of the site and section they come from.

A classifier on measures of the whole text gives each document's evidence. The
mean evidence of a section (site and path) is shrunk towards its site's, and
the site's towards all documents', by as much as few documents tell little.
The section's rate then replaces the overall rate as the prior of its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import text_arrays as ta
from pitwall.llm.linear import fit_logistic, sigmoid
from pitwall.llm.tables import SharedTables, bounded_sample, unused

# Labelled texts of each class that the classifier is fitted on, at most about.
TRAINING_TEXTS = 10_000
MIN_QUALITY = 0.5
# Documents that a site or section needs to count as much as what stands above it.
SITE_WEIGHT = 50.0
SECTION_WEIGHT = 50.0
# No site or section moves its documents' log-odds by more than this.
MAX_SHIFT = 1.0

UPPER, DIGIT = ta._table(*range(65, 91)), ta._table(*range(48, 58))
MARKS = ta._table(*b"#*$%&<>~^_=+\\{}[]@"), ta._table(*b"|"), ta._table(*b"!?"), ta._table(*b".,;:")


def measures(texts: pa.Array) -> np.ndarray:
    """Measures of each whole text (rows): length, word length, kinds of characters, repeated words and lines."""
    ta.forget()
    values = ta.encoded(texts)
    parts = [_measures(ta.TextBlock(values[a:b])) for a, b in ta.blocks(values)]
    return np.concatenate(parts) if parts else np.zeros((0, N_MEASURES))


N_MEASURES = 15


def _measures(block: ta.TextBlock) -> np.ndarray:
    starts, ends, first = block.pieces(ta.SPACE)
    words, n = block.hashes(starts, ends), np.diff(first)
    text = ta.owner(first)
    text_key = ta.mixed(np.arange(1, len(first), dtype=np.uint64))
    share = lambda count, of: np.sqrt(count / np.maximum(of, 1))
    size = block.ends - block.starts
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    keys, at = ta.windows(words, first, 5)
    repeated = np.zeros(len(words), bool)
    repeated[at[ta.repeated(keys ^ text_key[text[at]])]] = True
    distinct = np.bincount(text[np.unique(words ^ text_key[text], return_index=True)[1]], minlength=len(n))
    letters = ~ta.NOT_LETTER[block.data]
    return np.stack([
        np.log1p(n), np.log1p(n) ** 2 / 10, size / np.maximum(n, 1) / 10, share(distinct, n), np.log1p(distinct),
        share(ta.per_text(first, again), n), share(ta.per_text(first, repeated), n),
        share(block.count(UPPER[block.data]), size), share(block.count(DIGIT[block.data]), size), share(block.count(letters), size),
        *(share(block.count(kind[block.data]), n) for kind in MARKS), share(block.count(ta.LINE_FEED[block.data]), n)], axis=1)


@dataclass
class QualityModel:
    """Weights of the standardised measures, the intercept last, and the share of good documents it takes for granted."""

    weights: np.ndarray
    prior: float

    def evidence(self, text: Column) -> Column:
        """Log-odds that a text is good, by the text alone; null counts as empty."""
        def log_odds(texts: pa.Array) -> pa.Array:
            return pa.array(np.clip(measures(texts) @ self.weights[:-1] + self.weights[-1], -20, 20))

        return F.arrow_udf(log_odds, "double")(text)


def fit_quality(documents: DataFrame, labels: DataFrame, texts_per_class: int = TRAINING_TEXTS) -> QualityModel:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality 0/1).

    Fitted on about ``texts_per_class`` texts of each class, drawn by a hash of
    doc_id, then moved to the share of good documents among all labels. Rows
    without a document or a label are left out; without any label every text is
    as likely good as not.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("good")).where("doc_id is not null and good in (0, 1)")
    seen = known.agg(F.count("*").alias("n"), F.sum("good").alias("good")).first()
    prior = ((seen["good"] or 0) + 1) / (seen["n"] + 2)
    drawn = bounded_sample(known, "doc_id", texts_per_class, by="good")

    def rows_of(batches):
        for batch in batches:
            found = measures(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.float64())), batch.column("good")], names=["x", "good"])

    # the broadcast side has at most about twice texts_per_class rows of two numbers
    rows = (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "good")
            .mapInArrow(rows_of, "x array<double>, good int").toPandas())
    if rows["good"].nunique() < 2:
        return QualityModel(np.append(np.zeros(N_MEASURES), np.log(prior / (1 - prior))), prior)
    x, good = np.stack(rows["x"].to_numpy()), rows["good"].to_numpy(float)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = fit_logistic((x - mean) / spread, good)
    drawn_share = good.mean()
    scaled = weights[:-1] / spread
    shift = np.log(prior / (1 - prior)) - np.log(drawn_share / (1 - drawn_share))
    return QualityModel(np.append(scaled, weights[-1] - mean @ scaled + shift), prior)


def log_odds(rate: Column) -> Column:
    bounded = F.greatest(F.least(rate, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(bounded / (1 - bounded))


def section_shifts(evidence: DataFrame) -> DataFrame:
    """Per site and section of ``evidence`` (site, section, good 0..1): how far it moves its documents' log-odds.

    Sums are taken per section first, so a site with very many documents costs
    no more than its sections. Nulls form a site or section of their own.
    """
    sections = evidence.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    total = sites.agg(F.sum("site_n").alias("n"), F.sum("site_good").alias("good")).first()
    overall = (total["good"] or 0.0) / total["n"] if total["n"] else 0.5
    sites = sites.withColumn("site_quality", (F.col("site_good") + SITE_WEIGHT * overall) / (F.col("site_n") + SITE_WEIGHT))
    joined = sections.join(sites.withColumnRenamed("site", "_site"), F.col("site").eqNullSafe(F.col("_site")))
    quality = (F.col("good") + SECTION_WEIGHT * F.col("site_quality")) / (F.col("n") + SECTION_WEIGHT)
    shift = log_odds(quality) - log_odds(F.lit(overall))
    return joined.select("site", "section", "site_quality", quality.alias("section_quality"),
                         F.greatest(F.least(shift, F.lit(MAX_SHIFT)), F.lit(-MAX_SHIFT)).alias("shift"))


def judge_quality(documents: DataFrame, labels: DataFrame, tables: SharedTables, site: str = "source",
                  section: str = "lang") -> DataFrame:
    """Quality of every document: doc_id, its text's own ``text_quality``, ``site_quality``, ``section_quality``,
    the combined ``quality`` (0 to 1) and whether it is ``good`` (MIN_QUALITY or more).

    One row per input row, repeated rows included; a null text counts as empty.
    """
    model = fit_quality(documents, labels)
    found = tables.store(documents.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"),
                                          model.evidence(F.col("text")).alias("evidence")))
    shifts = section_shifts(found.select("site", "section", chance(F.col("evidence")).alias("good")))
    shifts = shifts.withColumnsRenamed({"site": "_site", "section": "_section"})
    quality = chance(F.col("evidence") + F.col("shift"))
    return (found.join(shifts, F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section")))
            .select("doc_id", chance(F.col("evidence")).alias("text_quality"), "site_quality", "section_quality",
                    quality.alias("quality"), (quality >= MIN_QUALITY).alias("good")))


def chance(log_odds_column: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds_column))


def keep_quality_documents(documents: DataFrame, labels: DataFrame, tables: SharedTables, site: str = "source",
                           section: str = "lang") -> DataFrame:
    """The rows of ``documents``, whole and unchanged, that ``judge_quality`` finds good."""
    model = fit_quality(documents, labels)
    evidence = model.evidence(F.col("text"))
    seen = tables.store(documents.select(F.col(site).alias("site"), F.col(section).alias("section"), chance(evidence).alias("good")))
    names = documents.columns
    its_site, its_section, shift, found = (unused(name, names) for name in ("_site", "_section", "_shift", "_evidence"))
    shifts = section_shifts(seen).select(F.col("site").alias(its_site), F.col("section").alias(its_section), F.col("shift").alias(shift))
    scored = documents.withColumn(found, evidence)
    return (scored.join(shifts, scored[site].eqNullSafe(F.col(its_site)) & scored[section].eqNullSafe(F.col(its_section)))
            .where(chance(F.col(found) + F.col(shift)) >= MIN_QUALITY).select(*names))
