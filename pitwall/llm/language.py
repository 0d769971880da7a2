"""Language of a text by error-correcting output codes over byte trigrams.

Every language gets a codeword of bits. For each bit a binary classifier on
byte trigrams tells the languages with a 1 from those with a 0, and the
language whose codeword loses least over all bits is chosen. The classifiers
are log-odds of trigram shares, so they are fitted on every labelled text with
one distributed count and no sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import text_arrays as ta

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
# Longest codeword; languages beyond about a hundred may want more bits.
MAX_CODE_BITS = 31
# A text is ambiguous if its best two languages are about as likely.
CLEAR_SCORE = 0.6
UNDETERMINED = "und"

# Letters in lower case and the bytes of non-ASCII characters; all else reads as a space.
READ_AS = np.where(ta.NOT_LETTER, np.uint8(32), ta.LOWER)


def trigrams(block: ta.TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte of a block, and whether it has a letter in its middle."""
    data = READ_AS[block.data].astype(np.uint32)
    keys = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    return (keys * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), data[1:-1] != 32


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per label the number of trigrams in each bucket, over all texts of a task."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, labels = ta.encoded(batch.column("text")), batch.column("label").to_pylist()
        for a, b in ta.blocks(texts):
            block = ta.TextBlock(texts[a:b])
            buckets, lettered = trigrams(block)
            for i in range(b - a):
                part = slice(block.starts[i] - 1, block.ends[i] - 1)
                total = totals.setdefault(labels[a + i], np.zeros(BUCKETS, np.int64))
                total += np.bincount(buckets[part][lettered[part]], minlength=BUCKETS)
    for label, total in totals.items():
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(filled), pa.string()), pa.array(filled.astype(np.int32)), pa.array(total[filled])],
            names=["label", "bucket", "n"])


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of n classes.

    All different two-way splits of the classes if they are few; else random
    ones, the best of several draws by the distance of the closest two words.
    """
    if n < 2:
        return np.zeros((n, 0))
    if (1 << (n - 1)) - 1 <= MAX_CODE_BITS:
        splits = np.arange(1, 1 << (n - 1))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(7)
    draws = [np.where(rng.random((n, MAX_CODE_BITS)).argsort(axis=0) < n // 2, 1.0, -1.0) for _ in range(200)]
    return min(draws, key=lambda words: (words @ words.T - np.eye(n) * 2 * MAX_CODE_BITS).max())


@dataclass
class LanguageModel:
    """Fitted classifiers: one column of ``weights`` (by trigram bucket) for each bit of the ``codes``."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    usual_margin: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for each text.

        A text that is null or has no letter is undetermined with score 0; so is
        every text if no language was learned.
        """
        return F.arrow_udf(self.decode, "lang string, score double, ambiguous boolean")(text)

    def decode(self, texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        values = ta.encoded(texts)
        margins = [self.margins(ta.TextBlock(values[a:b])) for a, b in ta.blocks(values)]
        margin = np.concatenate(margins) if margins else np.zeros((0, self.codes.shape[1]))
        if not self.languages:
            names, score = np.full(len(values), UNDETERMINED, object), np.zeros(len(values))
        else:
            # a bit that separates its classes well counts more
            loss = np.log1p(np.exp(-4 * margin[:, None, :] / self.usual_margin * self.codes)) @ (
                self.usual_margin / max(self.usual_margin.mean(), 1e-9)) if self.codes.shape[1] else np.zeros((len(values), 1))
            share = np.exp(loss.min(axis=1, keepdims=True) - loss)
            share /= share.sum(axis=1, keepdims=True)
            names = np.where(lettered, np.array(self.languages, object)[share.argmax(axis=1)], UNDETERMINED)
            score = np.where(lettered, share.max(axis=1), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(score < CLEAR_SCORE)], names=["lang", "score", "ambiguous"])

    def margins(self, block: ta.TextBlock) -> np.ndarray:
        """Mean log-odds of each text's trigrams for each bit."""
        buckets, lettered = trigrams(block)
        at = np.flatnonzero(lettered)
        first = np.searchsorted(at, np.append(block.starts - 1, len(lettered)))
        sums = np.stack([ta.per_text(first, column[buckets[at]]) for column in self.weights.T], axis=1) if self.weights.shape[1] \
            else np.zeros((len(block.starts), 0))
        return sums / np.maximum(np.diff(first), 1)[:, None]


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, label); null texts and labels are left out.

    The driver receives one number per language and trigram bucket, however many texts there are.
    """
    counts = (labelled.select("text", "label").where(F.col("text").isNotNull() & F.col("label").isNotNull())
              .mapInArrow(count_trigrams, "label string, bucket int, n long")
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["label"].unique())
    shares = np.full((len(languages), BUCKETS), 0.5)
    shares[np.searchsorted(languages, counts["label"].to_numpy(object)) if len(counts) else [], counts["bucket"].to_numpy(int)] += counts["n"].to_numpy(float)
    shares /= shares.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.stack([np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in codes.T], axis=1) \
        if codes.shape[1] else np.zeros((BUCKETS, 0))
    usual = np.abs(shares @ weights).mean(axis=0) if len(languages) else np.zeros(0)
    return LanguageModel(languages, codes, weights, np.maximum(usual, 1e-9))
