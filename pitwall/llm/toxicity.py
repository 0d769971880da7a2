"""Toxicity scores from weak supervision.

Many weak voters look at a text: words and word beginnings of a lexicon that is
learned from labelled texts, a given list of plain insults, and patterns such
as several lexicon words in one text. A generative model of the votes estimates
how accurate each voter is and which voters say the same thing, and turns the
votes on the training texts into probable labels. A linear classifier is fitted
to those and scores every text.

Terms are kept as 64-bit hashes of lower-cased words and of word beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import text_arrays as ta
from pitwall.llm.linear import fit_logistic, sigmoid
from pitwall.llm.tables import bounded_sample

# Labelled texts of each class that voters and the classifier are fitted on, at most about.
TRAINING_TEXTS = 6000
CANDIDATE_TERMS = 3000
MAX_VOTERS = 400
# Bytes of a word's beginning that count as a term; a word shorter than that has none.
BEGINNINGS = (4, 5, 6, 8)
GIVEN_TEXTS = 5
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "trash", "worthless", "pathetic", "disgusting", "clown")


def terms(block: ta.TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and texts of a block's words, then of their beginnings of each length."""
    starts, ends, first = block.pieces(ta.NOT_LETTER)
    text = ta.owner(first)
    yield block.hashes(starts, ends), text
    for size in BEGINNINGS:
        long = ends - starts >= size
        yield block.hashes(starts[long], starts[long] + size) ^ np.uint64(size), text[long]


def term_hash(word: str) -> int:
    block = ta.TextBlock([word.encode()], lower=True)
    return int(next(terms(block))[0][0])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term, how many toxic and how many other texts of an Arrow batch have it."""
    for batch in batches:
        texts, toxic = ta.encoded(batch.column("text")), batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        found = []
        for a, b in ta.blocks(texts):
            for hashes, text in terms(ta.TextBlock(texts[a:b], lower=True)):
                once = np.unique(np.stack([hashes, text.astype(np.uint64)]), axis=1)
                found.append(np.stack([once[0], toxic[a + once[1].astype(np.int64)].astype(np.uint64)]))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.uint64)
        keys, inverse = np.unique(pairs[0], return_inverse=True)
        hits = np.bincount(inverse, pairs[1].astype(float), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(hits), pa.array(np.bincount(inverse, minlength=len(keys)).astype(np.int64))],
            names=["term", "toxic", "texts"])


def found_terms(texts: list[bytes], wanted: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: its range, the texts and numbers of the wanted (sorted) terms, and words per text."""
    for a, b in ta.blocks(texts):
        block = ta.TextBlock(texts[a:b], lower=True)
        text_parts, term_parts = [], []
        words = None
        for hashes, text in terms(block):
            if words is None:
                words = np.bincount(text, minlength=b - a)
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            hit = np.flatnonzero(wanted[at] == hashes)
            text_parts.append(text[hit])
            term_parts.append(at[hit])
        yield a, b, np.concatenate(text_parts), np.concatenate(term_parts), words


@dataclass
class VoteModel:
    """What is known of each voter: how often it fires on toxic and on other texts, and its weight among like voters."""

    prior: float
    fires_if_toxic: np.ndarray
    fires_if_clean: np.ndarray
    independence: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        fired = np.log(self.fires_if_toxic / self.fires_if_clean) * self.independence
        silent = np.log((1 - self.fires_if_toxic) / (1 - self.fires_if_clean)) * self.independence
        return sigmoid(np.log(self.prior / (1 - self.prior)) + votes @ fired + (1 - votes) @ silent)


def fit_votes(votes: np.ndarray, start: np.ndarray, rounds: int = 12) -> VoteModel:
    """Expectation-maximisation over the votes (texts x voters, 0 or 1), from a first guess of the labels.

    Voters that agree more than the labels explain share one vote: each counts
    for one over the sum of its positive correlations within the classes.
    """
    belief = np.clip(start.astype(float), 0.02, 0.98)
    independence = np.ones(votes.shape[1])
    for _ in range(rounds):
        toxic, clean = belief.sum() + 1.0, (1 - belief).sum() + 1.0
        fires = (belief @ votes + 0.1) / (toxic + 0.2), ((1 - belief) @ votes + 0.1) / (clean + 0.2)
        residual = votes - np.outer(belief, fires[0]) - np.outer(1 - belief, fires[1])
        spread = np.sqrt((residual**2).mean(axis=0)) + 1e-9
        alike = np.maximum((residual.T @ residual) / len(votes) / np.outer(spread, spread), 0)
        np.fill_diagonal(alike, 1)
        independence = 1 / np.where(alike > 0.1, alike, 0).sum(axis=0)
        model = VoteModel(float(np.clip(belief.mean(), 0.01, 0.99)), *(np.clip(f, 1e-5, 1 - 1e-5) for f in fires), independence)
        belief = model.posterior(votes)
    return model


@dataclass
class ToxicityModel:
    """Sorted voter terms and the classifier's weights: one for each term, the patterns and the intercept."""

    voters: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        values = ta.encoded(texts)
        out = np.zeros(len(values))
        for a, b, text, term, words in found_terms(values, self.voters):
            keys = np.unique(text * len(self.voters) + term)
            text, term = keys // len(self.voters), keys % len(self.voters)
            total = np.bincount(text, self.weights[term], b - a)
            out[a:b] = total + patterns(np.bincount(text, minlength=b - a), words) @ self.weights[len(self.voters):-1]
        return pa.array(sigmoid(out + self.weights[-1]))

    def score(self, text: Column) -> Column:
        """How likely each text is toxic, 0 to 1; null and empty texts get the score of a text without any term."""
        return F.arrow_udf(self.scores, "double")(text)


def patterns(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Pattern votes of a text: any lexicon term at all, several of them, and many for its length."""
    return np.stack([hits >= 1, hits >= 4, 20 * hits >= np.maximum(words, 1)], axis=1).astype(float)


def choose_voters(votes: np.ndarray, toxic: np.ndarray, most: int) -> np.ndarray:
    """Terms that together cover the toxic texts: each pick halves what its texts still count for.

    So the many words of one copied text don't crowd out terms that occur in
    different texts. A term that hits clean texts as often as toxic ones is no voter.
    """
    hits = votes[toxic].astype(np.float32)
    false = 5.0 * votes[~toxic].sum(axis=0) * (toxic.sum() / max((~toxic).sum(), 1))
    need, chosen = np.ones(len(hits), np.float32), []
    open_terms = np.ones(votes.shape[1], bool)
    gain = need @ hits
    while len(chosen) < most and open_terms.any():
        value = np.where(open_terms, gain - false, -np.inf)
        best = int(value.argmax())
        if value[best] < 0.5:
            break
        chosen.append(best)
        open_terms[best] = False
        rows = np.flatnonzero(hits[:, best])
        gain -= (need[rows] / 2) @ hits[rows]
        need[rows] /= 2
    return np.array(sorted(chosen), dtype=np.int64)


def fit_toxicity(documents: DataFrame, labels: DataFrame, texts_per_class: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from labelled documents: ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    Rows without a document or a label are left out. Equal texts count once, as
    toxic if more than half of their labels are. Fitted on about
    ``texts_per_class`` texts of each class, drawn by a hash of doc_id; without
    toxic examples only the plain insults vote.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    drawn = bounded_sample(known, "doc_id", texts_per_class, by="toxic")
    # at most about twice texts_per_class rows of two numbers
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy("text").agg((F.avg("toxic") > 0.5).cast("int").alias("toxic"))
    counted = (sample.mapInArrow(count_terms, "term long, toxic long, texts long")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")))
    candidates = (counted.where("toxic >= 3 and toxic > 0.8 * texts")
                  .orderBy(F.desc(F.col("toxic") - 3 * (F.col("texts") - F.col("toxic"))), "term").limit(CANDIDATE_TERMS).toPandas())
    given = np.array([term_hash(word) for word in INSULTS], np.uint64)
    wanted = np.unique(np.concatenate([candidates["term"].to_numpy(np.int64).view(np.uint64), given]))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, word_counts = [], []
            for a, b, text, term, words in found_terms(ta.encoded(batch.column("text")), wanted):
                word_counts += words.tolist()
                rows += [np.unique(term[text == i]).tolist() for i in range(b - a)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.list_(pa.int32())), pa.array(word_counts, pa.int64()), batch.column("toxic")], names=["terms", "words", "toxic"])

    rows = sample.mapInArrow(matched, "terms array<int>, words long, toxic int").toPandas()
    # what is known without labels: GIVEN_TEXTS made-up texts with each plain insult alone, and one without any
    known_at = np.repeat(np.searchsorted(wanted, given), GIVEN_TEXTS)
    votes = np.zeros((len(rows) + len(known_at) + 1, len(wanted)), np.uint8)
    for i, found in enumerate(rows["terms"]):
        votes[i, found] = 1
    votes[np.arange(len(known_at)) + len(rows), known_at] = 1
    toxic = np.concatenate([rows["toxic"].to_numpy(int), np.ones(len(known_at), int), [0]]).astype(bool)
    words = np.append(rows["words"].to_numpy(int), np.full(len(known_at) + 1, 100))
    chosen = np.union1d(choose_voters(votes, toxic, MAX_VOTERS), np.searchsorted(wanted, given))
    votes = votes[:, chosen].astype(float)
    signs = np.column_stack([votes, patterns(votes.sum(axis=1).astype(int), words)])
    probable = fit_votes(signs, toxic).posterior(signs)
    return ToxicityModel(wanted[chosen], fit_logistic(signs, probable))
