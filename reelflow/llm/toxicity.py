"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

The models give the probability of a word's characters, each from the
characters before it. Counts are absolute-discounted per class, and what the
discount frees goes to the n-gram's probability over both classes together,
so an expression that one class has hardly seen gets nearly the same
probability from both. Inflected forms of a known stem share the stem's
evidence.

A text's score compares the two log-likelihoods per word. Words whose ratio
is below ``MIN_EVIDENCE`` add nothing: small ratios reflect the topics and
languages of the labelled rows, and would add up over a long text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import documents, fold, share_code, small_side
from reelflow.llm.word_grams import WordSums, grams, letter_words
from reelflow.sources.tables import read_table

ORDER = 8                # characters in an n-gram, the predicted one included
BITS = 22                # n-grams are counted in 2**BITS cells, which bounds the model
DISCOUNT = 0.75
SHARED_STRENGTH = 40.0   # how many characters' worth of trust the shared counts get
MIN_EVIDENCE = 2.0       # nats
EVIDENCE_DIGITS = 4      # decimals of the evidence per word by which labelled texts are counted to set the decision point
WORDS_HELD = 200_000     # distinct words a task counts before it hands them on


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and ordinary texts each word occurs; a word may appear in several output rows."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def rows() -> pd.DataFrame:
        words = list(counts[0].keys() | counts[1].keys())
        out = pd.DataFrame({"word": pd.Series(words, dtype=object), "ordinary": [counts[0][w] for w in words], "toxic": [counts[1][w] for w in words]})
        for c in counts:
            c.clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update(set(letter_words(text)))
            if len(counts[0]) + len(counts[1]) > WORDS_HELD:
                yield rows()
    yield rows()


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        owner, gram, context, _ = grams(batch["word"].tolist(), ORDER, BITS)
        table = pd.DataFrame({"gram": gram, "context": context, "ordinary": batch["ordinary"].to_numpy()[owner],
                              "toxic": batch["toxic"].to_numpy()[owner]})
        yield table.groupby("gram", as_index=False).agg({"context": "max", "ordinary": "sum", "toxic": "sum"})


class ToxicityModel:
    """Log-likelihood ratios by n-gram cell, and the ratio per word from which a text counts as toxic."""

    def __init__(self, counts: pd.DataFrame):
        gram, context = counts["gram"].to_numpy(np.int64), counts["context"].to_numpy(np.int64)
        cells, logs, both = 1 << BITS, [], (counts["ordinary"] + counts["toxic"]).to_numpy(float)
        shared = both / np.maximum(np.bincount(context, both, cells)[context], 1)
        for name in ("ordinary", "toxic"):
            n = counts[name].to_numpy(float)
            total = np.bincount(context, n, cells)[context]
            kinds = np.bincount(context, n > 0, cells)[context]
            logs.append(np.log((np.maximum(n - DISCOUNT, 0) + (DISCOUNT * kinds + SHARED_STRENGTH) * shared)
                               / (total + SHARED_STRENGTH)))
        self.ratios = np.zeros(cells, np.float32)
        self.ratios[gram] = logs[1] - logs[0]
        self.threshold = 0.05
        self.sums: WordSums | None = None

    def _evidence(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros((0, 1))
        owner, gram, _, _ = grams(words, ORDER, BITS)
        ratio = np.bincount(owner, self.ratios[gram], len(words))
        return np.where(ratio >= MIN_EVIDENCE, ratio, 0.0)[:, None]

    def per_word(self, text: str | None) -> float:
        """Evidence of toxicity per word of the whole text; 0 for a text without words."""
        if self.sums is None:
            self.sums = WordSums(self._evidence)
        words = letter_words(text)
        return float(self.sums(words)[0]) / len(words) if words else 0.0

    def calibrate(self, lowest: np.ndarray, highest: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> None:
        """Set the threshold with the fewest errors, midway in the best gap, from the texts of both classes in each narrow range of the evidence."""
        order = np.argsort(lowest)
        low, high, negative, positive = lowest[order], highest[order], ordinary[order], toxic[order]
        if not positive.sum() or not negative.sum():
            return
        errors = np.cumsum(positive) + negative.sum() - np.cumsum(negative)  # with a threshold right above each range
        edges = np.append((low[1:] + high[:-1]) / 2, high[-1] + 0.01)
        best = np.flatnonzero(errors == errors.min())
        self.threshold = max(1e-3, float(edges[best[len(best) // 2]]))

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0.5 at the threshold."""
        return 1.0 / (1.0 + float(np.exp(min(50.0, 4.0 * (1.0 - self.per_word(text) / self.threshold)))))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Count all rows of ``labelled`` (text, toxic 0/1); rows with a null in either are left out.

    The driver receives at most ``2**BITS`` cells of counts and, for the
    threshold, the number of texts by evidence, rounded to ``EVIDENCE_DIGITS``.
    """
    share_code(labelled.sparkSession)
    labelled = labelled.select("text", "toxic").where("text is not null and toxic in (0, 1)")
    words = (labelled.mapInPandas(_word_counts, "word string, ordinary long, toxic long")
             .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    cells = (words.mapInPandas(_gram_counts, "gram long, context long, ordinary long, toxic long")
             .groupBy("gram").agg(F.max("context").cast("int").alias("context"),
                                  F.sum("ordinary").cast("float").alias("ordinary"), F.sum("toxic").cast("float").alias("toxic")))
    model = ToxicityModel(cells.withColumn("gram", F.col("gram").cast("int")).toArrow().to_pandas())
    seen = (toxicity_column(labelled, model, "per_word").groupBy(F.round("per_word", EVIDENCE_DIGITS))
            .agg(F.min("per_word").alias("lowest"), F.max("per_word").alias("highest"), F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow().to_pandas())
    model.calibrate(*[seen[c].to_numpy(float) for c in ("lowest", "highest", "ordinary", "toxic")])
    return model


def toxicity_column(docs: DataFrame, model: ToxicityModel, method: str = "score", name: str | None = None) -> DataFrame:
    """Add the model's ``score`` (or ``per_word`` evidence) of every whole text. Null and empty texts score lowest."""
    share_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def value(texts: pd.Series) -> pd.Series:
        one = getattr(shared.value, method)
        return pd.Series([one(t) for t in texts], dtype="float64")

    return docs.withColumn(name or method, value("text"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 0 of 5.

    Returns doc_id, held_out (the document is in fold 0), score and predicted.
    """
    docs = documents(spark, data_dir)
    labels = (read_table(spark, data_dir, "labels").where("toxic is not null").where(fold("doc_id", 5) != 0)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = fit_toxicity(docs.select("doc_id", "text").join(small_side(labels, 32), "doc_id"))
    return toxicity_column(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
