"""Language identification with averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its words' hashed character n-grams.
Embeddings and softmax weights are trained together by stochastic gradient
descent. A temperature makes the probabilities match held-back texts.

A text is rejected when more of its subwords are new than in held-back texts
of known languages. If its best probability is also lower than theirs, fewer
new subwords are enough. A text that mixes known languages has a low
probability but few new subwords, and stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import documents, fold, sets_aside, share_code
from reelflow.llm.word_grams import WordSums, grams, letter_words

BITS = 16            # subwords are hashed into 2**BITS embeddings
SEEN_BITS = 24       # and into 2**SEEN_BITS bits that tell whether training had them
WIDTH = 16           # numbers in an embedding
ORDERS = (3, 5)      # characters in a subword
SAMPLE_ROWS = 3_000  # labelled rows, about, that the model is trained on
SAMPLE_CHARS = 50_000  # characters that training takes of each of them, which bounds the sample's size
EPOCHS = 5
RATE = 0.5
NO_LANGUAGE = "und"
LOST_SHARE = 0.001   # share of right answers that each rejection point may cost on held-back texts
USUAL_SHARE = 0.99   # share of held-back texts whose new subwords are no sign of an unknown language
TRUSTED = 50         # known subwords that every text is credited with, as a few new ones say little about a short text


def _subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The word's index and the number, below ``2**SEEN_BITS``, of every subword. Its first ``BITS`` bits are the embedding's index."""
    found = [grams(words, order, SEEN_BITS) for order in ORDERS]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


class LanguageModel:
    """Holds the logits of every subword, the product of its embedding and the softmax weights."""

    def __init__(self, texts: list[str], langs: list[str], seed: int = 0):
        self.langs = sorted(set(langs))
        self.temperature, self.reject_below, self.usual_new, self.most_new, self.sums = 1.0, 0.0, 1.0, 1.0, None
        self.seen = np.zeros(1 << SEEN_BITS - 3, np.uint8)
        draw = np.random.default_rng(seed)
        embeddings = draw.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BITS, WIDTH))
        weights = np.zeros((WIDTH, len(self.langs)))
        rows, held_texts = [], []
        for text, lang in zip(texts, langs):
            if words := letter_words(text):
                subwords = _subwords(words)[1]
                if len(rows) % 5 == 4:
                    held_texts.append(text)
                else:
                    np.bitwise_or.at(self.seen, subwords >> 3, np.uint8(1) << (subwords & 7).astype(np.uint8))
                ids, counts = np.unique(subwords >> SEEN_BITS - BITS, return_counts=True)
                rows.append((ids, counts / counts.sum(), self.langs.index(lang)))
        held = [i for i in range(len(rows)) if i % 5 == 4]
        train = np.array([i for i in range(len(rows)) if i % 5 != 4], int)
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            for i in draw.permutation(train):
                ids, share, lang = rows[i]
                own = embeddings[ids]
                mean = share @ own
                error = _softmax(mean @ weights)
                error[lang] -= 1
                step = weights @ error
                weights -= rate * np.outer(mean, error)
                embeddings[ids] = own - rate * len(ids) ** 0.5 * np.outer(share, step)
        self.logits = embeddings @ weights
        if held:
            new = np.array([self._new_share(self._rows(letter_words(t)).sum(axis=0)) for t in held_texts])
            self._calibrate(np.array([rows[i][1] @ self.logits[rows[i][0]] for i in held]), np.array([rows[i][2] for i in held]), new)

    def _calibrate(self, logits: np.ndarray, truth: np.ndarray, new: np.ndarray) -> None:
        def loss(t: float) -> float:
            return -float(np.log(np.maximum(_softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean())

        self.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        best = _softmax(logits / self.temperature)
        right = best.argmax(axis=1) == truth
        if right.any():
            self.reject_below = float(np.quantile(best.max(axis=1)[right], LOST_SHARE))
            self.usual_new, self.most_new = map(float, np.quantile(new[right], (USUAL_SHARE, 1 - LOST_SHARE)))

    @staticmethod
    def _new_share(total: np.ndarray) -> float:
        """Share of subwords that training didn't have, from a sum of ``_rows``."""
        return float(total[-2] / (total[-1] + TRUSTED))

    def _rows(self, words: list[str]) -> np.ndarray:
        """The word's summed logits, its number of new subwords and that of all its subwords."""
        if not words:
            return np.zeros((0, len(self.langs) + 2))
        owner, subwords = _subwords(words)
        new = (self.seen[subwords >> 3] >> (subwords & 7).astype(np.uint8)) & 1 == 0
        ids = subwords >> SEEN_BITS - BITS
        order = np.argsort(owner, kind="stable")
        starts = np.searchsorted(owner[order], np.arange(len(words)))
        sums = np.add.reduceat(self.logits[ids[order]], starts)
        return np.column_stack([sums, np.bincount(owner, new, len(words)), np.bincount(owner, minlength=len(words))])

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether to reject the text. A text without letters is rejected."""
        words = letter_words(text)
        if not self.langs or not any(c.isalpha() for w in words for c in w):
            return NO_LANGUAGE, 0.0, True
        if self.sums is None:
            self.sums = WordSums(self._rows)
        total = self.sums(words)
        chances = _softmax(total[:-2] / total[-1] / self.temperature)
        best, new = int(chances.argmax()), self._new_share(total)
        return self.langs[best], float(chances[best]), new > (self.usual_new if chances[best] < self.reject_below else self.most_new)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def highest_place(wanted: float, texts: int) -> int:
    """The hash up to which texts are taken, so that about ``wanted`` of a language's ``texts`` are."""
    return min(int(wanted / max(texts, 1) * 2**63), 2**63 - 1)


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Train on a sample of ``labelled`` (text, lang), as many different texts of each language as there are.

    The sample has about ``SAMPLE_ROWS`` texts, however many rows there are,
    and the first ``SAMPLE_CHARS`` characters of each. Repeated rows count
    once. Rows with a null in either column and empty texts are left out.
    """
    usable = labelled.select("text", "lang", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("place"))
    usable = usable.where("lang is not null and text != ''")
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("place").alias("texts")).orderBy(F.desc("texts"), "lang").limit(SAMPLE_ROWS).collect()
    if not sizes:
        return LanguageModel([], [])
    last = F.lit(None).cast("long")
    for row in sizes:
        last = F.when(F.col("lang") == row["lang"], highest_place(SAMPLE_ROWS / len(sizes), row["texts"])).otherwise(last)
    sample = usable.where(F.col("place") <= last).select(F.substring("text", 1, SAMPLE_CHARS).alias("text"), "lang").distinct()
    sample = sample.toArrow().to_pandas().sort_values(["text", "lang"])
    sample = sample.sample(frac=1, random_state=0)
    return LanguageModel(sample["text"].tolist(), sample["lang"].tolist())


def language_columns(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, a struct of lang_pred, score and rejected, for every whole text.

    Null texts and texts without a letter get ``und``, score 0 and are rejected.
    Repeated rows get equal results.
    """
    share_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    return docs.withColumn("language", language("text"))


def _training_rows(docs: DataFrame) -> DataFrame:
    return docs.where(fold("doc_id", 4) != 2)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside fold 2 of 4.

    Returns doc_id, held_out (the document is in fold 2), lang_pred, score and rejected.
    """
    docs = documents(spark, data_dir)
    found = language_columns(docs.select("doc_id", "text"), fit_language_model(_training_rows(docs)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "language.*")


@sets_aside("language")
def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose language the model recognises; rejected ones go."""
    found = language_columns(docs, fit_language_model(_training_rows(docs)))
    return found.where(~F.col("language.rejected")).select(docs.columns)
