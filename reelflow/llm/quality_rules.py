r"""Quality of documents by how far their character and word histograms lie from their language's.

For every document, the shares of character classes and of each language's
most common words are counted, and that of all other words together, so that a
lack of common words counts as distance. The reference of a language is the
mean of these shares over its documents that pass the base rules. A document
is kept when the Jensen-Shannon distance to its reference is small in both
histograms. The fewer words a text has, the further chance alone moves its word
histogram, so shorter texts may lie further away.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import WORD_PATTERN, documents, stored

#: Character classes besides small letters and blanks, as the characters that each leaves out.
CLASSES = {"upper": r"\P{Lu}+", "digit": r"\P{Nd}+", "mark": r"[^.,;:!?'\"()\-]+"}
#: Common words of English, German, French and Spanish.
COMMON = ("the of and to in a is that for it was on with as be by at this from or "
          "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
          "de la le et les des en un du une que est pour qui dans au par pas sur plus "
          "el y los se del las por con no para es lo su al").split()
COMMON = list(dict.fromkeys(COMMON))
LONGEST_COMMON = max(len(w.encode()) for w in COMMON)
MIN_WORDS = 50
MOST_REPEATED = 50     # per cent of words in repeated three-word windows
MOST_CHARACTERS = 0.25  # distance of the character histogram up to which a document is kept
MOST_WORDS = 0.2        # distance of the word histogram up to which a very long document is kept
CHANCE = 4.0            # added to the square of that distance, divided by the number of words


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur twice or more in the text, the first included."""
    def windows(w: Column) -> Column:
        return F.sort_array(F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))

    def places(w: Column) -> Column:
        """Places of the windows that equal a neighbour in sorted order."""
        return F.sort_array(F.transform(F.filter(
            w, lambda x, k: (x["h"] == F.get(w, k + 1)["h"]) | (x["h"] == F.get(w, k - 1)["h"])), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        """Each window adds three words, or fewer where the next one begins earlier."""
        added = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
        return F.aggregate(added, F.lit(0), lambda s, x: s + x)

    return F.when(F.size(words) > 3, _with(_with(windows(words), places), covered)).otherwise(0).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of every text of ``docs``, whose other columns are kept. A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    # Most characters are small letters and blanks; the other classes are counted in what is left without them.
    split = docs.withColumns({
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), "chars": F.length(text),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "rest": F.regexp_replace(text, r"[a-z\x20\x09-\x0D\p{Ll}]+", "")})
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    common = F.transform(F.filter("words", lambda w: (F.octet_length(w) <= LONGEST_COMMON) & F.lower(w).isin(*COMMON)), lambda w: F.lower(w))
    return split.select(
        *(c for c in docs.columns if c != "text"), F.size("words").cast("long").alias("n_words"), "word_chars",
        F.length(F.regexp_replace("rest", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _with(F.col("words"), repeated_words).alias("n_repeat_words"), "chars",
        (F.col("word_chars") - F.length("rest")).alias("c_lower"), (F.col("chars") - F.col("word_chars")).alias("c_blank"),
        *(F.length(F.regexp_replace("rest", p, "")).alias(f"c_{name}") for name, p in CLASSES.items()),
        _with(common, lambda c: F.transform(
            F.array(*map(F.lit, COMMON)), lambda w: F.size(c) - F.size(F.array_remove(c, w)))).alias("common"))


def _distance(own: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two arrays of shares."""
    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    total = F.aggregate(F.zip_with(own, reference, lambda p, q: half(p, q) + half(q, p)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(F.lit(0.0), total / 2))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (text, lang and others but no text) with its counts, distances and verdict.

    Rows without a language, or whose language has no document that passes
    the base rules, are compared with the mean over all languages.
    """
    measured = text_measures(docs).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    classes = F.array(*(F.col(f"c_{name}") / F.greatest("chars", F.lit(1)) for name in ("lower", "blank", *CLASSES)))
    n_other = F.aggregate("common", F.col("n_words"), lambda s, n: s - n)
    shares = stored(measured.withColumn("char_shares", F.array_append(
        classes, F.greatest(F.lit(0.0), F.aggregate(classes, F.lit(1.0), lambda s, p: s - p))))
        .withColumn("word_shares", F.transform(F.array_append("common", n_other), lambda n: n / F.greatest("n_words", F.lit(1)))), "quality-measures")
    good = shares.where("not base_failed")
    means = [vector_to_array(Summarizer.mean(array_to_vector(c))).alias(f"{c}_mean") for c in ("char_shares", "word_shares")]
    own = good.where("lang is not null").groupBy(F.col("lang").alias("own")).agg(*means)
    every = good.agg(*means).select(F.col("char_shares_mean").alias("char_shares_all"), F.col("word_shares_mean").alias("word_shares_all"))
    judged = shares.join(own, F.col("lang") == F.col("own"), "left").join(F.broadcast(every))
    for name, of in (("char_distance", "char_shares"), ("word_distance", "word_shares")):
        judged = judged.withColumn(name, F.coalesce(_distance(F.col(of), F.coalesce(f"{of}_mean", f"{of}_all")), F.lit(0.0)))
    kept = ~F.col("base_failed") & (F.col("char_distance") <= MOST_CHARACTERS) & (
        F.pow("word_distance", F.lit(2)) <= MOST_WORDS ** 2 + CHANCE / F.greatest("n_words", F.lit(1)))
    return judged.withColumn("kept", kept)


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(documents(spark, data_dir).select("doc_id", "lang", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance")
