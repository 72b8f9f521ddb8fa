"""Groups of words that are spelt one letter apart, found by walking a trie of all words.

The trie is a table of edges (node, letter, child); a node is the start that
its words share. All words walk it together, a letter at a time. A state says
how much of a word is read and which node that leads to after the one edit. A
state that has read its word and stands where another word ends has found a
neighbour. Only replaced and deleted letters are tried, as a letter that one
word lacks is one too many in the other.

Words of more than ``TRIE_DEPTH`` letters, which are rare but may be very long,
don't walk the trie. They meet by checksums of what is left of them without one
of their letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import documents, share_code, stored
from reelflow.session import run_dir

LEAST_LETTERS, LEAST_COUNT = 5, 3
FIRST_DEPTH = (LEAST_LETTERS + 2) // 2  # where the later half of the shortest word begins, its two marks included
TRIE_DEPTH = 40
NOISE = 97                              # one in so many words loses a letter
CLEAR = 2                               # a word's form occurs so many times as often, at least
_RUN = re.compile(rb"[A-Za-z\xC0-\xFF]{%d,}" % LEAST_LETTERS)
_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79AC68E047
PAIRS = "word string, n long, near string, n_near long"


def text_words(doc_id: int | None, text: str | None) -> Iterator[tuple[bytes, int]]:
    """Words of a text with 5 letters or more, in Latin-1 with A to Z in lower case, and how often they occur.

    To stand in for typing errors, a word whose checksum with the document's
    id is a multiple of ``NOISE`` loses the letter that the checksum points to.
    """
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for run, n in Counter(_RUN.findall((text or "").encode("latin-1", "replace").lower())).items():
        h = crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
        if h % NOISE == 0:
            run = run[:h % len(run)] + run[h % len(run) + 1:]
        yield run, n


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) for the words of all texts that have 5 letters or more and occur 3 times or more."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for word, n in text_words(doc_id, text.as_py()):
                    if len(word) >= LEAST_LETTERS:
                        found[word] += n
            yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w in found], pa.string()), "n": pa.array(found.values(), pa.int64())})

    return (docs.select("doc_id", "text").mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def _letter(at: Column | int) -> Column:
    """The letter of ``spelling`` at a place that counts from 0."""
    return F.substring("spelling", F.lit(at) + 1, F.lit(1))


def _bit(letter: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)


def trie(spellings: DataFrame) -> DataFrame:
    """The edges of the trie of ``spellings`` (spelling, n), with the spelling and its count where one ends at the child.

    ``next`` has a bit for each letter that goes on from the child. Nodes are
    named by a hash, and two with the same one would only add false pairs.
    """
    starts = spellings.select("*", F.explode(F.sequence(F.lit(FIRST_DEPTH + 1), F.length("spelling"))).alias("depth"))
    ends = F.max(F.when(F.col("depth") == F.length("spelling"), F.col("n")))
    return (starts.groupBy("depth", F.left("spelling", F.col("depth")).alias("child")).agg(ends.alias("n_near"), F.bit_or(_bit(_letter(F.col("depth")))).alias("next"))
            .select("depth", F.xxhash64(F.left("child", F.col("depth") - 1)).alias("node"), F.right("child", F.lit(1)).alias("letter"),
                    F.xxhash64("child").alias("child"), "next", F.when(F.col("n_near").isNotNull(), F.col("child")).alias("near"), "n_near"))


def trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (word, n, near, n_near) of ``words`` (word, n) that differ by one letter replaced, or by one that ``word`` has too many.

    Words stand in the trie twice, read forwards and backwards, and only the
    half read last is edited. There the trie has few branches; near its root
    every word would meet the whole alphabet, and almost all would go on for
    several levels. A mark at the start tells the directions apart, and one at
    the end lets only whole words be found. Pairs may be found twice, and
    replacements are found from one side.
    """
    spellings = stored(words.select(F.concat(F.lit(">"), "word", F.lit("$")).alias("spelling"), "n")
                       .union(words.select(F.concat(F.lit("<"), F.reverse("word"), F.lit("$")), "n")), "trie-spellings")
    edges = stored(trie(spellings).sortWithinPartitions("depth"), "trie-edges")
    length, read = F.length("spelling"), F.col("read")
    ahead = {"letter": _letter(read), "then": _bit(_letter(read + 1))}
    goes_on = F.col("next").bitwiseAND(F.col("then")) != 0
    after = ["spelling", "n", (read + 1).alias("read"), F.col("child").alias("node"), "near", "n_near"]
    states, folder = None, run_dir(words.sparkSession, "trie-states")
    schema = "spelling string, n long, read int, node long, near string, n_near long"
    for depth in range(FIRST_DEPTH, spellings.agg(F.max(length)).first()[0] or 0):
        level = edges.where(F.col("depth") == depth + 1).hint("shuffle_hash")
        # Words that get here unedited, to the node that is their own start, with a letter of the later half to read.
        fresh = (spellings.where((length > depth + 1) & (length <= 2 * depth + 1))
                 .select("*", F.lit(depth).alias("read"), F.xxhash64(F.left("spelling", F.lit(depth))).alias("node")))
        replaced = fresh.withColumns(ahead).withColumnRenamed("letter", "own").join(level, "node").where((F.col("letter") > F.col("own")) & goes_on)
        deleted = fresh.withColumn("read", read + 1)
        read_on = (deleted if states is None else deleted.union(states)).withColumns(ahead).join(level, ["node", "letter"]).where(goes_on)
        replaced.select(*after).union(read_on.select(*after)).write.parquet(f"{folder}/depth={depth}")
        states = words.sparkSession.read.schema(schema).parquet(f"{folder}/depth={depth}").where("near is null").select("spelling", "n", "read", "node")
    if states is None:
        return words.sparkSession.createDataFrame([], PAIRS)

    def word(spelling: str) -> Column:
        letters = F.substring(spelling, F.lit(2), F.length(spelling) - 2)
        return F.when(F.startswith(F.col(spelling), F.lit("<")), F.reverse(letters)).otherwise(letters)

    ended = words.sparkSession.read.schema(schema).parquet(folder).where("near is not null")
    return ended.select(word("spelling").alias("word"), "n", word("near").alias("near"), "n_near").where(F.levenshtein("word", "near", 1) == 1)


def rests(word: str) -> tuple[int, list[int]]:
    """A checksum of the word, and those of what is left of it without each of its letters in turn."""
    codes, power, powers = list(map(ord, word)), 1, []
    for _ in codes:
        powers.append(power)
        power = power * _BASE % _PRIME
    before, after, without = 0, sum(c * p for c, p in zip(codes[1:], powers)), []
    for at, code in enumerate(codes):
        without.append((before + after) % _PRIME)
        before += code * powers[at]
        if at + 1 < len(codes):
            after -= codes[at + 1] * powers[at]
    return before % _PRIME, without


def long_neighbours(words: DataFrame) -> DataFrame:
    """The same pairs as :func:`trie_neighbours`, by checksums, which then are confirmed on the words themselves."""
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word in batch.column("word"):
                own, without = rests(word.as_py())
                yield pa.RecordBatch.from_pydict({"own": [own] * (len(without) + 1), "place": [-1, *range(len(without))], "rest": [own, *without]})

    summed = stored(words.select("word").mapInArrow(checksums, "own long, place long, rest long"), "word-rests")
    left, right = summed.where("place >= 0"), summed.select(F.col("own").alias("other"), F.col("place").alias("at"), "rest")
    pairs = left.join(right, "rest").where("own <> other and (at = -1 or at = place and own < other)").select("own", "other").distinct()
    keyed = words.select("word", "n").mapInArrow(_with_checksum, "own long, word string, n long")
    near = keyed.select(F.col("own").alias("other"), F.col("word").alias("near"), F.col("n").alias("n_near"))
    return pairs.join(keyed, "own").join(near, "other").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "n_near")


def _with_checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([rests(w)[0] for w in batch.column("word").to_pylist()], pa.int64()), *batch.columns], ["own", "word", "n"])


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs (word, near, n_near) of ``words`` (word, n) that one inserted, deleted or replaced letter makes equal, from both sides."""
    found = trie_neighbours(words.where(F.length("word") <= TRIE_DEPTH))
    long = words.where(F.length("word") >= TRIE_DEPTH)
    if not long.isEmpty():
        found = found.union(long_neighbours(long))
    both = F.array(F.struct("word", "near", "n_near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("n_near")))
    return found.select(F.inline(both)).repartition("word").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of ``forms`` (word, form): where the forms of forms end.

    Each step goes twice as far. A form is more frequent than its word, so the
    steps are few and never go round in circles.
    """
    state = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        state = stored(state.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if state.where("moved").isEmpty():
            return state.select("word", "root")
        state = state.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """The form of every row of ``words`` (word, n; no word twice): word, form, root, n, n_near and form_n.

    A word's form is its most frequent neighbour, the first in the order of
    code points if there are several, provided that it occurs twice as often
    as the word. ``root`` follows the forms to the last one.
    """
    best = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_near")).alias("less"), "near")).alias("best"))
    clear = -F.col("best.less") >= CLEAR * F.col("n")
    rated = stored(words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                           F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.less")).alias("form_n")), "word-forms")
    return (rated.join(roots(rated.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def group_spelling_variants(docs: DataFrame) -> DataFrame:
    """:func:`group_variants` for the words of ``docs`` (doc_id, text). Null texts have no words, and repeated rows count each time."""
    share_code(docs.sparkSession)
    return group_variants(stored(count_words(docs), "word-counts"))


def find_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of the words of all documents."""
    return group_spelling_variants(documents(spark, data_dir))
