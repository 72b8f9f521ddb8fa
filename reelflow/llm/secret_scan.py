r"""Credentials in text, told apart from copied examples by who else has them.

Patterns find candidate spans. Over the whole corpus, each candidate value is
then counted by the distinct repositories and owners that hold it. A value
that many owners share is an example from documentation or a test key; one
that few owners have, and that looks random, is treated as live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import documents, sets_aside, share_code, small_side, stored

MAX_OWNERS = 2       # a value that more owners share is a copied example
MIN_BITS = 2.5       # entropy per character of a live-looking value
SHORT = 12           # characters below which entropy says little, so that a value must mix kinds of characters instead
DIGESTS = (32, 40, 64, 96, 128)  # hexadecimal digits of checksums and commit ids, which are no secrets where nothing names them one
REDACTED = "[REDACTED]"

_ANY_CASE = re.ASCII | re.IGNORECASE
#: Kind, pattern, group that holds the secret value, and the shortest length that counts.
#: A match that is too short is dropped, but no other match may start inside it.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _ANY_CASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"), 0, 40),
    ("forge_token", re.compile(r"gh[pousr]_[A-Za-z0-9]+"), 0, 40),
)
BASE_KINDS = ("assign", "access", "hex")
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value_start:int,value_end:int,secret:string,random:boolean>>"


#: A digit beside a letter, or a capital after a small letter.
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])|.*[a-z].*[A-Z]", re.DOTALL)


def looks_random(kind: str, value: str) -> bool:
    """Whether a value, long enough for its kind, looks made at random and not like a word, a filler or a checksum."""
    n = len(value)
    if kind == "hex" and n in DIGESTS:
        return False
    if n < SHORT:
        return len(set(value)) > n // 2 and _MIXED.match(value) is not None
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values()) >= MIN_BITS


def find_spans(text: str | None) -> list[tuple]:
    """Every candidate of a whole text, by start and then by kind. Null and empty texts have none."""
    spans = []
    for rank, (kind, pattern, group, shortest) in enumerate(KINDS if text else ()):
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) >= shortest:
                digest = hashlib.sha256(value.encode("utf-8", "surrogatepass")).hexdigest()
                spans.append((match.start(), rank, kind, match.end(), *match.span(group), digest, looks_random(kind, value)))
    return sorted(spans)


def with_spans(docs: DataFrame) -> DataFrame:
    share_code(docs.sparkSession)

    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("start", "rank", "kind", "end", "value_start", "value_end", "secret", "random")
        return pd.Series([[dict(zip(names, s)) for s in find_spans(t)] for t in texts], dtype=object)

    return docs.withColumn("secret_spans", spans("text"))


def judged_spans(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """One row per candidate of ``found``: its row's ``secret_row``, the span, how widely its value is held, and ``live``.

    ``found`` has ``secret_row``, unique for each row, and ``secret_spans``.
    A null repository or owner counts as one more, unnamed.
    """
    each = found.select("secret_row", F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.explode("secret_spans").alias("span"))
    held = each.groupBy(F.col("span.secret").alias("secret")).agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    return (each.withColumn("secret", F.col("span.secret")).join(held, "secret")
            .select("secret_row", "span", "repositories", "owners",
                    ((F.col("owners") <= MAX_OWNERS) & F.col("span.random")).alias("live")))


def _listed(spans: str, keep: str) -> F.Column:
    """The spans as kind:start:end, comma-joined."""
    return F.expr(f"array_join(transform(filter({spans}, s -> {keep}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with a document as the repository and its source as the owner.

    Returns doc_id, the number of assignments, access keys and hexadecimal
    runs, a digest of those spans, all spans, and how many of them are live
    and how many are copied examples.
    """
    found = stored(with_spans(documents(spark, data_dir).select("doc_id", "source", "text"))
                   .select("doc_id", "source", "secret_spans", F.monotonically_increasing_id().alias("secret_row")), "secret-scan")
    verdicts = judged_spans(found, "doc_id", "source").groupBy("secret_row").agg(
        F.count_if("live").alias("n_live"), F.count_if(F.col("owners") > MAX_OWNERS).alias("n_example"))
    counts = [F.expr(f"size(filter(secret_spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = "s.kind in ({})".format(", ".join(f"'{k}'" for k in BASE_KINDS))
    return found.join(verdicts, "secret_row", "left").select(
        "doc_id", *counts, F.sha2(_listed("secret_spans", base), 256).alias("base_sha256"), _listed("secret_spans", "true").alias("spans"),
        *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_live", "n_example")))


@sets_aside("secret_spans", "secret_row", "live_values")
def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every live-looking value in their texts replaced by ``[REDACTED]``.

    Copied examples stay. Only documents with candidates are moved between
    tasks. ``n_chars``, where present, follows the new text.
    """
    scanned = with_spans(docs)
    found = stored(scanned.where(F.size("secret_spans") > 0).withColumn("secret_row", F.monotonically_increasing_id()), "secret-redaction")
    live = stored(judged_spans(found, "doc_id", "source").where("live").groupBy("secret_row").agg(
        F.sort_array(F.collect_set(F.struct("span.value_start", "span.value_end"))).alias("live_values")), "secret-live")
    live = small_side(live, 48 + 32 * F.size("live_values"))

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([t if v is None else cut_out(t, [(s["value_start"], s["value_end"]) for s in v])
                          for t, v in zip(texts, values)], dtype=object)

    changed = found.join(live, "secret_row", "left").withColumn("text", redacted("text", "live_values"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return scanned.where(F.size("secret_spans") == 0).select(docs.columns).unionByName(changed.select(docs.columns))


def cut_out(text: str, values: list[tuple[int, int]]) -> str:
    """Replace the ranges, sorted by start and perhaps overlapping, in ``text``."""
    parts, at = [], 0
    for start, end in values:
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*parts, text[at:]])
