"""Pipeline that turns a document table into a training mix.

Each stage takes (spark, docs, data_dir) and returns the documents it lets
through, which are written as Parquet and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.llm.decontamination import drop_contaminated
from reelflow.llm.language_id import keep_identified
from reelflow.llm.near_duplicates import keep_one_of_each
from reelflow.llm.secret_scan import redact_secrets
from reelflow.llm.source_mix import mixed_texts
from reelflow.llm.tables import documents, stored

STAGES = [
    ("identify languages", keep_identified),
    ("drop near-duplicates", keep_one_of_each),
    ("drop benchmark contamination", drop_contaminated),
    ("redact secrets", redact_secrets),
    ("mix sources", mixed_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
