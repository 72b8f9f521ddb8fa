"""Batch file names: ``<prefix>_<run start epoch seconds>_<batch number>.csv``.

The prefix is everything before the last two underscores. Numbers are not
zero-padded, so text order puts batch 10 before batch 2; jobs order files by
the parsed integers instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATTERN = r"^(.*)_([0-9]+)_([0-9]+)\.csv$"


def batch_file_name(prefix: Column | str, run_start: Column | int, batch_no: Column) -> Column:
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    r = F.lit(run_start) if isinstance(run_start, int) else run_start
    return F.format_string("%s_%d_%d.csv", p, r.cast("bigint"), batch_no.cast("int"))


def name_prefix(file_name: Column) -> Column:
    return F.regexp_extract(file_name, _PATTERN, 1)


def run_start(file_name: Column) -> Column:
    return F.regexp_extract(file_name, _PATTERN, 2).try_cast("bigint")


def batch_number(file_name: Column) -> Column:
    return F.regexp_extract(file_name, _PATTERN, 3).try_cast("int")
