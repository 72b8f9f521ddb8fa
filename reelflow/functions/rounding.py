"""Rounding of predictions to two decimals.

Predictions are rounded half-even on their exact binary value, so 2.675
(stored as 2.67499999...) gives 2.67 and 0.125 gives 0.12. Spark's ``round``
and ``bround`` round the shortest decimal text instead and give 2.68;
``format_number`` with an explicit pattern formats the exact value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    return F.call_function("format_number", x, F.lit("0.00")).cast("double")
