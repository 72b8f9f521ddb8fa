"""Versioned model sets: one Parquet table partitioned by (task, set_no).

Each saved model is one row of parameters (features, scaling, intercept,
coefficients, centres) under ``<store>/task=<task>/set_no=<n>/``, so a model
loads on its own, and saving a set again replaces exactly that set's
folders (dynamic partition overwrite). All sets of a training run are saved
by one distributed write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TASKS = ("like", "rating", "segment")

MODEL_SCHEMA = T.StructType([
    T.StructField("task", T.StringType()),
    T.StructField("set_no", T.IntegerType()),
    T.StructField("seed", T.LongType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("scale", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("constant_label", T.IntegerType()),
    T.StructField("centers", T.ArrayType(T.ArrayType(T.DoubleType()))),
])


def model_path(store: str, task: str, set_no: int) -> str:
    return f"{store.rstrip('/')}/task={task}/set_no={set_no}"


def save_models(models: DataFrame, store: str) -> None:
    """Write model rows; existing (task, set_no) folders present in ``models`` are replaced."""
    (models.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_SCHEMA.fields])
     .repartition("task", "set_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("task", "set_no").parquet(store))


def saved_models(spark: SparkSession, store: str) -> DataFrame:
    """(task, set_no, path) of every saved model; empty when nothing is saved yet."""
    try:
        df = spark.read.schema(MODEL_SCHEMA).parquet(store)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "task string, set_no int, path string")
        raise
    return (df.select("task", "set_no").distinct()
            .withColumn("path", F.format_string("%s/task=%s/set_no=%d", F.lit(store.rstrip("/")),
                                                F.col("task"), F.col("set_no"))))


def choose_sets(spark: SparkSession, store: str, pinned: int | None = None) -> DataFrame:
    """Per task the set a scorer loads: ``pinned`` when saved for that task, else the newest.

    A task without any saved model gets a null set_no; the other tasks are
    unaffected.
    """
    saved = saved_models(spark, store)
    tasks = spark.createDataFrame([(t,) for t in TASKS], "task string")
    wanted = F.max(F.when(F.col("set_no") == F.lit(pinned), F.col("set_no")))
    chosen = saved.groupBy("task").agg(F.coalesce(wanted, F.max("set_no")).alias("set_no"))
    return tasks.join(chosen, "task", "left").select("task", F.col("set_no").cast("int"))


def newest_complete_set(spark: SparkSession, store: str) -> tuple[int | None, list[tuple[int, list[str]]]]:
    """The newest set whose models are all saved, or None; and the newer sets with the tasks that each lacks."""
    missing = F.array_except(F.array(*map(F.lit, TASKS)), F.collect_set("task"))
    sets = saved_models(spark, store).groupBy("set_no").agg(missing.alias("missing"))
    newest = sets.where(F.size("missing") == 0).agg(F.max("set_no")).first()[0]
    newer = sets if newest is None else sets.where(F.col("set_no") > newest)
    return newest, [tuple(r) for r in newer.orderBy(F.desc("set_no")).collect()]


def load_model(spark: SparkSession, store: str, task: str, set_no: int) -> dict | None:
    """Parameters of one saved model as a dict, or None when it is missing."""
    try:
        rows = spark.read.schema(MODEL_SCHEMA).parquet(model_path(store, task, set_no)).limit(1).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    if not rows:
        return None
    model = rows[0].asDict()
    model.update(task=task, set_no=set_no)
    return model


def load_model_set(spark: SparkSession, store: str, pinned: int | None = None) -> dict[str, dict | None]:
    """Each task's model loaded on its own: newest saved set, or ``pinned``."""
    chosen = {r["task"]: r["set_no"] for r in choose_sets(spark, store, pinned).collect()}
    return {t: (load_model(spark, store, t, chosen[t]) if chosen.get(t) is not None else None) for t in TASKS}
