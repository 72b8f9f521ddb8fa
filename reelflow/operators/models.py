"""Distributed fitting of many small models at once, one per group (set).

Every set N of the expanding-window retraining needs its own models. Fitting
them one by one costs one Spark job per solver step per set. Here all sets are
fitted together: each solver step is *one* grouped aggregation over the
expanded rows (a row appears once in every set that contains it), so the number
of jobs does not grow with the number of sets, and partial aggregation keeps a
large set from becoming a hot group.

Here are k-means with its silhouette, and least squares from running sums;
:mod:`reelflow.operators.regression` has the regressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.holdout import uniform

Centres = list[list[float]]


def local_frame(spark: SparkSession, columns: dict[str, list], schema: str) -> DataFrame:
    """A small DataFrame built from driver-side values through Arrow.

    Arrow batches are parallelised by the JVM directly, so broadcasting the
    frame needs no Python worker; the session's Arrow setting is restored.
    """
    key = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        return spark.createDataFrame(pd.DataFrame(columns), schema)
    finally:
        spark.conf.set(key, before)


# ---------------------------------------------------------------- least squares from sums

MOMENTS = ("n", "su", "sm", "sr", "suu", "sum", "smm", "sur", "smr")


def moment_sums(x: tuple[str, str], y: str, shift: tuple[float, float, float]) -> list[Column]:
    """Aggregates of the shifted first and second moments used by least squares."""
    u = F.col(x[0]).cast("double") - shift[0]
    m = F.col(x[1]).cast("double") - shift[1]
    r = F.col(y).cast("double") - shift[2]
    return [F.count(F.lit(1)).alias("n"), F.sum(u).alias("su"), F.sum(m).alias("sm"), F.sum(r).alias("sr"),
            F.sum(u * u).alias("suu"), F.sum(u * m).alias("sum"), F.sum(m * m).alias("smm"),
            F.sum(u * r).alias("sur"), F.sum(m * r).alias("smr")]


def ols_from_moments(agg: DataFrame, group: str, shift: tuple[float, float, float]) -> DataFrame:
    """Least-squares coefficients from the columns of :func:`moment_sums`."""
    n = F.col("n").cast("double")
    mu, mm, mr = F.col("su") / n, F.col("sm") / n, F.col("sr") / n
    cuu = F.col("suu") - F.col("su") * mu
    cmm = F.col("smm") - F.col("sm") * mm
    cum = F.col("sum") - F.col("su") * mm
    cur = F.col("sur") - F.col("su") * mr
    cmr = F.col("smr") - F.col("sm") * mr
    det = cuu * cmm - cum * cum
    eps = F.lit(1e-12)
    u_var = cuu > eps * F.greatest(F.abs(F.col("suu")), F.lit(1.0))
    m_var = cmm > eps * F.greatest(F.abs(F.col("smm")), F.lit(1.0))
    both = u_var & m_var & (det > F.lit(1e-9) * cuu * cmm)
    w1 = (F.when(both, (cmm * cur - cum * cmr) / det)
          .when(u_var, cur / cuu).otherwise(F.lit(0.0)))
    w2 = (F.when(both, (cuu * cmr - cum * cur) / det)
          .when(~u_var & m_var, cmr / cmm).otherwise(F.lit(0.0)))
    out = agg.select(group, F.col("n").alias("n_train"), mu.alias("mu"), mm.alias("mm"), mr.alias("mr"),
                     w1.alias("w1"), w2.alias("w2"), both.alias("fitted"))
    intercept = (F.col("mr") + shift[2]) - F.col("w1") * (F.col("mu") + shift[0]) \
        - F.col("w2") * (F.col("mm") + shift[1])
    return out.select(group, "n_train", intercept.alias("intercept"), "w1", "w2", "fitted")


# ---------------------------------------------------------------- k-means

def array_centres(centers: Column, k: int, d: int) -> list[list[Column]]:
    """Coordinates of centres held in an array-of-arrays column (missing ones are null)."""
    return [[F.try_element_at(F.try_element_at(centers, F.lit(i + 1)), F.lit(j + 1)) for j in range(d)]
            for i in range(k)]


def flat_names(k: int, d: int) -> list[list[str]]:
    return [[f"__c{i}_{j}" for j in range(d)] for i in range(k)]


def flat_centres(k: int, d: int) -> list[list[Column]]:
    """Coordinates of centres held in scalar columns ``__c<i>_<j>``."""
    return [[F.col(n) for n in row] for row in flat_names(k, d)]


def center_distances(centres: list[list[Column]], xs: list[Column]) -> list[Column]:
    """Squared distances to each centre as plain arithmetic (whole-stage codegen).

    A missing centre (a group with fewer distinct points than k) is at
    infinite distance.
    """
    out = []
    for coords in centres:
        d = sum(((c - x) * (c - x) for c, x in zip(coords, xs)), F.lit(0.0))
        out.append(F.coalesce(d, F.lit(float("inf"))))
    return out


def with_nearest(df: DataFrame, centres: list[list[Column]] | Column, xs: list[Column], k: int, out: str
                 ) -> DataFrame:
    """Add ``out``: 0-based index of the nearest centre; ties go to the lower index.

    ``centres`` is a list of coordinate columns per centre, or an
    array-of-arrays column.
    """
    if isinstance(centres, Column):
        centres = array_centres(centres, k, len(xs))
    names = [f"__d{i}" for i in range(k)]
    df = df.withColumns(dict(zip(names, center_distances(centres, xs))))
    best_d = F.least(*[F.col(n) for n in names]) if k > 1 else F.col(names[0])
    pick = F.lit(k - 1)
    for i in range(k - 2, -1, -1):
        pick = F.when(F.col(names[i]) == F.col("__dmin"), F.lit(i)).otherwise(pick)
    return (df.withColumn("__dmin", best_d).withColumn(out, pick.cast("int"))
            .drop(*names, "__dmin"))


def min_distance(centres: list[list[Column]], xs: list[Column]) -> Column:
    ds = center_distances(centres, xs)
    return F.least(*ds) if len(ds) > 1 else ds[0]


def cluster_centres(first: dict[int, list[float]], further: Callable[[int, dict[int, Centres]], dict], means: Callable[[dict[int, Centres]], Iterable[tuple]],
                    k: int, max_iter: int, tol: float) -> dict[int, Centres]:
    """k-means of many groups at once, from three passes over their rows; the centres by group.

    ``first`` has each group's first centre, ``further(n, centres)`` draws the
    n-th where there is a row left, and ``means(centres)`` gives (group, place
    of the nearest centre, mean of its rows). An empty cluster keeps its centre.
    """
    centers = {g: [list(c)] for g, c in first.items()}
    for n in range(2, k + 1):
        for g, c in further(n, centers).items():
            centers[g].append(list(c))
    # Each group stops on its own once no centre moves more than tol.
    active = set(centers)
    for _ in range(max_iter):
        if not active:
            break
        shift = {g: 0.0 for g in active}
        for g, i, new in means({g: centers[g] for g in sorted(active)}):
            shift[g] = max(shift[g], sum((a - b) ** 2 for a, b in zip(centers[g][i], new)) ** 0.5)
            centers[g][i] = list(new)
        active = {g for g, moved in shift.items() if moved > tol}
    return centers


def kmeans(points: DataFrame, group: str, key: str, features: list[str], k: int, seed: Column,
           max_iter: int = 20, tol: float = 1e-4) -> DataFrame:
    """k-means per group on already scaled ``features``.

    The centres, a few numbers for each group, live on Spark's driver between
    steps, as in MLlib's KMeans. Each step is one aggregation over all rows,
    with the centres broadcast back as plain columns. Initialisation is
    k-means++: the first centre is the row with the least seeded hash, each next
    one is drawn with probability proportional to the squared distance to the
    chosen centres, by taking the least ``-ln(U) / D^2`` (an exponential race).
    Lloyd steps follow until no centre moves more than ``tol`` or ``max_iter``
    rounds; an empty cluster keeps its centre. ``seed`` is a column expression so
    every group can have its own seed. Returns (group, centers) with
    ``centers`` an array of feature arrays, in cluster-number order.
    """
    xs = [F.col(f).cast("double") for f in features]
    spark = points.sparkSession
    gtype = points.schema[group].dataType.simpleString()
    d = len(xs)
    names = flat_names(k, d)
    schema = f"{group} {gtype}, " + ", ".join(f"{n} double" for row in names for n in row)
    vec = F.array(*xs)

    def joined(centers: dict) -> DataFrame:
        keys = sorted(centers)
        cols = {group: keys}
        for i in range(k):
            for j in range(d):
                cols[names[i][j]] = [float(centers[g][i][j]) if i < len(centers[g]) else None for g in keys]
        return points.join(F.broadcast(local_frame(spark, cols, schema)), group)

    def further(n: int, centers: dict) -> dict:
        d2 = min_distance(flat_centres(k, d), xs)
        race = -F.log(uniform(seed, f"k-means init {n}", F.col(key))) / d2
        return dict(map(tuple, joined(centers).where(d2 > 0).groupBy(group).agg(F.min_by(vec, race)).collect()))

    def means(centers: dict) -> list[tuple]:
        assigned = with_nearest(joined(centers), flat_centres(k, d), xs, k, "__c")
        return [(r[0], r[1], r[2:]) for r in assigned.groupBy(group, "__c").agg(*[F.avg(x) for x in xs]).collect()]

    first = points.groupBy(group).agg(F.min_by(vec, uniform(seed, "k-means init 1", F.col(key)))).collect()
    centers = cluster_centres(dict(map(tuple, first)), further, means, k, max_iter, tol)
    keys = sorted(centers)
    return local_frame(spark, {group: keys, "centers": [centers[g] for g in keys]},
                       f"{group} {gtype}, centers array<array<double>>")


def silhouette(assigned: DataFrame, group: str, features: list[str], cluster: str, k: int = 5) -> DataFrame:
    """Mean silhouette per group with squared Euclidean distance, from cluster moments.

    The mean squared distance from x to the points of cluster C is
    |x|^2 + avg|y|^2 - 2 x.avg(y); for x's own cluster it is rescaled by
    n/(n-1) to leave x out. A point alone in its cluster scores 0. Groups
    with fewer than two non-empty clusters get null. Cluster moments are
    spread into plain columns (k per group), so the per-row work is
    arithmetic only.
    """
    xs = [F.col(f).cast("double") for f in features]
    norm2 = sum((x * x for x in xs), F.lit(0.0))
    per = (assigned.groupBy(group, cluster)
           .agg(F.count(F.lit(1)).alias("n"), F.avg(norm2).alias("q"),
                *[F.avg(x).alias(f"a{j}") for j, x in enumerate(xs)]))
    c = F.col(cluster)
    wide = per.groupBy(group).agg(
        F.count(F.lit(1)).alias("__k"),
        *[F.max(F.when(c == i, F.col(m))).alias(f"__{m}{i}") for i in range(k) for m in
          ["n", "q"] + [f"a{j}" for j in range(len(xs))]])
    j = assigned.join(F.broadcast(wide), group)
    msd = []
    for i in range(k):
        dot = sum((F.col(f"__a{jj}{i}") * xs[jj] for jj in range(len(xs))), F.lit(0.0))
        msd.append(norm2 + F.col(f"__q{i}") - 2 * dot)
    own_n = F.lit(None).cast("long")
    own_msd = F.lit(None).cast("double")
    for i in range(k):
        own_n = F.when(c == i, F.col(f"__n{i}")).otherwise(own_n)
        own_msd = F.when(c == i, msd[i]).otherwise(own_msd)
    others = [F.when((c != i) & F.col(f"__n{i}").isNotNull(), msd[i]) for i in range(k)]
    b = F.least(*others) if k > 1 else others[0]
    a = own_msd * own_n / (own_n - 1)
    s = (F.when(own_n <= 1, F.lit(0.0))
         .when(F.col("__a_") < F.col("__b_"), 1 - F.col("__a_") / F.col("__b_"))
         .when(F.col("__a_") > F.col("__b_"), F.col("__b_") / F.col("__a_") - 1).otherwise(F.lit(0.0)))
    scored = j.withColumn("__a_", a).withColumn("__b_", b).withColumn("__s", s)
    return (scored.groupBy(group).agg(F.avg("__s").alias("silhouette"), F.max("__k").alias("__k"),
                                      F.count(F.lit(1)).alias("n_rows"))
            .select(group, "n_rows", F.when(F.col("__k") >= 2, F.col("silhouette")).alias("silhouette")))
