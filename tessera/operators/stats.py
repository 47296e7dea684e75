"""Statistics over stored feature vectors: dense arrays, correlation matrices
and chi-square independence tests.

Vectors are stored as the struct Spark ML uses for its vector type (type 0
sparse, 1 dense; size, indices, values). Correlations and tests run as
Spark aggregations or Spark ML's distributed statistics; only the small
result matrices reach the driver.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def dense_values(features: Column) -> Column:
    """A stored dense or sparse vector as a dense ARRAY<DOUBLE> of its size."""
    lookup = F.map_from_arrays(features["indices"], features["values"])
    sparse = F.transform(F.sequence(F.lit(0), features["size"] - 1),
                         lambda i: F.coalesce(F.element_at(lookup, i), F.lit(0.0)))
    empty = F.array().cast("array<double>")
    return (F.when(features["type"] == 1, features["values"])
            .when(features["size"] > 0, sparse).otherwise(empty))


def vector_table(vectors: DataFrame, id_col: str = "sample_id", label: str = "label",
                 features: str = "features") -> DataFrame:
    """sample_id, label, values for every row with a vector."""
    return vectors.filter(F.col(features).isNotNull()).select(
        F.col(id_col).alias("sample_id"), F.col(label).alias("label"),
        dense_values(F.col(features)).alias("values"))


def _matrix_rows(spark: SparkSession, n: int, cell) -> DataFrame:
    rows = [(i, j, cell(i, j)) for i, j in product(range(n), range(n))]
    return spark.createDataFrame(rows, "i INT, j INT, corr DOUBLE")


def pearson_matrix(table: DataFrame, n: int) -> DataFrame:
    """i, j, corr over positions 0..n-1 in one aggregation pass.

    Population covariances and standard deviations are accumulated as
    central moments (numerically stable); the ratio is taken on the 36
    results. Diagonal 1.0; null where a position is constant, told by its
    extremes: rounding can leave a constant a tiny deviation.
    """
    values = F.col("values")
    pairs = [(i, j) for i in range(n) for j in range(i + 1, n)]
    varies = [F.min(values[i]) < F.max(values[i]) for i in range(n)]
    aggs = ([F.when(varies[i], F.stddev_pop(values[i])).alias(f"s{i}") for i in range(n)]
            + [F.covar_pop(values[i], values[j]).alias(f"c{i}_{j}") for i, j in pairs])
    row = table.agg(*aggs).first()

    def cell(i, j):
        if i == j:
            return 1.0
        a, b = min(i, j), max(i, j)
        sa, sb, c = row[f"s{a}"], row[f"s{b}"], row[f"c{a}_{b}"]
        if not sa or not sb or c is None:
            return None
        return max(-1.0, min(1.0, float(c) / (float(sa) * float(sb))))
    return _matrix_rows(table.sparkSession, n, cell)


def value_ranks(table: DataFrame) -> DataFrame:
    """position, value, n, rank: how often each distinct value occurs, and the mean of the ranks it spans.

    Values are counted before they are sorted, so a constant position is one
    row. Each task sums the counts of one range of values; a prefix sum over
    the ranges, a few per task, gives where each range starts.
    """
    counts = (table.select(F.posexplode("values").alias("position", "value"))
              .groupBy("position", "value").agg(F.count(F.lit(1)).alias("n")))
    ranged = cut_lineage(counts.repartitionByRange("position", "value")
                         .withColumn("range", F.spark_partition_id()), "value-counts")
    earlier = (Window.unboundedPreceding, -1)
    ranges = Window.partitionBy("position").orderBy("range").rowsBetween(*earlier)
    starts = (ranged.groupBy("position", "range").agg(F.sum("n").alias("in_range"))
              .select("position", "range", F.coalesce(F.sum("in_range").over(ranges), F.lit(0)).alias("start")))
    within = Window.partitionBy("position", "range").orderBy("value").rowsBetween(*earlier)
    before = F.col("start") + F.coalesce(F.sum("n").over(within), F.lit(0))
    return (ranged.join(F.broadcast(starts), ["position", "range"])
            .select("position", "value", "n", (before + (F.col("n") + 1) / 2).alias("rank")))


def spearman_matrix(table: DataFrame, n: int) -> DataFrame:
    """i, j, corr of average ranks (ties share the mean rank): Pearson's correlation of the ranks.

    Values that hold more than a thousandth of the rows, fewer than 1,000 in
    a position, get their rank from a broadcast table; the others by a shuffle
    join, where rows that already have a rank are spread over all tasks.
    Diagonal 1.0; null where a position is constant.
    """
    ranks, total = cut_lineage(value_ranks(table), "value-ranks"), table.count()
    ranked = table.select(F.monotonically_increasing_id().alias("row"),
                          *[F.col("values")[k].alias(f"v{k}") for k in range(n)])
    frequent = F.col("n") * 1000 > total
    for k in range(n):
        own = ranks.filter(F.col("position") == k)
        common = own.filter(frequent).select(F.col("value").alias(f"v{k}"), F.col("rank").alias("common"))
        rare = own.filter(~frequent).select(F.col("value").alias(f"v{k}"), F.lit(-1).cast("long").alias("spread"),
                                            F.col("rank").alias("rare"))
        ranked = (ranked.join(F.broadcast(common), f"v{k}", "left")
                  .withColumn("spread", F.when(F.col("common").isNull(), -1).otherwise(F.col("row")))
                  .join(rare, [f"v{k}", "spread"], "left")
                  .withColumn(f"rank{k}", F.coalesce("common", "rare")).drop(f"v{k}", "spread", "common", "rare"))
    return pearson_matrix(ranked.select(F.array(*[f"rank{k}" for k in range(n)]).alias("values")), n)


def chi_square_tests(table: DataFrame, positions: list[int]) -> DataFrame:
    """position, statistic, degrees_of_freedom, p_value of each position against the label.

    Pearson's test of independence without continuity correction, over rows
    with a label. Contingency counts are aggregated by Spark ML.
    """
    picked = F.array(*[F.col("values")[p] for p in positions])
    data = table.filter(F.col("label").isNotNull()).select(
        array_to_vector(picked).alias("v"), F.col("label"))
    res = ChiSquareTest.test(data, "v", "label").first()
    rows = [(p, float(res.statistics[k]), int(res.degreesOfFreedom[k]), float(res.pValues[k]))
            for k, p in enumerate(positions)]
    return table.sparkSession.createDataFrame(
        rows, "position INT, statistic DOUBLE, degrees_of_freedom INT, p_value DOUBLE")
