"""Classification metrics from a table of (actual, predicted) pairs.

Everything derives from one grouped count of (actual, predicted) cells,
which has at most K x K rows for K classes.  Per-class one-against-the-rest
counts are taken from that small table, so no metric touches the pairs
more than once.  Undefined ratios are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cells(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Non-empty confusion cells: (actual, predicted, n)."""
    return (pairs.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("n")))


def class_domain_of(cell_table: DataFrame) -> DataFrame:
    """Sorted distinct classes among actual and predicted values, with 1-based position."""
    classes = (cell_table.select(F.col("actual").alias("class"))
               .union(cell_table.select(F.col("predicted").alias("class")))
               .distinct())
    return classes.withColumn("position", F.row_number().over(Window.orderBy("class")).cast("int"))


def per_class_counts(cell_table: DataFrame) -> DataFrame:
    """Per class: tp, fp, fn, tn, one class against the rest."""
    contrib = cell_table.select(F.explode(F.array(
        F.struct(F.col("actual").alias("class"), F.col("n").alias("row_n"), F.lit(0).cast("long").alias("col_n"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col("predicted").alias("class"), F.lit(0).cast("long").alias("row_n"), F.col("n").alias("col_n"),
                 F.lit(0).cast("long").alias("tp")),
    )).alias("c")).select("c.*")
    per = contrib.groupBy("class").agg(F.sum("row_n").alias("row_n"), F.sum("col_n").alias("col_n"),
                                       F.sum("tp").alias("tp"))
    # The total number of pairs is the sum of the row margins over the K classes.
    per = per.withColumn("_total", F.sum("row_n").over(Window.partitionBy(F.lit(0))))
    return per.select("class",
                F.col("tp").cast("long").alias("tp"),
                (F.col("col_n") - F.col("tp")).cast("long").alias("fp"),
                (F.col("row_n") - F.col("tp")).cast("long").alias("fn"),
                (F.col("_total") - F.col("row_n") - F.col("col_n") + F.col("tp")).cast("long").alias("tn"))


def ratio(num: Column, den: Column) -> Column:
    """num / den, 0 where undefined."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def accuracy(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: pairs, correct and their ratio (NULL without pairs)."""
    return pairs.agg(F.count(F.lit(1)).alias("pairs"),
                     F.count_if(F.col(actual) == F.col(predicted)).alias("correct")) \
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("pairs").cast("double")))


def accuracy_from_cells(cell_table: DataFrame) -> DataFrame:
    """One row: pairs, correct pairs and accuracy, from the confusion cells."""
    return cell_table.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("pairs"),
        F.coalesce(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))), F.lit(0))
        .cast("long").alias("correct")) \
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("pairs").cast("double")))


def confusion_matrix(cell_table: DataFrame) -> DataFrame:
    """All (actual, predicted) cells over the class domain, zero cells included.

    The domain has K rows; its K x K grid is generated by exploding the
    collected class list (bounded by K), then the counts are joined in.
    """
    domain = class_domain_of(cell_table).agg(F.array_sort(F.collect_list("class")).alias("cls"))
    grid = (domain.select(F.explode("cls").alias("actual"), "cls")
            .select("actual", F.explode("cls").alias("predicted")))
    return (grid.join(cell_table, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def confusion_matrix_wide(cell_table: DataFrame, classes: list[str]) -> DataFrame:
    """One row per actual class, one count column per predicted class."""
    long = confusion_matrix(cell_table)
    return long.groupBy("actual").pivot("predicted", classes).agg(F.sum("n")).fillna(0)


def classification_report(cell_table: DataFrame) -> DataFrame:
    """Per class: precision, recall, f1 (0 where undefined) and support."""
    c = per_class_counts(cell_table)
    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = c.select("class", precision.alias("precision"), recall.alias("recall"),
                   (F.col("tp") + F.col("fn")).cast("long").alias("support"))
    f1 = ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("class", "precision", "recall", f1.alias("f1"), "support")


def report_averages(report: DataFrame) -> DataFrame:
    """Macro and support-weighted means of precision, recall and f1."""
    total = F.sum("support")
    macro = report.agg(F.lit("macro").alias("average"), F.avg("precision").alias("precision"),
                       F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                       total.cast("long").alias("support"))

    def wmean(c):
        return ratio(F.sum(F.col(c) * F.col("support")), total)

    weighted = report.agg(F.lit("weighted").alias("average"), wmean("precision").alias("precision"),
                          wmean("recall").alias("recall"), wmean("f1").alias("f1"),
                          total.cast("long").alias("support"))
    return macro.unionByName(weighted)


def detection_rate(cell_table: DataFrame) -> DataFrame:
    c = per_class_counts(cell_table)
    return c.select("class", "tp", "fn", ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("detection_rate"))


def false_alarm_rate(cell_table: DataFrame) -> DataFrame:
    c = per_class_counts(cell_table)
    return c.select("class", "fp", "tn", ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("false_alarm_rate"))


def detection_report(cell_table: DataFrame) -> DataFrame:
    """Per class in class order: support, detection rate and false-alarm rate."""
    c = per_class_counts(cell_table)
    return c.select("class",
                    (F.col("tp") + F.col("fn")).cast("long").alias("support"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("detection_rate"),
                    ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("false_alarm_rate")) \
        .orderBy("class")
