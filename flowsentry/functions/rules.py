"""Column expressions for the detector's record-level rules.

All rules are built-in Spark expressions so they stay inside whole-stage
code generation.  A comparison against a missing value (NULL, or NaN in a
floating-point column) is false, so every flag is 0 or 1 and never NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentry import schema as S


def present(df: DataFrame, name: str) -> Column:
    """The column as a value, with NaN turned into NULL for floating-point columns."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    return c


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is NULL, or NaN for a floating-point column."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def truth(cond: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def as_flag(cond: Column) -> Column:
    return F.when(truth(cond), F.lit(1)).otherwise(F.lit(0)).cast("int")


def protocol_ok(df: DataFrame, protocols: Iterable[str] = ("tcp", "udp")) -> Column:
    return truth(F.col("protocol_type").isin(list(protocols)))


def bytes_ok(df: DataFrame) -> Column:
    return truth((present(df, "src_bytes") > 0) & (present(df, "dst_bytes") > 0))


def valid_condition(df: DataFrame, protocols: Iterable[str] = ("tcp", "udp")) -> Column:
    """``valid_connection`` for filters: NULL instead of false where a field is missing.

    Without the NULL handling the comparisons reach the Parquet scan.
    """
    return F.col("protocol_type").isin(list(protocols)) & (present(df, "src_bytes") > 0) & (present(df, "dst_bytes") > 0)


def valid_connection(df: DataFrame, protocols: Iterable[str] = ("tcp", "udp")) -> Column:
    """Record over an allowed protocol (exact, case-sensitive) with bytes flowing both ways."""
    return protocol_ok(df, protocols) & bytes_ok(df)


def high_traffic(df: DataFrame, limit: int = 1_000_000) -> Column:
    return as_flag(truth(present(df, "src_bytes") > limit) | truth(present(df, "dst_bytes") > limit))


def port_scan(df: DataFrame, min_srv_count: int = 50, max_same_srv_rate: float = 0.1) -> Column:
    return as_flag((present(df, "srv_count") > min_srv_count)
                   & (present(df, "same_srv_rate") < max_same_srv_rate))


def short_connection(df: DataFrame, max_duration: int = 1, min_dst_bytes: int = 1000) -> Column:
    return as_flag((present(df, "duration") < max_duration) & (present(df, "dst_bytes") > min_dst_bytes))


def service_diversity(df: DataFrame, services: Iterable[str] = ("http", "ftp", "smtp")) -> Column:
    return as_flag(F.col("service").isin(list(services)))


def flag_columns(df: DataFrame) -> list[Column]:
    """The four rule flags, named, in their fixed order."""
    return [
        high_traffic(df).alias("high_traffic"),
        port_scan(df).alias("port_scan"),
        short_connection(df).alias("short_connection"),
        service_diversity(df).alias("service_diversity"),
    ]


def family_of(label: Column, mapping: Mapping[str, str] | None = None,
              default: str = S.OTHER_FAMILY) -> Column:
    """Attack family of a raw label by exact lookup; unknown or NULL labels get the default."""
    mapping = S.LABEL_TO_FAMILY if mapping is None else mapping
    pairs: list[Column] = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), label), F.lit(default))


def cost_weight_of(family: Column, weights: Mapping[str, float] | None = None,
                   default: float = S.DEFAULT_COST_WEIGHT) -> Column:
    weights = S.COST_WEIGHTS if weights is None else weights
    pairs: list[Column] = []
    for k, v in weights.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), family), F.lit(float(default)))


def threshold_class(probs: Column, classes: list[str],
                    thresholds: list[tuple[str, float]] | None = None) -> Column:
    """Threshold rule over a probability array ordered as ``classes``.

    Each (class, threshold) pair is tested in order and wins when its
    probability reaches the threshold (inclusive); otherwise the most probable
    class wins, the first in class order on ties.  A threshold whose class is
    not among ``classes`` is skipped.
    """
    thresholds = S.DEFAULT_THRESHOLDS if thresholds is None else thresholds
    result = argmax_class(probs, classes)
    for cls, t in reversed(thresholds):
        if cls in classes:
            idx = classes.index(cls) + 1
            result = F.when(truth(F.try_element_at(probs, F.lit(idx)) >= F.lit(t)), F.lit(cls)).otherwise(result)
    return result


def argmax_class(probs: Column, classes: list[str]) -> Column:
    """Class of the largest probability; the first in class order wins ties."""
    pos = F.array_position(probs, F.array_max(probs)).cast("int")
    names = F.array(*[F.lit(c) for c in classes])
    return F.when(pos > 0, F.try_element_at(names, F.greatest(pos, F.lit(1))))
