"""Intrusion detection over network connection captures, built on Spark.

The package turns raw connection records into validated, flagged and
encoded feature tables, ranks features by information gain, trains a
class-weighted random forest, scores traffic with a per-class threshold
rule and reports detection and false-alarm rates.  Every step is a
DataFrame transformation or an MLlib estimator, so the same code runs on a
laptop and on a cluster.
"""

__version__ = "0.1.0"
