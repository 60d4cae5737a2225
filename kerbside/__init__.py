"""kerbside: Spark jobs for parking-meter payments.

Raw meter exports (Bronze) are cleaned into a Silver table, summarised into a
weekly per-park revenue report, and modelled into a star schema of date, park
and terminal dimensions with daily fact tables. Data-quality checks guard each
step. Every operator is a function from DataFrame to DataFrame built from
Spark's own expressions, so the same code runs on one machine or a cluster.
"""

__version__ = "0.1.0"
