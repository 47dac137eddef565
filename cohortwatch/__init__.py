"""Academic early warning on Spark.

Reads school and university records, trains models to predict final results, assigns and
explains student risk levels, recommends interventions and tracks the resulting cases.
"""

__version__ = "0.1.0"
