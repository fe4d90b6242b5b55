"""storelens: retail, marketing, service and scouting analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own expressions; ``storelens.plans`` binds them to source tables and
writes their outputs.
"""

__version__ = "0.1.0"
