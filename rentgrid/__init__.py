"""rentgrid: rental and subscription pricing analytics on Spark.

Jobs are functions from DataFrames to DataFrames; the ``plans`` package wires
them to the stored tables, ``sources`` reads and writes those tables.
"""

__version__ = "0.1.0"
