"""starmart: a Spark-native retail sales warehouse.

The package loads delimited exports, keeps slowly changing dimensions,
resolves sales to the dimension versions valid on their date, flattens the
star schema into one wide sales mart and runs the reports, KPIs and
dashboard datasets of a cafe chain on top of it.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst plans, prunes and pushes down
the whole job. Only the ``sources`` sinks and ``streaming`` write data.
"""

__version__ = "0.1.0"
