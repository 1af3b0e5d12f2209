"""paddock: race-outcome analytics on Spark.

Raw motor-racing tables go in; typed and cleaned entry tables, a complete
labelled feature table, descriptive reports, logistic inference and tuned
classifiers come out.  Every job is a Spark DataFrame plan; only model-sized
results (coefficients, metric rows) ever reach the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
