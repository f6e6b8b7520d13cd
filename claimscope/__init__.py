"""claimscope: health-insurance claims analytics and fraud scoring on Spark.

The package is organised by role:

* ``sources``   – declared schemas, table readers, the stacked claim table, sinks.
* ``functions`` – column expressions (durations, ages, code roll-ups, encoders,
  null-policy aggregates).
* ``operators`` – reusable DataFrame operators (histograms, quantiles, running
  totals, splits, sampling, ROC/PR, confusion metrics, graph building).
* ``plans``     – the named jobs: each takes ``(spark, base_dir)`` and returns a
  DataFrame over the claim tables found in ``base_dir``.
* ``models``    – Spark ML fits on the provider feature matrix.
* ``streaming`` – Structured Streaming versions of the claim roll-ups.
"""

__all__ = ["sources", "functions", "operators", "plans", "models", "streaming"]
