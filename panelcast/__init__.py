"""panelcast: analyse and forecast many dated sales series at once on Spark.

The library turns a raw point-of-sale feed into clean panels, derives lag,
lead, rolling, trend, seasonal and holiday features, fits many small
regressions in one distributed pass, trains pooled boosted-tree models with
MLlib and returns forecasts, diagnostics and holdout scores as DataFrames.

Subpackages:

* ``sources``   -- declared schemas, readers and table writers.
* ``functions`` -- column expressions (calendar terms, guarded windows, clipping).
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, panels,
  windows, least squares, trees, diagnostics, neighbours).
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming jobs over the arriving feed.
"""

__version__ = "0.1.0"
