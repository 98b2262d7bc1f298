"""Fleet maintenance analytics on Spark.

Operational tables, engine telemetry (batch and streaming), rule-based alerts,
change-log merges, spectral denoising of per-unit series, regression
diagnostics and remaining-useful-life models, all expressed as DataFrame jobs.
"""

__version__ = "0.1.0"
