"""tidemark: shop and web event-log analytics on PySpark.

Every job is a plain function from DataFrames to a DataFrame, written with
built-in Spark SQL expressions so Catalyst can push filters into the scan,
prune columns and keep work inside whole-stage code generation.  The same
operators back the batch tables, the whole-job pipelines in ``plans`` and the
Structured Streaming forms in ``streaming``.
"""

__version__ = "0.1.0"
