"""shelterlens: animal-shelter notice analytics on Spark.

Ingests API responses and daily snapshot files of shelter notices, keeps a raw
notice table and a per-notice state history up to date, decodes free-text
fields into an analytics table, and computes and publishes the outcome,
regional, seasonal, age and breed reports, in batch and with Structured
Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions; I/O stays at the edges (``sources``, ``sinks``,
``plans``, ``streaming``).
"""

__version__ = "0.1.0"
