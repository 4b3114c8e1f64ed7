"""sendwise: message-engagement analytics and send-time prediction on Spark.

The package turns wide per-client send/open logs into message tables,
derives time-of-day features and a behavioural fast-responder label,
summarises their distributions, fits send-time models with ``pyspark.ml``
and scores them by how long a message would wait to be opened.

Layout:

* ``sources``   -- readers and writers with explicit schemas.
* ``functions`` -- ``Column -> Column`` expressions (clock parsing, keyed draws).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``models``    -- estimators, scoring and evaluation.
* ``plans``     -- end-to-end jobs over the stored tables.
* ``streaming`` -- incremental preparation of arriving log files.
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]
