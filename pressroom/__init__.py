"""pressroom: news-article ingest, feeds and analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - readers and writers for the article log, upload folders,
                  the publisher directory and the fixed dictionaries.
* ``functions`` - column expressions (JSON decoding, stamping, tokenising).
* ``operators`` - ``DataFrame -> DataFrame`` transforms; each one is lazy and
                  leaves planning to Catalyst.
* ``plans``     - ready-made jobs of the form ``job(spark, folder)`` that read
                  the named tables in ``folder`` and return the result frame.
* ``streaming`` - Structured Streaming versions of the ingest, feed and count
                  jobs, with checkpointed progress.
"""

__version__ = "0.1.0"
