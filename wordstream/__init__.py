"""wordstream: text statistics over message and line streams, on Spark.

The package turns broker records and text lines into word, initial and length
counts (per event-time window or per batch), keeps a sign-up registry from its
request log and change feed, builds a notification outbox and share-of-total
reports.  Every operator is a DataFrame transform, so the same code runs over a
static table and over a Structured Streaming source.

Layout:

* ``functions``  column expressions (decoding, tokens, blanks, ids, labels)
* ``sources``    readers for broker records, text lines and tables
* ``operators``  DataFrame -> DataFrame transforms
* ``streaming``  long-running jobs with checkpoints and sinks
* ``plans``      ready-made queries over a folder of tables
"""

__version__ = "0.1.0"
