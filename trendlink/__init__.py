"""trendlink: word trends over message streams and inbound-link counts over a
wide-column link store, written as Spark DataFrame jobs.

Modules:

* ``trendlink.functions`` – column expressions (UTF-8 decoding, word
  extraction, cell codecs, URL parts, time buckets).
* ``trendlink.operators`` – ``DataFrame -> DataFrame`` building blocks shared
  by batch and streaming jobs.
* ``trendlink.sources`` / ``trendlink.sinks`` – explicit schemas, readers and
  the versioned keyed-table store the jobs upsert into.
* ``trendlink.streaming`` – the long-running trend and ingest jobs.
* ``trendlink.plans`` – complete jobs over stored tables, one function per
  report, each taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
