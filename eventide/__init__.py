"""eventide: shop click and purchase events, from topics to analysis-ready tables, on Spark.

The package reads framed Avro or JSON event messages from Kafka topics (or from
Parquet copies of a topic log), decodes them into typed DataFrames, keeps events
that carry a session id, normalises empty text and appends the result to Parquet
or JDBC tables with checkpoints and idempotent batch commits. The same DataFrame
code serves batch jobs and Structured Streaming queries.

Layout:

* ``schemas``      event kinds: topics, wire fields, table columns
* ``functions``    column-level building blocks (Avro codec, JSON rules, text and time rules)
* ``sources``      topic logs, stored tables and seeded synthetic events
* ``operators``    reusable DataFrame transforms (cleaning, decoding, row ids, ordered scans)
* ``sinks``        event tables, JDBC tables, console lines, topic publishing
* ``streaming``    the ingest flows and streaming aggregates
* ``plans``        analytical and audit queries over the logs and stored tables
"""

__version__ = "0.1.0"
