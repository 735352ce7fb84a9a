"""roadflow: road-sensor analytics on Spark.

Road sensors publish one JSON reading per message (sensor id, event time, vehicle
count, mean speed). roadflow decodes those messages, aggregates them into
per-sensor 5-minute event-time windows (batch or Structured Streaming), keeps the
window store, and derives reports (hourly volume, peak hour, sensor summaries),
the status board (latest status, KPIs, critical windows) and table-explorer views
(search, profile, histogram, paging) from it.

Layout:

* ``roadflow.functions`` -- Column helpers (time parsing, labels, number text, JSON).
* ``roadflow.operators`` -- DataFrame -> DataFrame building blocks.
* ``roadflow.sources``   -- readers and writers (Parquet, CSV, JSON lines, JDBC, Kafka).
* ``roadflow.plans``     -- the named batch jobs, each a function of
  ``(spark, root)`` where ``root`` is a folder holding the input tables.
* ``roadflow.streaming`` -- the streaming jobs (live window job, append job,
  alerts, window-log upsert).
"""

__version__ = "0.1.0"
