"""taskspark: set-at-a-time Spark jobs over task-tracking data.

The tables are people (``users``), work items (``tasks``) and the logs a web
back end leaves behind: task and people commands, create-task request bodies,
login attempts and an HTTP access log.  Every job is written with built-in
DataFrame expressions so that Catalyst can prune, push down and plan it.

Layout:

* ``sources``   fixed schemas, readers and writers
* ``functions`` column expressions (collation, enums, tokens, routes)
* ``plans``     reusable multi-step plans (chunked prefix scans, id numbering)
* ``operators`` the data work: reads, dashboard, integrity, changes, audits
* ``streaming`` Structured Streaming versions of the change and audit jobs
* ``jobs``      one function per named job, taking ``(spark, root)``
"""

__version__ = "0.1.0"
