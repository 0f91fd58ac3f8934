"""Audience and messaging analytics for a city-channel chat bot, as Spark jobs.

The package turns the bot's tables and event logs (users, cities and their
aliases, campaigns and deliveries, the raw update log, send results,
membership checks and message edits) into DataFrame operators:

* ``sources``   -- declared table schemas, readers, the update stream and
                   versioned table sinks;
* ``functions`` -- column-level helpers (text normalisation, send outcome
                   classification, calendar buckets) and skew-safe scans;
* ``operators`` -- the DataFrame -> DataFrame operators, grouped by domain;
* ``plans``     -- multi-step jobs that combine operators and publish tables;
* ``streaming`` -- Structured Streaming versions of the stateful operators.

Every job that reads tables by name takes ``(spark, tables_dir)`` and returns
a lazy DataFrame; nothing is collected to the driver.
"""

__all__ = ["session"]
