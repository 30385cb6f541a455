"""runway: flight-delay reporting and shop clickstream jobs on Spark.

Batch side: daily flight JSON files and the operational flights table are
validated, imported and turned into delay reports (by airline, by route and
by 500-mile distance band) that land in day-partitioned tables.

Streaming side: clickstream messages are parsed, archived as Parquet and
aggregated into 30-second cart windows, running cart counts and daily
listing-view counts.

Transformations are plain DataFrame -> DataFrame functions, so one definition
serves batch and streaming; I/O lives in ``runway.sources`` and
``runway.streaming`` and always takes its paths as arguments.
"""

__all__ = ["schemas", "session", "workspace"]
