"""Motion-event analytics on Spark.

Balls in simulated sessions report positions and collisions. This package turns those
events into per-ball analytics: after every update, the ball's latest position and speed,
its mean speed over the trailing ten seconds and its collision count over the trailing
thirty seconds. The same operators run over stored tables (batch) and over live inputs
(Structured Streaming).

Sub-packages:

* ``functions`` -- column expressions: validity predicates, speed, ball keys, JSON codec.
* ``operators`` -- DataFrame -> DataFrame building blocks (updates, windows, arrival fold,
  decoding, data-quality checks, state tables, reports).
* ``sources`` -- readers and writers for tables, raw topic records, files and Kafka.
* ``plans`` -- the composed jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- the same jobs as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
