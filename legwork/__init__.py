"""legwork: batch and streaming analytics on Spark DataFrames.

Five families of jobs, each a set of functions that take and return DataFrames:

* sequence analytics over ordered passenger legs (itineraries, longest runs
  between visits to a reset country, continuity checks, rankings);
* tolerance ("band") joins between vehicles and sales that cope with a hot
  (make, model) key, and the comparable-price report built on them;
* column statistics, cosine similarity and an elastic-net regression;
* reproducible synthetic tables generated on the executors;
* pipelines that share one cached result or audit row counts per stage.

Sub-packages: ``sources`` (readers, writers, ranges), ``functions`` (column
expressions), ``operators`` (DataFrame to DataFrame building blocks),
``plans`` (whole jobs over a folder of tables) and ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
