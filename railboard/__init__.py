"""railboard: Spark jobs for rail vehicle-position feeds.

Raw JSON polls and message streams become validated, deduplicated position
events, a current train board placed on the route network, feed health and
per-minute line history.  Every step is a DataFrame transformation, shared by
the batch jobs (``railboard.plans``) and the Structured Streaming jobs
(``railboard.streaming``).

Subpackages:

* ``functions`` - column expressions: JSON field access, hashes, time parsing,
  validation rules and display labels.
* ``sources``   - reading landed tables, decoding messages and polls,
  relational and streaming connectors.
* ``operators`` - DataFrame-to-DataFrame steps: dimensions, events, route
  placement, board, health, history, reports and metrics.
* ``plans``     - whole jobs over a folder of landed tables.
* ``streaming`` - the micro-batch jobs built on ``foreachBatch``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
