"""quarry: Spark-native jobs for mirroring and analysing published statistics.

The library reads the raw inputs of a statistics mirror -- landed series
lines, population API responses, a product CSV, directory index pages, HEAD
probes, download attempts, local and object-store manifests and object-created
notifications -- and turns them into clean tables, reports, transfer plans and
streams.  Every public function takes and returns Spark DataFrames, so jobs
compose with ``DataFrame.transform`` and run unchanged from a laptop to a
cluster.

Layout:

* ``quarry.functions`` -- column expressions (text parsing, HTML anchors,
  RFC 3986 URL resolution, digests, map clean-up, event decoding).
* ``quarry.operators`` -- reusable DataFrame operators (cleaning, best row
  per group, top-k, ordered positions, size-checked joins).
* ``quarry.sources`` -- table scans, text scans and file sinks.
* ``quarry.plans`` -- the reports and mirror plans, one function per job.
* ``quarry.streaming`` -- Structured Streaming versions of the event jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
