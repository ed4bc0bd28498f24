"""roadlens: road-crash analytics on Spark DataFrames.

The package reads the six tables of a road-crash records extract (units,
persons, charges, damaged property, licence endorsements and restrictions)
and answers questions about fatalities, injuries, hit-and-runs, alcohol,
insurance and speeding as lazy DataFrame plans that Catalyst optimises.

Sub-packages:

* ``sources``   -- declared schemas, extract loading, CSV scans, ingest, CSV sink
* ``functions`` -- column expressions (text tests, digit extraction, predicates)
* ``operators`` -- reusable DataFrame operators (top-k, rank bands, per-group
  leaders, frequent-value filters, join-pair counting, sketches)
* ``plans``     -- the analyses and breakdowns built from those operators,
  table validation and report layouts
* ``streaming`` -- Structured Streaming ingest and running aggregates
* ``jobs``      -- one entry point per query, taking ``(spark, extract_dir)``
"""

__version__ = "0.1.0"
