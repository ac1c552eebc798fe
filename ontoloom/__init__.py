"""Knowledge-graph pipelines for a plant-protection product register on Spark.

Subpackages: `functions` (column expressions over terms), `sources` (readers
and writers), `operators` (DataFrame operators), `plans` (jobs over a folder
of tables) and `streaming` (current-state upserts).
"""

__version__ = "0.1.0"
