"""starweave: star-schema warehouse loads and audits as distributed Spark jobs.

The package builds and grows a reseller star schema (calendar, currency,
category, territory, geography, promotion, bridge, subcategory, customer,
employee, reseller dimensions; shift, inventory, sales and survey facts) and
reports on it.  Every load is a deterministic DataFrame plan: randomness is a
hash of row identity and a seed, surrogate keys are numbered gaplessly without
a single-task window, and reruns for a load date leave tables unchanged.

Layout:
  functions/  column expressions (hash draws, ids, dates, money)
  operators/  DataFrame -> DataFrame building blocks (numbering, sampling,
              lookups, fills, quality checks, sketches, merges)
  sources/    reading and writing tables (Parquet lake, delimited text, JDBC)
  plans/      the loads, reports and run entry points composed from the above
  streaming/  incremental versions of the sales and survey rollups
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
