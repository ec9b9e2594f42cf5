"""campusflow: a PySpark pipeline that turns weekly campus-recruitment CSV feeds
into a tested star schema and the reports built on it.

Layers:
  functions  column expressions (text cleaning, lenient parsing, keys, measures)
  sources    CSV line splitting, landing-area files, table loading
  operators  generic DataFrame -> DataFrame building blocks (dedup, history,
             upsert, point-in-time join, rule checks, policies, facets)
  plans      the recruitment pipeline composed from the operators
  streaming  continuous ingestion of newly landed files
"""

__version__ = "0.1.0"
