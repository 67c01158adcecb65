"""marquee: batch and streaming analytics over a film catalogue and its ratings.

The library turns raw, all-text deliveries of a film catalogue and a ratings
history into a typed curated table (one row per film and genre with rating
count and mean) and answers ranking and data-quality questions over it. Every
step is a Spark DataFrame or Spark SQL plan; the caller owns the session.
"""

__version__ = "0.1.0"
