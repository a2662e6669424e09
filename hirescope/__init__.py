"""hirescope: job-posting analytics on Spark.

Raw postings feed -> deduplicated, typed postings table -> analysis jobs
(breakdowns, trends, salary distributions, map data, skills, models).
"""

__version__ = "0.1.0"
