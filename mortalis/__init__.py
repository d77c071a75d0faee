"""Spark-native analytics for national death registers.

The package reads delivered register lines, extracts the COVID-19 cohort,
loads a star-schema warehouse (calendar, commune, person, diagnosis and
place dimensions around one fact table) and answers temporal, geographic
and demographic questions over it.  Everything is expressed with Spark's
DataFrame, SQL and Structured Streaming APIs so that the same code runs on
a laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
