"""Multi-touch marketing attribution on Spark.

Turns tables of ad and site touches into per-user journeys, splits each
conversion's credit among the channels of its path by Shapley value, and reports
that credit per channel, per touch date and per conversion date. Every operator
is a DataFrame-to-DataFrame transformation built from Spark's own expressions.
"""

__version__ = "0.1.0"
