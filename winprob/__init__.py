"""Win-probability analytics for American football, built on Spark.

Historical plays become model features and win labels; live message topics and
landed live-feed documents become the same play rows; Spark ML models are
trained, recorded, reloaded and used to score plays in batch and streaming.
Every step is a DataFrame transformation, so batch jobs and streams share code
and scale with the cluster.
"""

__version__ = "0.1.0"
