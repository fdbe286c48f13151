"""postlens: short-post (tweet) analytics on Apache Spark.

The same DataFrame operators serve batch tables and Structured Streaming:
parse post records from a message topic, count hashtags, label posts by
topic and emotion, publish ranked snapshot messages and fold those
messages into dashboard boards.
"""

__version__ = "0.1.0"
