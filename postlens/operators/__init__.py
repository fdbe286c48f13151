"""DataFrame -> DataFrame operators. Each accepts batch input and, where
Spark allows the same plan on a stream, streaming input too."""
