"""tickpress: Spark-native analytics of share prices and the news that mentions them.

Subpackages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (DataFrame transformations), ``streaming``
(Structured Streaming operators) and ``plans`` (jobs over a folder of tables).
"""

__version__ = "0.1.0"
