"""framewatch: motion detection over camera frames as Spark DataFrames and streams.

Queries live in ``framewatch.plans`` (batch) and ``framewatch.streaming``
(Structured Streaming); each takes a session and a folder of tables and
returns a DataFrame. Operators in ``framewatch.operators`` compose with
``DataFrame.transform``; ``framewatch.functions.pixels`` holds the NumPy
kernels that run inside Spark tasks.
"""

__version__ = "0.1.0"
