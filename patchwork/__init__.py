"""patchwork: keep entity profiles current from event streams and change records, on Spark.

Messages (direct JSON events and database change envelopes) are decoded into sparse
patches, patches are folded into one row per key holding the latest known value of
each attribute, and each patch is announced with the names of the attributes it sets.
Around that core sit customer lookups, message-quality reports, latency summaries and
container-log search. Every operator is a DataFrame -> DataFrame function shared by
batch and Structured Streaming code.
"""

__version__ = "0.1.0"
