"""Structured Streaming jobs that incrementally update stored results as raw lines arrive.

Late data is always processed, so no job sets a watermark. State that is no larger than the result,
such as counts per day or user, is kept in Spark's state store. State that grows with the input,
such as deduplication state, is kept in the job's store and partitioned by time, so each micro-batch
reads only the partitions it affects. In both cases, a micro-batch appends its changes without
rewriting other data.
"""
