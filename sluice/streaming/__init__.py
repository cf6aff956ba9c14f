"""Structured Streaming jobs built from the batch operators.

Every job takes a streaming DataFrame and a checkpoint location and runs until the data
available at start has been processed (``trigger(availableNow=True)``); scheduled with a
processing-time trigger instead, the same plan runs continuously. Sinks are either the
exactly-once file sink or ``foreachBatch`` writes that replace the batch's own partition, so a
replayed batch overwrites rather than duplicates.
"""
