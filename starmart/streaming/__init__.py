"""Streaming loads that update the warehouse from incoming files with exactly-once semantics.

Every job takes a streaming DataFrame and a warehouse, and returns a ``StreamLoad``. Start it to run continuously, or
drain it to process the available data. No job drops late data.
"""
