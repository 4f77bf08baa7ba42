"""Reports on revenue, passengers, operations and journeys.

Each report takes a folder containing either a warehouse or a set of extracts. Unless stated otherwise, flights of
every status are included, segments are not deduplicated, and days and months are in UTC.
"""
