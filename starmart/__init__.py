"""A star-schema warehouse for airline bookings, loaded and queried with Spark."""
