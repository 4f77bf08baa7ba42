"""Models trained on warehouse data: delays, no-shows, fares, sales, passenger segments and destinations.

Each predictive model is trained on data before a cutoff and evaluated on data after it.
"""
