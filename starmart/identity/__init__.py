"""Passenger identity resolution: clustering households and agencies, and matching records of the same person."""
