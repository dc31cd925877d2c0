"""Prediction, clustering and anomaly detection models.

Flights are aggregated before fitting, so training takes a single scan regardless of the number of flights.
"""
