"""Airline punctuality analytics for a hub airport, built on PySpark.

``functions``  column expressions
``operators``  lazy DataFrame transformations
``sources``    input tables, the remote feed, and persisted tables
``jobs``       batch jobs that write tables and report row counts
``streaming``  streaming jobs
``models``     prediction, clustering and anomaly detection
``plans``      predefined queries over a directory of input tables
"""

__version__ = "0.1.0"
