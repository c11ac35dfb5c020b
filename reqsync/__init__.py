"""Reconcile recurring job-requisition feeds against a system of record, on Spark.

The package reads client exports of job requisitions, finds the open ones that
the registry does not hold yet, normalises and enriches them, resolves people's
names to registry ids, runs quality checks, publishes a dated review batch and
loads it without creating duplicates. Every step is a lazy DataFrame plan so
Catalyst can push filters into the scans and Spark can spread the work over a
cluster.
"""

__version__ = "0.1.0"
