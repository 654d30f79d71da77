"""Runnable jobs: each takes ``(spark, root)``, reads the landed tables under
``root`` and returns the job's result as a DataFrame.

``root`` is a landing folder holding ``fund_daily_reports``,
``registry_snapshots``, ``series_observations``, ``series_catalog`` and
``archive_listing`` as Parquet. Jobs that persist tables write under a fresh
folder of the session's checkpoint location and return what they stored.
"""
