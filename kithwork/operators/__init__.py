"""Analytical queries on profiles, follows and visits, implemented as DataFrame transformations.

Inputs use the column names of ``kithwork.sources.feeds`` and need only the columns that a query
reads. ``page_id`` must be unique in the profiles; any other value may be null or duplicated.
"""
