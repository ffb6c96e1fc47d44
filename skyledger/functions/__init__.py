"""Scalar expressions composed entirely of Spark built-in functions.

Functions ending in ``_sql`` take and return SQL strings, because the staging view stores them in the
catalog. The others take and return columns. None depends on the session time zone.
"""
