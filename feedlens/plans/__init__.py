"""Whole jobs over a folder of input tables.

Every public function here takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` and returns the report as a lazy DataFrame.  Jobs
that must write (CSV round trips, streams, result tables) write below the
session's checkpoint folder.
"""
