"""Whole queries and jobs.

Each public function of the form ``name(spark, folder)`` reads the lending
tables stored in ``folder`` (one ``<table>.parquet`` each) and returns a
DataFrame.  Modules also carry, as ``*_SQL`` constants, plain SQL that
states the same result over tables registered as views under their names;
the test suite checks the Spark plans against it.
"""
