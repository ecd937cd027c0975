"""tessera: PySpark jobs for epidemic reporting, property-sales cleaning and job-posting extraction.

Every operation is a function from DataFrames to a DataFrame, built from Spark's own
operators so that Catalyst can prune, push down and pick join strategies.  The job
functions named ``*_job`` read the raw tables from a folder and run one operation end
to end.
"""

__version__ = "0.1.0"
