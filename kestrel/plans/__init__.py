"""Registered jobs.  Each job takes (spark, folder) -- the folder holding the
input Parquet tables -- plus keyword parameters, and returns a DataFrame."""
