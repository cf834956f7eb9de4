"""Jobs: read the ERP tables of one folder, run an operator, return or write its result.

Each job takes ``(spark, folder)`` plus optional parameters, so it can be
scheduled as is; the operators it calls take and return DataFrames.
"""
