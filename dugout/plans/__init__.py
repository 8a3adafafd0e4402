"""Jobs: each reads the raw input folder, runs operators and may write tables.

Every job function takes ``(spark, folder)`` where ``folder`` holds the raw
input tables, and returns the job's result as a DataFrame.
"""
