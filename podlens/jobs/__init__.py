"""Runnable jobs: each takes a session and the folder of raw tables.

A job reads the raw tables it needs with their declared schemas, runs the
library's DataFrame functions and returns the result as a DataFrame.  Jobs
that persist tables write them below the session's shared work folder
(``spark.checkpoint.dir``).
"""

# Reference instant for every time-relative report: activity in the tables
# covers the first quarter of 2024.
AS_OF = "2024-04-01 00:00:00"
