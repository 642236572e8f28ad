"""Named datasets. Each is a function that takes a SparkSession and an input directory and returns a DataFrame.

The input directory is never modified. A dataset produced by a job runs that job in a scratch warehouse in the
cluster's shared directory and returns the stored output, so it also serves as a trial run on real data.
"""

from datetime import date

# Default run date for these datasets. It is fixed so that the same input always produces the same output.
RUN_DATE = date(2026, 8, 5)
