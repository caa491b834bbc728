"""smudge: measure how data errors affect classification jobs on Spark, and decide which rows to repair first.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   typed loaders for the raw tables, quarantines for rows that cannot be read, CSV and Parquet sinks
* ``functions`` column expressions: the seeded hash, text tokens and n-grams, pixel scaling, safe log
* ``operators`` relational building blocks: exact hash sampling, dense ids, corruptions, encoders,
                metrics, linear models and KNN-Shapley valuation
* ``plans``     the example jobs (income survey, product reviews, product images) and the cleaning loops
* ``streaming`` the incremental current-review table
"""

__version__ = "0.1.0"
