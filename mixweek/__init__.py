"""Weekly sales and media analytics on Spark.

The package turns a retailer's raw order lines and agency media feeds into a
weekly modelling table per brand, fits a sales regression per brand,
attributes sales to channels and campaigns, and reallocates media budgets.
Every step is a DataFrame-to-DataFrame function, so a job is a composition
that Catalyst plans as a whole.

Subpackages:

* ``sources``   - declared schemas, table and CSV readers, atomic table writes
* ``functions`` - column expressions: text cleaning, dates, counts, statistics
* ``operators`` - reusable DataFrame operators (cleaning, feeds, media
  transforms, regression, attribution, planning, reports)
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` - incremental and streaming maintenance of weekly tables
"""

__all__ = ["config"]
