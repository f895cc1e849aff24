"""tidemark: retail sales and inventory analytics on Spark.

Loads landed stock files, keeps a type-2 customer history with a flat
current-customer dimension, folds two sales channels into daily and weekly
facts refreshed from high-water marks, and reports revenue, profit, weeks of
supply and low stock by item, warehouse and week.

Sub-packages:

* ``functions`` - column expressions shared by every job (usable-line rule,
  exact rounding, null-safe comparison, text normalisation).
* ``sources``   - readers for the raw tables and landed CSV lines, and the
  layered Parquet table store the jobs write to.
* ``operators`` - pure DataFrame transformations: calendar, sales, stock,
  customer history, graph clustering, baskets, sketches.
* ``plans``     - the named queries and refresh jobs, each taking a session
  and the folder that holds the raw tables.
* ``streaming`` - Structured Streaming versions of the loads and facts.
"""

__version__ = "0.1.0"
