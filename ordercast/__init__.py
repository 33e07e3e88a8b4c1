"""ordercast: order, delivery and inventory analytics on Spark.

Every operator is a plain function over Spark DataFrames. The package is laid
out by role:

* ``sources``    -- readers and writers for the raw feed, the weekly export and
  stock counts;
* ``functions``  -- reusable Column expressions (flags, timestamp parsing,
  exact rounding, normal and Student tails);
* ``operators``  -- the warehouse models, reports, data checks, demand-series
  diagnostics, forecasters, backtests and inventory risk;
* ``plans``      -- whole jobs that read a data folder and chain operators;
* ``streaming``  -- the fact table and weekly aggregate kept current from the
  landing feed read as a stream.
"""

__version__ = "0.1.0"
