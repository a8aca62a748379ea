"""Product-review analytics on Apache Spark.

The package turns raw review and product records into a cleaned star schema
(``fact_review`` and ``dim_product``), builds monthly and per-product rating
tables with quality and reconciliation checks, prepares user-split training
data, trains TF-IDF text classifiers with Spark MLlib and ranks products by
their risk of low ratings.  Every step is a ``DataFrame -> DataFrame``
function so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's Python helpers (Arrow-batched UDFs) to executors by
# value, so Python workers need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
