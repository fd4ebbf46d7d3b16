"""haemoflow: blood-supply analytics on Apache Spark.

Batch and streaming jobs over the operational tables of a blood bank
(donors, donations, stock batches, hospital requests, fulfilments,
invoices, appointments, collection camps, accounts and their audit log):
stock and demand reports, donor eligibility, first-expiry-first-out
allocation, billing reconciliation, data-quality checks and account
activity analysis.  Every job is a DataFrame plan; Python runs on the
executors only inside ordered per-key folds.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions this package hands to executors (pandas folds) are shipped by
# value, so executors need only PySpark, pandas and numpy installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
