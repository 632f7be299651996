"""Spark jobs for API-gateway access logs: ingest, route reuse, facts and maintenance."""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

from tollgate.session import prepare, read_table, shared_dir

# Functions that run inside tasks (raw-file splitting, writers) travel with
# the task by value, so executors need no copy of this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["prepare", "read_table", "shared_dir"]
