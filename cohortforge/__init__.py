"""Spark jobs that build a clinical cohort warehouse, from source files to marts and research tables."""

import sys

from pyspark import cloudpickle

from cohortforge.session import build_session
from cohortforge.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
