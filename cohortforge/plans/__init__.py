"""Batch jobs, organized by domain.

In each package, the modules define DataFrame transformations and ``queries`` exposes them as entry points
taking ``(spark, data_dir)``. Jobs that write tables accept a ``warehouse`` and create one if it is omitted.
The ``sql`` directories contain equivalent plain SQL queries, which the tests compare the jobs against.
"""

from datetime import datetime

# Jobs take the run time as a parameter so that reruns write identical rows.
DEFAULT_RUN_TIME = datetime(2026, 2, 1)
