"""Extract, consolidate and analyze air-quality sensor readings with PySpark."""

import sys

from pyspark import cloudpickle

from dustline.schema import DEFAULT_SITE, Site

# Pickle the helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_SITE", "Site"]
