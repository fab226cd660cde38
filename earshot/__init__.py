"""Earshot: Spark jobs for implicit-feedback recommendations.

``operators`` works on any ``(user_id, item_id, weight)`` table. ``plans`` and ``streaming`` compose the
operators into jobs for a music service, where items are artists and weights are scrobble counts.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the numpy helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
