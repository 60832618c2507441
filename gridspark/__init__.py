"""gridspark: Spark jobs for grid-frequency, balancing-market and battery-forecasting data.

Layers:

* ``sources``   - declared-schema readers for the raw tables, tender report folders,
                  landed JSON responses, and the sinks the jobs write to.
* ``functions`` - ``Column`` builders: lenient parsers, dispatch curves, calendar parts,
                  bias-adjusted statistics.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: cleaning, half-hour
                  binning and dense grids, as-of upsampling, row-frame features,
                  interval explosion and overlap sums, revision upserts.
* ``plans``     - the domain jobs composed from the operators; each public job takes
                  ``(spark, data_dir)`` and returns a lazy ``DataFrame``.
* ``streaming`` - Structured Streaming versions of the ingest, dispatch and upsert jobs.
* ``ml``        - Spark ML estimators and evaluation for the battery-output model.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions that run inside Python workers (Arrow-batched helpers, stream state) are
# shipped by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
