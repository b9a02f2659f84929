"""strata: layered (Bronze, Silver, Gold) batch analytics of exam microdata on Spark.

Subpackages:

* ``strata.functions``  column expressions (lenient casts, rounding, lookups, digests)
* ``strata.sources``    raw readers with declared schemas and layer sinks
* ``strata.operators``  generic DataFrame operators (cleaning, aggregation, windows)
* ``strata.plans``      the exam pipeline: Bronze, Silver, Gold, reports, refresh
* ``strata.streaming``  continuous landing of delivered files
"""

__version__ = "0.1.0"
