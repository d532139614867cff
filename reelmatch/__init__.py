"""reelmatch: content-based recommendations over item catalogs on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` transformation that Spark
plans and distributes; whole jobs live in :mod:`reelmatch.plans` and streaming
jobs in :mod:`reelmatch.streaming`.
"""

__version__ = "0.1.0"
