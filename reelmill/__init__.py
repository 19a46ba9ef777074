"""Catalog analytics on Spark: titles, movie metadata and numeric tables.

The packages are layered, from lowest to highest:

``runtime``    size limits, shared scratch space and concurrent Spark jobs
``functions``  column expressions for parsing dirty text
``operators``  domain-independent DataFrame algorithms
``sources``    Parquet tables, CSV deliveries, streams and random tables
``sinks``      persistent tables that tolerate interruptions and reruns
``plans``      catalog, movie and numeric analyses as DataFrame transformations
``jobs``       batch jobs that read an input directory and write tables
``streaming``  jobs that update tables incrementally
``queries``    entry points for running each analysis and job on a directory of Parquet tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the library by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
