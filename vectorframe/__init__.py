"""vectorframe: Spark DataFrame jobs for tables whose rows carry numeric vectors.

The library covers yearly weather series packed as float16 binaries, labelled
pixel vectors, 2-D point sets and timing logs.  Every job is a function from
DataFrames (or from a folder of Parquet tables) to a DataFrame, so Catalyst
plans the whole pipeline and Spark runs it on any cluster size.

Functions in this package are shipped to Python workers by value, so the
package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
