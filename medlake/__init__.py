"""medlake: a Spark data-lake toolkit for multi-hospital clinical data.

The package turns many hospital databases and spreadsheets into one analysable
lake: it catalogs and shortlists source tables, lands them as Parquet, maps
their columns to FHIR-style fields, codes free-text diagnoses, merges and
deduplicates patient records, and produces monthly activity reports and
dashboard datasets.  Every operator is a function from DataFrames to
DataFrames so that Catalyst plans, prunes and distributes the work.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (Arrow-batched scoring, workbook
# decoding, streaming state) are shipped with the task by value, so executors
# need pandas, numpy and pyarrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
