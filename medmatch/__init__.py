"""medmatch: a Spark-native pipeline that predicts which doctor applies to which job posting.

The package turns the raw tables of a doctors' job board (postings, résumés,
applications and a code dictionary) into clean feature views, labelled
applicant–posting pairs with repeatable negative sampling, and model reports.
Everything is a function from DataFrames to DataFrames, so Catalyst plans
each stage as one query and the work spreads over the cluster.

Layout:
    sources/    declared schemas, table readers and writers
    functions/  column-expression helpers (text, career, pay, geometry, vectors, hashing)
    operators/  table-level steps (extraction, pairs, sampling, metrics, enrichment, models)
    plans/      end-to-end jobs that chain the operators, one runner per job
    streaming/  incremental ingestion of the application log
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few functions that run inside Python workers (entity decoding, resolver
# batches, attributions) are shipped with the task, so executors need not
# have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
