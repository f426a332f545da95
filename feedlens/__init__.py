"""feedlens: news-headline and social-post text analytics on Apache Spark.

The package turns raw feeds (headline archives, story and post message
topics, feed snapshots) into cleaned text, sentiment labels, keyword
rankings, named entities, TF-IDF features and LDA topics.  Every operator
is a plain function over Spark ``Column`` or ``DataFrame`` objects, so the
same code runs in batch jobs and inside Structured Streaming queries.

Layout
------
``functions``  column expressions (text cleaning, sentiment rule, JSON codec)
``sources``    readers and writers (Parquet tables, CSV archive, JSON records,
               message topics, result tables)
``operators``  DataFrame-to-DataFrame building blocks
``plans``      whole jobs over a folder of input tables, one per report
``streaming``  restartable Structured Streaming jobs
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python code that runs inside Spark tasks (hash buckets, sketches, cohort
# fits, stateful stream operators) is shipped with the task by value, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
