"""revsight: review-usefulness features, profiling and model selection on Spark.

The library turns raw business reviews and author profiles into versioned
feature tables (text statistics, hashed TF-IDF, imputed author attributes and a
usefulness label), profiles the raw data, and trains and compares classifiers.
Every job is a DataFrame / MLlib plan; the caller owns the SparkSession.

Subpackages:

* ``functions``  column expressions (text sizes, tokens, dates, labels, hashes)
* ``sources``    typed readers, the feature store and the transform store
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs built from the operators
* ``streaming``  Structured Streaming jobs over the review feed
"""

__version__ = "0.1.0"
