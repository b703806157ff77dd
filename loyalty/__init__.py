"""Repeat-buyer analytics on Spark.

Turns a marketplace interaction log, user profiles and candidate
(user, merchant) pairs into behaviour features, id dictionaries and
fixed-length behaviour histories, then trains, evaluates and scores a
boosted-tree model and an attention-based sequence model as Spark jobs.

Sub-packages:

* ``sources``   - typed readers for the input tables and the predictions sink
* ``functions`` - column expressions (time-stamp parsing, safe ratios, arrays)
* ``operators`` - DataFrame -> DataFrame building blocks (profiles, encoders,
                  histories, splits, metrics, models)
* ``plans``     - end-to-end jobs assembled from the operators
* ``streaming`` - incremental maintenance of the features while the log streams
"""

__version__ = "0.1.0"
