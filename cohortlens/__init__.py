"""cohortlens: customer segmentation as Spark DataFrame jobs.

The library validates and prepares customer features, clusters them (K-Means,
hierarchical linkage, DBSCAN, Gaussian mixtures), scores and compares the
resulting models, profiles each segment, names it with a persona and assigns new
customers, in batches or from a stream, with a saved model.

Sub-packages:

* ``sources``   -- reading tables and raw CSV drops.
* ``functions`` -- column expressions shared by operators (distances, personas,
  formatting, statistical tails).
* ``operators`` -- DataFrame in, DataFrame out building blocks.
* ``plans``     -- whole jobs that read a folder of tables and compose operators.
* ``streaming`` -- Structured Streaming scoring of sign-ups.
"""

__version__ = "0.2.0"
