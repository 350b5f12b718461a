"""cinelake: media-catalogue analytics on Spark.

The package turns raw catalogue dumps (titles, ratings, credits, people), the
enrichment table and the landed answers of the enrichment calls into one wide
nested ``titles`` table, and answers the catalogue questions over it as lazy
DataFrame functions. Layout:

* ``sources``   -- readers with explicit schemas, versioned table writers
* ``functions`` -- reusable column expressions (parsing, formatting, binning)
* ``operators`` -- reusable DataFrame operators (counts, shares, quantiles,
  box statistics, top-n, skew-aware joins, keyed upsert)
* ``plans``     -- the catalogue questions and batch jobs
* ``streaming`` -- the streaming form of the enrichment upsert
* ``ml``        -- feature pipeline and tree-ensemble predictors
* ``queries``   -- every question as ``f(spark, root, **params)`` over a folder
  of source tables
"""

__all__ = ["queries"]
