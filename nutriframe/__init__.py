"""nutriframe: product nutrition analytics on Apache Spark.

The package turns a raw food-product feed (or landed product-search API
responses) into a cleaned, enriched product set with four health metrics,
stores it as three catalogue tables, and answers catalogue, exploration,
insight and dashboard queries over them. Every operator is a plain
DataFrame -> DataFrame function, so jobs compose with ``DataFrame.transform``
and Catalyst plans the whole pipeline.

Sub-packages:

* ``functions``  column expressions (number parsing, brand text, bands, rounding)
* ``operators``  reusable distributed operators (first arrival, exact quantiles,
  histograms, box statistics, correlations, sketches, connected components,
  least squares, prefix maxima)
* ``sources``    readers and writers (feed, landed API pages, catalogue tables)
* ``plans``      the jobs and queries built from those pieces
* ``streaming``  Structured Streaming versions of the ingest and refresh jobs
"""

__version__ = "0.1.0"
