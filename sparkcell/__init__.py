"""sparkcell: single-cell count-matrix analytics as Spark jobs.

The package turns raw sparse count deliveries (one row per non-zero entry)
into normalised matrices, highly variable gene selections, principal
components, nearest-neighbour graphs and Leiden clusters. Every step is a
function from DataFrames to DataFrames, so Catalyst plans the scans, joins
and aggregations and the work spreads over the cluster.

Subpackages:

* ``sources``    readers and writers: tables, kept-cell lists, compressed
                 column blocks, tab-separated embeddings, graphs.
* ``functions``  column expressions and small distributed helpers.
* ``operators``  the analytic operators (ingest, normalise, gene selection,
                 PCA, neighbours, graph weights, Leiden, validation).
* ``plans``      the stage jobs and the whole restartable chain.
* ``streaming``  Structured Streaming ingest and running statistics.
"""

__version__ = "0.1.0"
