"""Stage jobs (normalise, select genes, PCA, neighbours, cluster) and the chain."""
