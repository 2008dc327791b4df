"""DataFrame-to-DataFrame operators: vector aggregation, PCA, k-means, quantiles, ranking, upserts."""
