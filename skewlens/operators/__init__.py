"""DataFrame-to-DataFrame operators: shares, divergences, ranking, clustering, features, network, quality."""
