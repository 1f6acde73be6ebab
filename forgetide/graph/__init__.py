"""Analytics on the bipartite graph of actors and the repositories they act on."""
