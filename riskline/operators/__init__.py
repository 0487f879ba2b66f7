"""DataFrame operators of the risk pipeline, one module per topic."""
