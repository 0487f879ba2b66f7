"""Composed plans: the fused risk panel, the model graph, refreshes and increments."""
