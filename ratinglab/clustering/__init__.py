"""Cluster users or movies by their residuals and evaluate the clusters."""
