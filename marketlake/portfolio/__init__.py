"""Covariance-based portfolio analytics: peers, clusters, risk budgets and optimisation."""
