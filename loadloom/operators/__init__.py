"""Reusable DataFrame transformations: joins, ranking, graph and spatial operators."""
