"""Baselines, clusters, forecasts and scores learned from the readings."""
