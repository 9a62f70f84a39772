"""Implicit-feedback ALS per shopper segment: fit, serve, explain, evaluate and tune."""
