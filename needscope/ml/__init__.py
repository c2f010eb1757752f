"""Segmentation, prediction and dimensionality reduction.

Fifteen binary flags have at most 32,768 combinations. The flag models therefore scan the fact table
once, count the people with each combination, and iterate on that weighted table: every record
contributes to the fit, and the cost per iteration does not grow with the registry.
"""
