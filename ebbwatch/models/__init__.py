"""Classifiers, model validation and model explainability.

Every model is fitted with distributed aggregations or joins, so the training data never has to
be collected on a single node.
"""
