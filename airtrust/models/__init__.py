"""Unsupervised detectors that fit and score on Spark, and the two models built from them."""
