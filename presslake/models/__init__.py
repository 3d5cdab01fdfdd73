"""Classifiers built on Spark ML. A learner takes a `TrainingSet` and settings and returns a scorer."""
