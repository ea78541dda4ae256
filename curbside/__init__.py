"""Spark jobs that profile and clean a local-business directory, build a
one-row-per-business feature table and train, evaluate and tune delivery
classifiers on it."""
