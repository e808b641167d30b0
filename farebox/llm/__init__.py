"""Operators for preparing text corpora and embeddings for model training.

Each module holds one operator (or a helper that several share); ``queries``
applies the operators to the tables of a data folder.
"""
