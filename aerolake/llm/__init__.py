"""Preparation of training text for language models on Spark DataFrames."""
