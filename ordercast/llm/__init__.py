"""Preparing text, page and embedding tables as training data, as Spark jobs."""
