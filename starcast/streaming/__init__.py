"""Structured Streaming jobs over the rating feed and the prediction requests.

Each job reads its input table as a file stream, processes all available data, and returns its result
table. When rerun with the same ``out_dir``, it resumes from its checkpoint and processes only new
files. Unless documented otherwise, results are independent of arrival order and micro-batch
boundaries.
"""
