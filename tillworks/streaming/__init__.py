"""Structured Streaming jobs.

Each job takes streaming DataFrames and an ``out_dir`` for its tables and checkpoints. A call
processes all available input, stops, and returns the output stored so far. Calling it again with
the same ``out_dir``, on a schedule or after a failure, resumes from the checkpoint without losing
or duplicating output.
"""
