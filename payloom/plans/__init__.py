"""Batch jobs. Each reads its input paths, runs one pipeline stage and writes the result."""
