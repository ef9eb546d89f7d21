"""Streaming jobs that update tables incrementally as input files arrive.

Each job processes the files added since its last run on the same ``store_dir``, in
micro-batches of ``files_per_batch`` files, and returns the updated table.
"""
