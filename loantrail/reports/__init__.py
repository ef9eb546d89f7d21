"""Reports on the loan book, its data quality and the features built from it.

Feature reports take a ``store_dir``. They read the months stored there and compute the rest.
"""
