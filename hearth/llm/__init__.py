"""Training-data operators for text corpora: scans, filters, de-duplication, search and packing.

Nothing else in the library imports this package.
"""
