"""Jobs that prepare text corpora for training language models.

Each module holds one operation with a general interface on DataFrames, and a
``*_report`` function that runs it over the tables of a folder.  Nothing else
in the library imports this package.
"""
