"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, below it, the
report over the corpus tables that a data team runs. Nothing outside this
package imports it. Tables written between steps go to the shared folder that
``spark.checkpoint.dir`` names, so a lost executor costs a re-read, not a rerun.
"""
