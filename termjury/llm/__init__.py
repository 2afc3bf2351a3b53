"""Prepare text corpora for training language models: extract, filter, deduplicate, tokenize."""

from pyspark import cloudpickle

import termjury

# Pickle task code by value, so executors need the dependencies installed but not this library.
cloudpickle.register_pickle_by_value(termjury)
