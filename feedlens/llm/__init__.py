"""Preparing text corpora for language-model training: cleaning, de-duplication,
decontamination, mixing, sharding, tokenizing and scoring.

Every operator takes and returns DataFrames and keeps whole texts; the modules
are independent of the rest of the package but for its session and table
helpers.
"""
