"""Readers: the input tables of a data folder, raw text files, streams of
arriving files, and the layer tables the build jobs store."""
