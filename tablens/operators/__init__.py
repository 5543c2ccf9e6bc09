"""Relational building blocks: cells, column statistics, top-k lists, detectors and disparity."""
