"""Readers: parquet tables of a data folder, folder listings, manifests and boundary features."""
