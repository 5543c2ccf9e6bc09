"""Column expressions: safe readings of text cells, semantic detectors and map projections."""
