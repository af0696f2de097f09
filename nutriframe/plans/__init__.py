"""Jobs and queries of the catalogue, built from the operators."""
