"""Jobs composed from the operators: catalog, weather loads, audits and meters."""
