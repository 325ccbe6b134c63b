"""Social graph analysis, where each like is a directed follow edge between two people."""
