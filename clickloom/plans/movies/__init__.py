"""Movie ratings: statistics, factor models and recommendations."""
