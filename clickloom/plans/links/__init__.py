"""Encyclopedia link analysis: page extraction, the link graph and PageRank."""
