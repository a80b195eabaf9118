"""Load patterns shared across domains: incremental appends, silver rebuilds, dimensions and facts."""
