"""Feed health monitoring: API call failures, data freshness and table growth."""
