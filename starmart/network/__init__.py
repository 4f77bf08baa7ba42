"""Graph analysis of the route network: cheapest paths, earliest-arrival paths and airport centrality."""
