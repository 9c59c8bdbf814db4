"""The graph model, building and storing graphs, and graph queries."""
