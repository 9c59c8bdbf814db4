"""Table transforms that shape catalogue rows into graph nodes and edges."""
