"""Market basket analysis: co-purchase pairs, product families and centrality."""
