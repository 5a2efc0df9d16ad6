"""Models trained on spatial data: clusters, centres, demand and categories."""
