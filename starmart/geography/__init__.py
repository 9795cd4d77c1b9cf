"""Geospatial analyses. Customers and sellers are located at the centroid of their zip prefix."""
