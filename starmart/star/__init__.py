"""The star schema: eight dimensions and two fact tables built from the typed source tables."""
