"""Multi-step pipelines that read, build and write sets of tables."""
