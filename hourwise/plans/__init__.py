"""Composite dataflows: storing tables and running the pipeline's stages in order."""
