"""Column-level derivations shared by batch and streaming jobs."""
