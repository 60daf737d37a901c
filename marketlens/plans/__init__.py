"""The jobs: each a function of a session and the folder holding the source tables."""
