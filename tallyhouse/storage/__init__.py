"""Storage for the layered warehouse and the shared scratch directory."""
