"""Storage layer: tables, file stores, CSV folders and scratch space."""
