"""Composed jobs: transform, load, train, recommend, publish and the full cycle."""
