"""Readers for the typed tables and the raw text inputs."""
