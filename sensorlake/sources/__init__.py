"""Readers and writers for the source API, the data lake layers and scratch storage."""
