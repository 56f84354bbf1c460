"""Readers that apply declared schemas to inputs, and writers for job outputs."""
