"""Readers that validate their input against an expected schema."""
