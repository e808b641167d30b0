"""Readers for raw exports, lookups and stored layers."""
