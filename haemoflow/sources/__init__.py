"""Typed table access, bulk loading and snapshot export."""
