"""Dependency analysis of instances, based on the client hosts that connect to them."""
