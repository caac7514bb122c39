"""Catalog and service-log operators, each a lazy DataFrame transformation."""
