"""Readers and writers for tracker tables, published outputs, scratch storage and relational databases."""
