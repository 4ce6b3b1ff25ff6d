"""Relational building blocks of campaign measurement."""
